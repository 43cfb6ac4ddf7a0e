"""Runnable jobs, one function per report, each taking (spark, data_dir)
plus optional parameters and returning a DataFrame."""
