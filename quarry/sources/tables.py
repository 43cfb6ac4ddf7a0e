"""Readers for the Parquet tables a job starts from.

A dataset folder holds one ``<name>.parquet`` per table.  Readers select only
the columns a job needs, so the scan's ReadSchema stays narrow; filters
written afterwards are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Batch read of one table, optionally narrowed to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def table_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """The stored schema of a table (read from the Parquet footer only)."""
    return spark.read.parquet(table_path(data_dir, name)).schema


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *columns: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a stored table as a stream with its declared schema.

    The source path is a glob naming exactly ``<name>.parquet``: a file
    stream rejects a plain file path, and a glob accepts the table both as a
    single file and as a folder of part files, whose later deliveries are
    picked up by the following micro-batches.
    """
    reader = spark.readStream.schema(table_schema(spark, data_dir, name))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    df = reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")
    return df.select(*columns) if columns else df
