"""Operators for preparing language-model training text: quality scoring,
near-duplicate joins, benchmark decontamination, secret and personal-data
scans, sharding, packing, web-archive derivatives and embedding joins.

Each module holds one operator with its general interface, and the job that
runs it over the tables of a dataset folder.  Nothing else in the library
imports this package.
"""
