"""Readers and writers: Parquet tables, CSV/JSON/text files, catalog tables."""

from quarry.sources.catalog import replace_table, scan_table, sql_over_views, table_listed
from quarry.sources.files import (
    file_inventory,
    scan_csv_inferred,
    scan_csv_text,
    scan_json,
    scan_json_inferred,
    scan_json_permissive,
    scan_text,
    write_csv,
    write_json_lines,
)
from quarry.sources.scratch import fresh_dir, work_root
from quarry.sources.tables import read_table, stream_table, table_path, table_schema

__all__ = [
    "file_inventory",
    "fresh_dir",
    "read_table",
    "replace_table",
    "scan_csv_inferred",
    "scan_csv_text",
    "scan_json",
    "scan_json_inferred",
    "scan_json_permissive",
    "scan_table",
    "scan_text",
    "sql_over_views",
    "stream_table",
    "table_listed",
    "table_path",
    "table_schema",
    "work_root",
    "write_csv",
    "write_json_lines",
]
