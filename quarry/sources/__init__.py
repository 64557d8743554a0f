"""Readers and writers: declared input tables and file formats."""

from quarry.sources.files import (
    kv_line,
    query_tables,
    replace_table,
    scan_csv,
    scan_csv_headerless,
    scan_json,
    scan_parquet,
    scan_text,
    write_csv,
    write_json,
    write_kv_text,
    write_parquet,
)
from quarry.sources.tables import SCHEMAS, read_table, table_path

__all__ = [
    "SCHEMAS",
    "kv_line",
    "query_tables",
    "read_table",
    "replace_table",
    "scan_csv",
    "scan_csv_headerless",
    "scan_json",
    "scan_parquet",
    "scan_text",
    "table_path",
    "write_csv",
    "write_json",
    "write_kv_text",
    "write_parquet",
]
