"""Declared schemas, raw-table readers and sinks."""

from ledgerlens.sources.schemas import LOOKUP_TABLES, RAW_SCHEMAS, RAW_TABLES
from ledgerlens.sources.raw import RawTables, read_raw_csv, read_raw_table
from ledgerlens.sources.sinks import (
    csv_sink,
    jdbc_sink,
    jdbc_source,
    storage_root,
    table_path,
    table_sink,
    table_source,
)

__all__ = [
    "LOOKUP_TABLES",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "RawTables",
    "read_raw_csv",
    "read_raw_table",
    "csv_sink",
    "jdbc_sink",
    "jdbc_source",
    "storage_root",
    "table_path",
    "table_sink",
    "table_source",
]
