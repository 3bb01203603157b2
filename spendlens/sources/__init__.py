"""Readers and writers: Parquet tables in a folder, raw CSV exports, profile JSON."""

from spendlens.sources.tables import SCHEMAS, read_table, stream_table, table_path
from spendlens.sources.sinks import append_new, read_written, write_table

__all__ = ["SCHEMAS", "append_new", "read_table", "read_written", "stream_table", "table_path", "write_table"]
