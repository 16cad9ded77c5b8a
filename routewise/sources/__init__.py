"""Readers and writers: Parquet tables, CSV exports, spreadsheet workbooks, the worksheet file."""

from routewise.sources.tables import Tables, read_table, read_tables

__all__ = ["Tables", "read_table", "read_tables"]
