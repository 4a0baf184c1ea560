"""Readers and writers for the input tables and exported files."""

from matchcast.sources.tables import TABLE_SCHEMAS, Tables, check_columns, read_table

__all__ = ["TABLE_SCHEMAS", "Tables", "check_columns", "read_table"]
