"""Readers and writers: declared-schema tables, CSV, JDBC, versioned folders."""

from tablewright.sources.tables import PropertyTables, read_table

__all__ = ["PropertyTables", "read_table"]
