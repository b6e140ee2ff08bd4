"""Readers and writers of the retail tables."""

from tillroll.sources.tables import RetailTables, read_raw, table_path

__all__ = ["RetailTables", "read_raw", "table_path"]
