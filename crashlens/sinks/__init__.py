"""Sinks: Parquet folders, catalog tables, CSV folders and JDBC tables."""

from crashlens.sinks.writers import append_jdbc, append_parquet, save_table, write_csv, write_parquet

__all__ = ["append_jdbc", "append_parquet", "save_table", "write_csv", "write_parquet"]
