"""Source scans (Parquet, CSV, JDBC) and table writers."""

from shelfwise.sources.tables import SCHEMAS, Sources, append, overwrite, read_csv, read_jdbc, read_table

__all__ = ["SCHEMAS", "Sources", "append", "overwrite", "read_csv", "read_jdbc", "read_table"]
