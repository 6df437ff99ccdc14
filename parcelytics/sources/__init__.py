"""Reading and writing the stored tables."""

from .csv import read_csv_table, write_csv_table
from .tables import (
    latest_version, query_tables, read_table, read_tables, register_views, replace_table, replacing, stored_table,
)

__all__ = ["latest_version", "query_tables", "read_table", "read_tables", "register_views", "replace_table", "replacing",
           "stored_table", "read_csv_table", "write_csv_table"]
