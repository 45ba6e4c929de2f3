"""Readers for raw inputs and the ledger, and publishing of named views."""

from revgov.sources.tables import MissingColumnError, RawTables, scan_raw_table, table_path
from revgov.sources.ledger import load_ledger
from revgov.sources.catalog import publish_views, table_row_counts, STAGING_VIEWS

__all__ = [
    "MissingColumnError",
    "RawTables",
    "scan_raw_table",
    "table_path",
    "load_ledger",
    "publish_views",
    "table_row_counts",
    "STAGING_VIEWS",
]
