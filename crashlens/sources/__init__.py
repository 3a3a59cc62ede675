"""Sources: stored tables, the CSV export, landed JSON pages and the paged feed."""

from crashlens.sources.files import canonical_name, read_export_csv, read_feed_pages
from crashlens.sources.tables import (
    crash_reports,
    feed_pages,
    load_state,
    read_table,
    table_path,
    warehouse,
)

__all__ = [
    "canonical_name",
    "crash_reports",
    "feed_pages",
    "load_state",
    "read_export_csv",
    "read_feed_pages",
    "read_table",
    "table_path",
    "warehouse",
]
