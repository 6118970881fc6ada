"""timeslice: system-versioned tables on Spark.

A versioned table keeps every past state of every row: a current table plus a history
table of closed versions.  The library applies inserts, updates, deletes and whole
change logs (batch or streaming), answers what the table held at an instant or over a
range, evolves the schema of both sides together, validates and repairs imported
history, applies masks and row filters across all versions, and turns XML event logs
into reports.  Everything is DataFrame and Spark SQL work.
"""

from timeslice.spec import CUSTOMERS, OPEN_END, PRODUCTION, VersionSpec, ntz
from timeslice.table import HistoryAccessDenied, VersionedTable, VersioningError, Viewer

__all__ = [
    "CUSTOMERS",
    "OPEN_END",
    "PRODUCTION",
    "HistoryAccessDenied",
    "VersionSpec",
    "VersionedTable",
    "VersioningError",
    "Viewer",
    "ntz",
]
