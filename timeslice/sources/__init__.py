"""Sources and sinks: Parquet input tables, stored versioned pairs and XML event logs."""

from timeslice.sources.tables import new_run_folder, read_table, shared_root, store

__all__ = ["new_run_folder", "read_table", "shared_root", "store"]
