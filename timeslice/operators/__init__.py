"""Operators on versioned tables: ordered scans, writes, change logs, repair, schema, policies."""
