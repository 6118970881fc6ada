"""Streaming jobs: versioned tables kept current from change streams, event-log ingestion."""
