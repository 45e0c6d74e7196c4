"""Incremental ingest of dump files as they land."""
