"""Incremental ingest of landing feed files with Structured Streaming."""
