"""Incremental file ingestion into tables with Structured Streaming."""
