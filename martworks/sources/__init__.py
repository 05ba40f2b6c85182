"""Readers and writers for external data: raw tables, change feeds, result files and extracts."""
