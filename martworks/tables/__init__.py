"""Versioned Parquet tables with atomic rebuilds, idempotent appends, upserts and compaction."""
