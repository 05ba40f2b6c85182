"""Data quality reports for sources, loads, marts and run history."""
