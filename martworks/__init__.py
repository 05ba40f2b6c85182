"""Layered warehouse tables on Spark: staging models, marts, merges and data tests."""
