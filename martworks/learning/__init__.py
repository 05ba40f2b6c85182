"""Lightweight models trained on the warehouse tables."""
