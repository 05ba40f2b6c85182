"""Warehouse transformations, each a function that takes DataFrames and returns a DataFrame."""
