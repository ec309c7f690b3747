"""Analytical queries over the catalog and its change feed, as functions that return DataFrames."""
