"""Spark jobs that load a video game catalog's paginated JSON into a warehouse and analyse it."""

__version__ = "0.1.0"
