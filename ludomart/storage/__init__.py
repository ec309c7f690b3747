"""Storage layer: Parquet folders that are published atomically."""
