"""Data sources: Parquet inputs, landed JSON pages and JDBC tables."""
