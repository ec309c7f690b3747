"""Brute-force DuckDB SQL reference implementations of some corpus jobs, used by tests to verify job output."""

from importlib.resources import files


def get_equivalent_sql(job_name: str) -> str:
    """Return the SQL statement that computes the given job's result from the corpus tables."""
    return (files(__name__) / f"{job_name}.sql").read_text()
