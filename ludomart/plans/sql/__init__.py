"""Reference DuckDB queries that compute each job's expected result from the input tables.

The queries favour clarity over performance; the tests compare each job's output with its reference
query. The `${name}` macro expands to the common table expressions in `shared/name.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def has_equivalent_sql(job: str) -> bool:
    return (_SQL_DIR / f"{job}.sql").is_file()


def load_equivalent_sql(job: str) -> str:
    """Return the job's reference query as a single self-contained statement."""
    return expand_macros((_SQL_DIR / f"{job}.sql").read_text())


def expand_macros(sql: str) -> str:
    """Recursively replace each `${name}` macro with its shared CTEs."""

    def expand_match(match: re.Match) -> str:
        return expand_macros(
            (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text().strip()
        )

    return re.sub(r"\$\{(\w+)\}", expand_match, sql)
