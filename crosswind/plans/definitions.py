"""Reference SQL definitions, used to validate query results with DuckDB on the same tables."""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("crosswind.plans") / "sql"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def load_sql_definition(query_name: str) -> str:
    """Load a query as a self-contained DuckDB statement over views named after the input tables."""
    return expand_shared_sql((_SQL_DIR / f"{query_name}.sql").read_text())


def expand_shared_sql(sql: str) -> str:
    """Recursively replace each ``{name}`` placeholder with the contents of ``shared/name.sql``."""

    def load_fragment(placeholder: re.Match[str]) -> str:
        return expand_shared_sql(
            (_SQL_DIR / "shared" / f"{placeholder[1]}.sql").read_text().rstrip()
        )

    return re.sub(r"\{([a-z_]+)\}", load_fragment, sql)
