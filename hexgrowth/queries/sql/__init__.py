"""Reference implementations of the queries in plain DuckDB SQL.

The SQL favours readability over speed and uses different algorithms from the Spark code: textbook projection formulas,
point-in-polygon tests on nearby hexagons and separating axis tests for boxes. The tests compare both implementations.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_CTES_FILE = "shared_steps"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = (
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return sorted(name for name in names if name != _SHARED_CTES_FILE)


def load_expected_sql(query_name: str) -> str:
    """Load a query's reference SQL, which reads from views named after the release tables."""
    return with_shared_ctes(_read_sql_file(query_name))


def with_shared_ctes(statement: str) -> str:
    """Wrap a SQL statement so that it can reference the shared CTEs."""
    return f"WITH RECURSIVE\n{_read_sql_file(_SHARED_CTES_FILE)}\nSELECT * FROM (\n{statement}\n)"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
