"""Reference SQL implementations of the queries, in the DuckDB dialect.

They favour clarity over performance, and the tests use them to verify query results.
"""

from importlib.resources import files

_SQL_DIR = files("placewords.queries") / "sql"
_SHARED_DEFINITIONS = "shared_definitions"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    names = {entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()}
    return sorted(names - {_SHARED_DEFINITIONS})


def load_sql_statement(name: str) -> str:
    """Load a self-contained SQL statement that reads from views named after the input tables."""
    shared_sql, query_sql = (
        (_SQL_DIR / f"{stem}.sql").read_text("utf-8")
        for stem in (_SHARED_DEFINITIONS, name)
    )
    return f"{shared_sql}\nSELECT * FROM (\n{query_sql})"
