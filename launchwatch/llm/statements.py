"""Reference SQL, independent of Spark, for the corpus queries that have a single exact result."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Load the named DuckDB statement, which runs against the ``documents`` and ``benchmark`` views."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
