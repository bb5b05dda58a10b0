"""Reference SQL statements that define each query's expected result independently of Spark."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def render_statement(name: str, argument: str = "") -> str:
    """Render the named DuckDB statement, which reads views named after the tables and uses the default rules and run time.

    In a SQL file, ``${other}`` expands to another statement or a shared fragment from ``parts``, in parentheses.
    ``${other argument}`` also replaces ``$1`` in the fragment with the argument.
    """
    sql_file = _SQL_DIR / f"{name}.sql"
    if not sql_file.is_file():
        sql_file = _SQL_DIR / "parts" / f"{name}.sql"
    sql = re.sub(r"(?m)^--.*\n", "", sql_file.read_text(encoding="utf-8")).replace(
        "$1", argument
    )
    return re.sub(
        r"\$\{(\w+) ?([^}]*)\}",
        lambda match: f"({render_statement(*match.groups())})",
        sql,
    ).strip()
