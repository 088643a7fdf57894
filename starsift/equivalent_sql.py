"""Reference DuckDB SQL for validating the output of the Spark jobs on small tables.

Each statement is stored in a `sql` directory next to its job and implements the definition naively, including
all-pairs joins. A `${name}` placeholder expands to `name.sql` as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIRS = (files("starsift.plans") / "sql", files("starsift.streaming") / "sql")
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements, for both jobs and their shared subqueries."""
    return sorted(
        entry.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for entry in sql_dir.iterdir()
    )


def equivalent_sql(name: str) -> str:
    """Return the named statement with all placeholders expanded, so it references only the input tables."""
    for sql_dir in _SQL_DIRS:
        path = sql_dir / f"{name}.sql"
        if path.is_file():
            return _INCLUDE_PATTERN.sub(
                lambda match: f"(\n{equivalent_sql(match[1])})",
                path.read_text(encoding="utf-8"),
            )
    raise KeyError(name)
