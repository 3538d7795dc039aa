"""Brute-force reference implementations in DuckDB SQL, which the tests use to verify query results.

Each file in `sql` is a single SELECT over the input tables, and `{{name}}` includes another file. A file can
override an included query's input table by defining a CTE of the same name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> set[str]:
    return {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}


def expand_includes(sql: str) -> str:
    """Recursively replace each `{{name}}` include in `sql` with the named query."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)


def load_sql(name: str) -> str:
    return expand_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
