"""DuckDB SQL reference implementations of the jobs. The tests compare each job's output with its reference query.

The queries are deliberately unoptimised, with explicit self-joins and windows, so that they stay independent of the
jobs' optimisations. A query can reference another by name, as if it were a table.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_FILES = resources.files(__name__)


def has_statement(name: str) -> bool:
    """Return whether a reference SQL file exists for ``name``."""
    return _SQL_FILES.joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained query that computes ``name`` from the input tables."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name not in ctes and has_statement(name):
                body = _SQL_FILES.joinpath(f"{name}.sql").read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(query)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
        + f"\n{query}"
    )
