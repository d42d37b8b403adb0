"""DuckDB SQL reference implementations of the exact queries, written for clarity rather than scale.

Each file contains one ``SELECT`` over the raw tables. A ``-- uses: a, b`` line declares the other files
it depends on. The tests compare every query with its reference SQL.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib import resources


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _uses(statement: str) -> list[str]:
    return [
        name
        for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE)
        for name in line.split(", ")
    ]


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    dependencies, pending = {}, _uses(statement)
    while pending:
        name = pending.pop()
        dependencies[name] = _uses(_read_sql(name))
        pending += dependencies[name]
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))
