"""Load the reference SQL definitions stored alongside the query modules."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def has_definition(name: str) -> bool:
    """Return whether `<name>.sql` exists."""
    return name in _load_statements()


def get_definition(name: str) -> str:
    """Return the statement in `<name>.sql`, ready to run in DuckDB against views of the input tables."""
    return with_definitions(_load_statements()[name])


def with_definitions(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            if has_definition(name) and name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement
