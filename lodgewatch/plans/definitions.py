"""Build DuckDB queries from the SQL definitions stored alongside the jobs.

A definition declares its dependencies with a `-- uses: a, b` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parents[1].rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    match = _USES_PATTERN.search(_load_definitions()[name])
    direct_deps = match.group(1).split(", ") if match else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in [*_resolve_dependencies(direct_dep), direct_dep]
        )
    )


def get_definition_names() -> set[str]:
    """Return the names of all SQL definitions, both job queries and shared CTEs."""
    return set(_load_definitions())


def build_sql_query(name: str) -> str:
    """Build a single query for definition `name` that reads from views named after the data directory's tables."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_definitions()[cte_name]})"
        for cte_name in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
