"""Reference SQL in DuckDB's dialect, which the tests use to verify query results.

Each statement is a ``.sql`` file named after its query and stored next to the query's code. It references
dataset tables by name, and may select from other statements as if they were tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of the statement's transitive dependencies in dependency order, followed by its own."""
    inputs = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return [
        *(
            dependency
            for table in inputs
            for dependency in _resolve_dependencies(table)
        ),
        name,
    ]


def has_statement(name: str) -> bool:
    """Return whether the named query has reference SQL."""
    return name in _load_sql_files()


def get_statement(name: str) -> str:
    """Return self-contained SQL for the named query, with its dependencies included as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
