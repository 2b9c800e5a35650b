"""Reference DuckDB SQL that the tests use to verify query results.

Statements are stored in the `sql` directories next to the query code. A statement can reference
another by file name after declaring the dependency in a `-- uses:` line.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    uses_match = re.search(
        r"^-- uses: (.+)$", _load_sql_statements()[name], re.MULTILINE
    )
    graph = {name: uses_match[1].split(", ") if uses_match else []}
    for dependency in graph[name]:
        graph |= _build_dependency_graph(dependency)
    return graph


def names() -> set[str]:
    """Return all statement names, including those used only as dependencies."""
    return set(_load_sql_statements())


def sql(name: str) -> str:
    """Build a query over views named after the standard tables, inlining dependencies as CTEs."""
    cte_names = TopologicalSorter(_build_dependency_graph(name)).static_order()
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]})" for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
