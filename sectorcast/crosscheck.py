"""Reference implementations of each job, written as DuckDB SQL over the input tables.

The queries live in the ``sql`` directory next to the jobs and favour readability over performance.
The tests compare each job's output with its reference query. A query can select from other queries
as if they were tables by declaring them in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _get_dependencies(name: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", _load_sql_statements()[name], re.MULTILINE)
    return [dependency for line in lines for dependency in line.split(", ")]


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    graph, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        graph[cte_name] = _get_dependencies(cte_name)
        pending += graph[cte_name]
    sorted_names = TopologicalSorter(graph).static_order()
    ctes = [
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in sorted_names
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
