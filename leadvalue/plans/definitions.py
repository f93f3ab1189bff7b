"""Reference SQL definitions that the job results are tested against.

Each ``.sql`` file under this package is one DuckDB query over the input tables and other definitions.
``${name}`` inlines a full definition, so it can be evaluated on different inputs than the rest of the file.
The queries favour obvious correctness over performance and share no code with the jobs.
"""

from __future__ import annotations

import functools
import graphlib
import re
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def resolve_sql_definition(name: str) -> str:
    """Resolve a definition into a single statement over the input tables, with its dependencies as CTEs."""
    queries = _read_sql_files()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(_RELATION.findall(queries[current])) & queries.keys()
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte} AS (\n{queries[cte]})"
        for cte in graphlib.TopologicalSorter(dependencies).static_order()
    )
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _INCLUDE_PATTERN.sub(
        lambda match: resolve_sql_definition(match[1]), statement
    )


@functools.cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
