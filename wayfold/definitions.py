"""Reference SQL that defines each job's expected result, not optimized for scale.

Each `.sql` file next to a job contains one DuckDB query over the raw tables, which the tests compare with the
job's output. A file can declare dependencies in a line such as `-- uses: flat_events, parsed_cities`. A name
such as `user_mart_over_merged_log` resolves to the first query with the second substituted for the event log.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def names() -> set[str]:
    """Return the names of all queries defined in `.sql` files."""
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build the SQL statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{sql})" for cte, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    query, _, source = name.partition("_over_")
    if source:
        return {
            **_resolve_dependencies(source),
            name: f"WITH geo_events AS (FROM {source})\nFROM ({build_statement(query)})",
        }
    deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return {
        **{cte: sql for dep in deps for cte, sql in _resolve_dependencies(dep).items()},
        name: _load_sql_files()[name],
    }
