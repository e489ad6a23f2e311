"""Reference SQL queries that define the expected job output for the demo shop and its dates.

The queries target DuckDB and are not designed to scale. Tests compare each job with its
reference query, stored next to the job as ``<name>.sql``. A query declares its dependencies in a
``-- uses: a, b`` header. The ``export_rows`` table is the daily export unless a
``-- reads: table`` header overrides it.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def build_statement(name: str) -> str:
    """Build a single query over the input tables, with all its dependencies inlined as CTEs."""
    (export_table,) = _parse_header(name, "reads") or ["ga4_events"]
    ctes = [
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    cte_sql = ",\n".join([f"export_rows AS (SELECT * FROM {export_table})", *ctes])
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether a reference query exists for ``name``."""
    return name in _load_sql_files()


def _resolve_dependencies(name: str) -> list[str]:
    return [
        *(
            dep
            for direct_dep in _parse_header(name, "uses")
            for dep in _resolve_dependencies(direct_dep)
        ),
        name,
    ]


def _parse_header(name: str, header_key: str) -> list[str]:
    match = re.search(
        rf"^-- {header_key}: (.+)$", _load_sql_files()[name], re.MULTILINE
    )
    return match[1].split(", ") if match else []


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }
