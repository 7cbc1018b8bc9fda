"""DuckDB SQL reference implementations of the jobs, used to validate the Spark results.

Each ``sql/<name>.sql`` file next to the jobs defines one table in terms of the feeds and the other
SQL files. The queries favor readability over scalability.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_table_sql(name: str, **table_overrides: str) -> str:
    """Build a query that computes the named table from the feeds, with its dependencies as CTEs.

    ``table_overrides`` replaces feeds or tables with others, e.g. ``users_raw="users_next"``.
    """
    override_statements = {
        feed: f"SELECT * FROM {table}\n" for feed, table in table_overrides.items()
    }
    statements = {**_load_statements(), **override_statements}
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        if table in statements and table not in ctes:
            for dependency in _TABLE_NAME_PATTERN.findall(statements[table]):
                add_cte(dependency)
            ctes[table] = f"{table} AS (\n{statements[table]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
