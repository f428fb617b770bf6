"""Reference implementations of the queries in plain DuckDB SQL.

The statements in the packages' `sql` folders favor readability over performance. They document the business
rules, and the tests compare the Spark jobs against them. One statement may select from another by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_sql_query(name: str) -> str:
    """Build a single query over the input tables for the statement `name`, with its dependencies as CTEs."""
    cte_names: list[str] = []

    def add_with_dependencies(statement_name: str) -> None:
        for dependency in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", statements()[statement_name]
        ):
            if dependency in statements() and dependency not in cte_names:
                add_with_dependencies(dependency)
        cte_names.append(statement_name)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
