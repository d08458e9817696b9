"""Brute-force reference implementations of the named queries in DuckDB SQL.

Each ``<query>.sql`` builds on the common table expressions (CTEs) in ``terms.sql``. The tests compare
the Spark query results against these implementations.
"""

from __future__ import annotations

import re
from importlib.resources import files

_CTE_FILE_STEM = "terms"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL implementation."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        {name.removesuffix(".sql") for name in names if name.endswith(".sql")}
        - {_CTE_FILE_STEM}
    )


def get_query_sql(query_name: str) -> str:
    """Return a self-contained SQL statement for the named query."""
    return prepend_ctes(_read_sql_file(query_name))


def prepend_ctes(body: str) -> str:
    """Prepend only the CTEs that the statement depends on, directly or transitively."""
    required_ctes = []
    for cte in reversed(_read_sql_file(_CTE_FILE_STEM).split("\n\n")):
        cte_name = re.search(r"^(\w+) AS", cte, re.MULTILINE).group(1)
        if any(re.search(rf"\b{cte_name}\b", sql) for sql in (body, *required_ctes)):
            required_ctes.insert(0, cte)
    cte_sql = ",\n".join(required_ctes)
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body}\n)" if required_ctes else body
