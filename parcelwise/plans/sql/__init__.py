"""Reference DuckDB SQL that defines each query's expected result over the input tables.

The tests compare the Spark queries against these statements, which favor clarity over
performance and share no code with the queries. A file may select from other files by listing them
as dependencies in a ``-- uses:`` comment.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            statements.update(_resolve_dependencies(dependency))
    return {**statements, name: sql}


def expected_sql(name: str) -> str:
    """Return the statement in ``<name>.sql`` with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
