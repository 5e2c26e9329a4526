"""Load the single-node reference SQL for the built-in queries.

The ``.sql`` file next to a query defines its expected result without regard for scalability, and
the tests compare the query's output against it. The SQL uses the DuckDB dialect, with the
snapshot's tables as views and the time zone set to UTC. A ``-- uses: a, b`` directive includes
other files as CTEs.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_plain_sql(name: str) -> bool:
    return any(PACKAGE_DIR.rglob(f"{name}.sql"))


def load_plain_sql(name: str) -> str:
    """Return the statement in the package's ``<name>.sql``, with its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}
    _load_with_dependencies(name, sql_by_name)
    statement = sql_by_name.pop(name)
    if not sql_by_name:
        return statement
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _load_with_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    """Load a SQL file into ``sql_by_name`` after recursively loading its dependencies."""
    if name in sql_by_name:
        return
    (path,) = PACKAGE_DIR.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for dependencies in USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            _load_with_dependencies(dependency, sql_by_name)
    sql_by_name[name] = sql
