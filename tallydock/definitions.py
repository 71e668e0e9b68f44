"""Reference SQL definitions of the queries.

A ``<query>.sql`` file next to a query's code defines its expected result in DuckDB SQL, favoring simplicity
over scalability. Tests compare each query against its reference SQL. A file can use the results of other
files as tables by declaring them on its first line: ``-- uses: <name>, <name>``.
"""

from collections.abc import Collection
from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def sql_files() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def build_standalone_sql(
    name: str, provided_tables: Collection[str] = ()
) -> str | None:
    """Build a single SQL statement for ``name`` over the input tables and ``provided_tables``.

    Returns None if the query or a dependency has no SQL definition, e.g. because it reads a workbook.
    """
    cte_names = _resolve_dependency_order(name, provided_tables)
    if any(cte_name not in sql_files() for cte_name in cte_names):
        return None
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_files()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependency_order(name: str, provided_tables: Collection[str]) -> list[str]:
    first_line = sql_files().get(name, "").partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    all_deps = [
        cte_name
        for dep in direct_deps
        if dep not in provided_tables
        for cte_name in _resolve_dependency_order(dep, provided_tables)
    ]
    return list(dict.fromkeys([*all_deps, name]))
