"""Reference DuckDB SQL that the tests use to verify query results.

The statements are written for clarity on small tables and share no code with the Spark jobs. A
file declares any dependencies on its first line, e.g. ``-- with: build_roster, enrich_roster``. A
second line such as ``-- where registry is: SELECT ...`` overrides one of their input tables.
"""

import re
from importlib.resources import files

_DEPENDENCY_PREFIX = "-- with:"
_REBIND_PATTERN = re.compile(r"^-- where (\w+) is: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named query."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained statement. Input tables must be registered under their own names."""
    return _prepend_ctes(_load_with_dependencies(name), f"SELECT * FROM {name}")


def _prepend_ctes(ctes: dict[str, str], query: str) -> str:
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\n{query}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load a SQL file and its transitive dependencies as named CTEs, in dependency order."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            ctes |= _load_with_dependencies(dependency.strip())
    if table_overrides := dict(_REBIND_PATTERN.findall(sql)):
        return {name: _prepend_ctes(table_overrides | ctes, sql)}
    return ctes | {name: sql}
