"""Simple reference implementations of the queries in DuckDB SQL.

Tests compare each query's result with that of its reference statement. Statements refer to input
tables and other statements by name. This module is not used by production jobs.
"""

import re
from importlib import resources

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_statement_names() -> set[str]:
    """Return the names of all statements, both full queries and shared subqueries."""
    entries = resources.files(__name__).iterdir()
    return {
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def build_duckdb_sql(name: str) -> str:
    """Return the named statement as standalone SQL that depends only on the input tables."""
    return with_dependencies(_load_statement(name))


def with_dependencies(query: str) -> str:
    """Prepend every statement that ``query`` depends on as a common table expression (CTE)."""
    statement_names = list_statement_names()
    ctes: dict[str, str] = {}

    def add_dependencies(sql_text: str) -> None:
        for name in _RELATION_PATTERN.findall(sql_text):
            if name in statement_names and name not in ctes:
                add_dependencies(_load_statement(name))
                ctes[name] = f"{name} AS MATERIALIZED (\n{_load_statement(name)})"

    add_dependencies(query)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
        if ctes
        else query
    )


def _load_statement(name: str) -> str:
    """Load a statement's SQL, recursively expanding ``-- include <name>`` directives."""
    sql_text = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"-- include (\w+)\n", lambda match: _load_statement(match[1]), sql_text
    )
