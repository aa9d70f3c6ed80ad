"""Build the DuckDB reference statements that the queries are validated against.

A `.sql` file references the input tables by name. The directive `-- uses: a, b` makes the results
of other `.sql` files available as CTEs, and `-- trackpoints: a` makes the dependencies listed after
`a` read from it instead of the trackpoints table.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the query `name`."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Return a self-contained SQL statement for the query `name`."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(query: str) -> str:
    """Make a query self-contained by prepending its dependencies as CTEs."""
    ctes, trackpoints_table = [], "trackpoints"
    for name in _resolve_dependencies(query):
        body = _read_sql_file(name).replace(
            "FROM trackpoints", f"FROM {trackpoints_table}"
        )
        ctes.append(f"{name} AS (\n{body})")
        if name in _parse_directive("trackpoints", query):
            trackpoints_table = name
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query}\n)" if ctes else query
    )


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _parse_directive(directive: str, query: str) -> list[str]:
    match = re.search(rf"^-- {directive}: (.+)$", query, re.MULTILINE)
    return match[1].split(", ") if match else []


def _resolve_dependencies(query: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    chains = [
        [*_resolve_dependencies(_read_sql_file(name)), name]
        for name in _parse_directive("uses", query)
    ]
    return list(dict.fromkeys(name for chain in chains for name in chain))
