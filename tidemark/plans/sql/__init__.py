"""Reference implementations of the queries in plain DuckDB SQL, over views named after the input tables.

``NAME.sql`` defines the expected result of the query ``NAME``, favoring clarity over performance.
A ``$other`` placeholder expands to the statement of that name, from this directory or from ``parts``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_FOLDER = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the SQL statement ``name``, recursively inlining its dependencies as subqueries."""
    (path,) = _FOLDER.rglob(f"{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{load_statement(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
