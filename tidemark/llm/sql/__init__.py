"""DuckDB reference SQL for the corpus queries. Statements expect a view named ``documents`` with unique ids."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the SQL statement from ``<name>.sql``."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
