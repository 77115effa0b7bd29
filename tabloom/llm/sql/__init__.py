"""DuckDB reference queries that the tests compare job output against. They assume unique ids."""

from __future__ import annotations

from importlib.resources import files


def load_statement(name: str) -> str:
    """Read the SQL statement from the packaged file ``<name>.sql``."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
