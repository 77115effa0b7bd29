"""Reference DuckDB queries for job outputs. Tests compare each job against the SQL file of the same name.

A file named ``_<name>.sql`` defines a view that queries can reference as ``<name>``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_equivalent_statements() -> dict[str, str]:
    """Return SQL statements keyed by job name, with referenced views prepended as CTEs."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(files(__name__).iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
    views = {name[1:]: sql for name, sql in sql_by_name.items() if name.startswith("_")}

    def prepend_ctes(statement: str) -> str:
        referenced_views = [
            name for name in views if re.search(rf"\b{name}\b", statement)
        ]
        ctes = ",\n".join(
            f"{name} AS (\n{prepend_ctes(views[name])})" for name in referenced_views
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{statement})"
            if referenced_views
            else statement
        )

    return {
        name: prepend_ctes(sql)
        for name, sql in sql_by_name.items()
        if not name.startswith("_")
    }
