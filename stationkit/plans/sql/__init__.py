"""DuckDB SQL stating what some jobs return, over the landed tables as views.

Used by the test suite to check the Spark jobs; each file is named after the
job whose result it computes.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have a SQL statement of their result."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def check_sql(name: str) -> str:
    """The SQL text computing the result of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
