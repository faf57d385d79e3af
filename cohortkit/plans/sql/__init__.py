"""DuckDB statements that state what some jobs return, used as their tests.

Each file is named after the job it checks and reads the person tables and
the dictionary as views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
