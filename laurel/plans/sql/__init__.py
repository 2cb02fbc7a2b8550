"""Plain SQL statements of what some jobs compute, kept to check the jobs against an independent engine.

Each file is named for the job it states and reads views named like the stored tables.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The SQL text stating what the job `name` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def stated_jobs() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
