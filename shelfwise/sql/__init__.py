"""DuckDB SQL that states independently what several jobs return.

Each file ``NAME.sql`` is one SELECT over the source tables registered as
views under their own names; it is the executable specification of the job of
the same name in :mod:`shelfwise.jobs`, used to test that job.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a SQL specification."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL text of one job's specification."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Every specification by job name."""
    return {n: load(n) for n in available()}
