"""Plain SQL statements of what some report jobs return, one file per job.

Each file states a job's result over the landed tables registered as views
under their table names.  The test suite runs them on DuckDB and compares
the rows with the Spark job's rows.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stating the result of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
