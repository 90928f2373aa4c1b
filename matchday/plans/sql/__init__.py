"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` computes the job's result straight from the input tables,
registered as views under their table names. Tests run these statements with
DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
