"""Reference SQL (DuckDB dialect) stating what each job returns, one ``<job>.sql`` per job.

The statements read the same tables registered as views under their table
names. They restate the rules independently of the Spark plans and are used
to check them; graph components are written as recursive queries, which are
only practical on small tables.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
