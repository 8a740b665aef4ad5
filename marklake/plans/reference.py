"""Reference SQL that states what a query returns, for checking the Spark jobs.

Each ``sql/<name>.sql`` file is a DuckDB statement over the input tables
registered as views under their own names.  It is written independently of
the Spark formulation (DuckDB's ASOF JOIN for the lookups, window functions
for the marks in force) so that agreement means something.
"""

from __future__ import annotations

from importlib.resources import files


def reference_sql_names() -> list[str]:
    folder = files("marklake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return files("marklake.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
