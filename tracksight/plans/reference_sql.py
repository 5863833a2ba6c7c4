"""Reference SQL for the jobs whose results SQL can state exactly.

Each ``sql/<name>.sql`` file computes, in plain SQL over views named after
the input tables, what the job of the same name returns.  They are used to
test the Spark plans against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``."""
    return resources.files("tracksight.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("tracksight.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
