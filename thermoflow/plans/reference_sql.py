"""DuckDB reference SQL for the batch jobs, kept as ``sql/<job>.sql`` beside this module.

Each file computes a job's result over the landed tables registered as views under their
table names; the tests run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("thermoflow.plans").joinpath("sql")
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
