"""Each batch job against its DuckDB reference SQL, on the small tables and the odd ones."""

from __future__ import annotations

import compare
import pytest

from thermoflow.plans import jobs
from thermoflow.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    expected = compare.duckdb_rows(SQL[name], path)
    got = compare.spark_rows(getattr(jobs, name)(spark, path))
    assert compare.diff(got, expected) is None
