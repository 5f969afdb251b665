"""Physical-plan checks: no row-at-a-time Python, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from thermoflow.plans import jobs
from thermoflow.streaming import jobs as stream_jobs
from thermoflow.streaming import ordering


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["alert_feed", "current_feed", "join_changes", "smoothed_windows", "drop_late_by_partition", "decode_rule_log",
     "render_notifications", "ingest_rule_updates", "rule_versions", "latest_rules"],
)
def test_no_row_at_a_time_python_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.drop_late_by_sensor(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<seq:bigint,sensor_id:string,t:double,record_ms:bigint>" in plan
    assert "IsNotNull(sensor_id)" in plan  # the filter reaches the parquet scan
    plan = _plan(jobs.latest_rules(spark, f"{data_dir}/sf0.001"))
    assert "clock_ms" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name, shuffles", [("drop_late_by_sensor", 1), ("drop_late_by_partition", 1), ("join_changes", 2), ("rule_versions", 1)])
def test_scans_shuffle_their_rows_once(spark, data_dir, name, shuffles):
    """The change join has two scans: the value per sensor, and the list per sensor and user."""
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert plan.count("REPARTITION_BY_COL") == shuffles


def test_lateness_by_partition_leaves_the_changes_in_place(spark, data_dir):
    readings = spark.read.parquet(f"{data_dir}/sf0.001/sensor_readings.parquet")
    plan = _plan(ordering._judged(stream_jobs.reading_changes(readings), ordering.FIRST, "seq"))
    assert "Window" not in plan.replace("window_", "")
    assert "hashpartitioning" not in plan


def test_state_gets_few_tasks(spark, tmp_path):
    """Starting a stream with state leaves the session's own setting as it was."""
    before, seen = spark.conf.get(ordering.PARTITIONS), []
    spark.range(10).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema("id long").parquet(f"{tmp_path}/in")
    ordering.run_stream(stream, lambda df, _: seen.append(df.sparkSession.conf.get(ordering.PARTITIONS)), f"{tmp_path}/state", 1)
    assert seen == ["1"]
    assert spark.conf.get(ordering.PARTITIONS) == before
