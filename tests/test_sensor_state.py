"""The stateful stream operator works on groups of sensors, and its input comes one range at a time."""

from __future__ import annotations

import os
import random

import pandas as pd
import rows
from pyspark.sql import functions as F

from thermoflow.operators.windows import WINDOW_MS
from thermoflow.streaming import jobs, ordering, sensor_state
from thermoflow.streaming.sensor_state import Feeds


def _changes(count: int) -> pd.DataFrame:
    """Made-up readings of three sensors, some late and some twice."""
    rng = random.Random(5)
    found = [
        {"kind": "reading", "seq": n, "source_partition": 0, "source_offset": 0, "sensor_id": rng.choice("abc"), "t": rng.uniform(-9, 9),
         "reading_ts": pd.Timestamp(n, unit="s"), "record_ms": n * 20_000 - rng.choice([0, 0, 400_000]), "clock_ms": n * 20_000}
        for n in range(30, count)
    ]
    return pd.DataFrame(found + found[::7]).assign(late=None, closed_ms=None, user_id=None, alerts_json=None)


def test_a_group_of_sensors_equals_a_step_for_each_reading():
    changes, expected, states = _changes(900), [], {}
    folds, stream_time = {}, {}
    for r in changes.drop_duplicates("seq").sort_values("seq").itertuples():
        start = r.record_ms - r.record_ms % WINDOW_MS
        if start + WINDOW_MS > stream_time.get(r.sensor_id, 0):
            stream_time[r.sensor_id] = max(r.record_ms, stream_time.get(r.sensor_id, 0))
            key = r.sensor_id, start
            folds[key] = (folds[key] + r.t) / 2 if key in folds else r.t
            expected.append((r.seq, r.sensor_id, start, folds[key]))
    got = []
    for part in (changes[changes.seq < 400], changes[changes.seq >= 350]):
        (frame,) = sensor_state.process_sensors(part, states, Feeds(updates=True))
        got += frame[["seq", "sensor_id", "window_start_ms", "current_temp"]].itertuples(index=False, name=None)
    assert sorted(got) == expected


def test_a_micro_batch_gives_one_row_for_each_sensor_or_window():
    """The last update of each, and not every update, leaves the state for tables that keep only that one."""
    changes = _changes(900)
    (every,) = sensor_state.process_sensors(changes, {}, Feeds(updates=True))
    for last_of, key in (("sensor", ["sensor_id"]), ("window", ["sensor_id", "window_start_ms"])):
        (got,) = sensor_state.process_sensors(changes, {}, Feeds(updates=True, last_of=last_of))
        expected = every.sort_values("seq").drop_duplicates(key, keep="last")
        columns = ["seq", "sensor_id", "window_start_ms", "current_temp"]
        assert len(got) < len(every) and sorted(got[columns].values.tolist()) == sorted(expected[columns].values.tolist())


def test_a_window_with_many_readings_equals_a_step_for_each(monkeypatch):
    changes = _changes(900)
    changes["record_ms"] = changes.seq * 300
    (short,) = sensor_state.process_sensors(changes, {}, Feeds(updates=True))
    monkeypatch.setattr(sensor_state, "STEPS", 10_000)
    (stepwise,) = sensor_state.process_sensors(changes, {}, Feeds(updates=True))
    pd.testing.assert_frame_equal(short, stepwise)


def test_ranges_are_short_only_where_a_group_has_many_rows(spark, tmp_path, monkeypatch):
    """The rows of a group are in memory together, so they and not only all rows limit a range."""
    monkeypatch.setattr(ordering, "ROWS_PER_GROUP", 100)
    for name, sensors, ranges in (("many", 300, 1), ("one", 1, 3)):
        made = [(n, f"sensor {n % sensors}", 1.0, n) for n in range(300)]
        rows.readings(spark, made).write.parquet(f"{tmp_path}/{name}/sensor_readings.parquet")
        assert jobs.smoothed_updates_stream(spark, f"{tmp_path}/{name}").count() == 300
        ordered = jobs.job_path(spark, "smoothed_updates_stream", f"{tmp_path}/{name}").removeprefix("file:") + "/generation=0/ordered"
        assert len([f for f in os.listdir(ordered) if f.startswith("batch=")]) == ranges


def test_state_is_called_for_groups_and_not_for_each_sensor(spark, tmp_path, monkeypatch):
    """With more sensors than groups, each group has one state."""
    made = [(n, f"sensor {n}", 1.0, n) for n in range(3 * sensor_state.GROUPS)]
    rows.readings(spark, made).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    assert jobs.current_feed_stream(spark, str(tmp_path)).count() == len(made)
    checkpoint = jobs.job_path(spark, "current_feed_stream", str(tmp_path)) + "/generation=0/checkpoint"
    assert spark.read.format("statestore").load(checkpoint).count() <= sensor_state.GROUPS


def test_every_range_has_the_files_of_one_micro_batch(spark, tmp_path):
    few = spark.createDataFrame([(True, 1), (True, 2)], "usable boolean, seq long")
    for number, part in enumerate((few, few.where("false"))):
        ordering._write_range(part, str(tmp_path), number)
        files = [f for f in os.listdir(f"{tmp_path}/batch={number}") if f.endswith(".parquet")]
        assert len(files) == ordering.FILES_PER_RANGE
    assert sorted(r.seq for r in spark.read.parquet(str(tmp_path)).where("usable").collect()) == [1, 2]


def test_ranges_are_dealt_into_files_of_their_own(spark):
    """A range is read by several tasks, and none of its files holds rows of another range."""
    parts = ordering._deal(spark.range(3000).withColumnRenamed("id", "seq"), [999, 1999])
    files = []
    for n, part in enumerate(parts):
        found = part.select("seq", F.input_file_name().alias("file")).collect()
        assert sorted(r.seq for r in found) == [*range(1000 * n, 1000 * (n + 1))]
        files.append({r.file for r in found})
    assert [len(f) for f in files] == [ordering.FILES_PER_RANGE] * 3
    assert len(set.union(*files)) == 3 * ordering.FILES_PER_RANGE
