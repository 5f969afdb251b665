"""Boundary cases of the feeds, each on a few hand-built rows."""

from __future__ import annotations

import rows as R
from pyspark.sql import functions as F

from thermoflow.operators import rules, windows


def _vals(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


def test_fold_and_window_edge(spark):
    r = R.readings(spark, [(1, "a", 10.0, 0), (2, "a", 20.0, 60000), (3, "a", 40.0, 299999), (4, "a", 50.0, 300000)])
    got = _vals(windows.smoothed_updates(r), "seq", "window_start_ms", "current_temp")
    assert got == [(1, R.BASE_MS, 10.0), (2, R.BASE_MS, 15.0), (3, R.BASE_MS, 27.5), (4, R.BASE_MS + 300000, 50.0)]
    last = windows.smoothed_windows(r).orderBy("window_start_ms").collect()
    assert [x.current_temp for x in last] == [27.5, 50.0]
    assert last[0].window_end_ms - last[0].window_start_ms == 300000


def test_fold_is_order_dependent_not_a_mean(spark):
    r = R.readings(spark, [(1, "a", 40.0, 0), (2, "a", 20.0, 1), (3, "a", 10.0, 2)])
    assert [x.current_temp for x in windows.smoothed_windows(r).collect()] == [20.0]


def test_copies_count_once(spark):
    r = R.readings(spark, [(1, "a", 10.0, 0), (1, "a", 10.0, 0), (2, "a", 20.0, 1)])
    assert _vals(windows.smoothed_updates(r), "seq", "current_temp") == [(1, 10.0), (2, 15.0)]


def test_unusable_readings_ignored(spark):
    r = R.readings(spark, [(1, "a", float("nan"), 0), (2, None, 5.0, 0), (3, "a", None, 0), (4, "a", 8.0, 0), (5, "a", float("inf"), 0)])
    assert _vals(windows.smoothed_updates(r), "seq", "current_temp") == [(4, 8.0)]


def test_late_rows_by_scope(spark):
    r = R.readings(
        spark,
        [(1, "a", 1.0, 200000, 0), (2, "a", 1.0, 100000, 0), (3, "b", 1.0, 300000, 0),
         (4, "a", 1.0, 299999, 0), (5, "c", 1.0, 299999, 1), (6, "b", 1.0, 299999, 0)],
    )
    by_sensor = dict(_vals(windows.late_flags(r, windows.SENSOR_SCOPE), "seq", "late"))
    by_part = dict(_vals(windows.late_flags(r, windows.PARTITION_SCOPE), "seq", "late"))
    assert by_part == {1: False, 2: False, 3: False, 4: True, 5: False, 6: True}
    assert by_sensor == {1: False, 2: False, 3: False, 4: False, 5: False, 6: True}
    kept = dict(_vals(windows.kept_readings(r, windows.PARTITION_SCOPE).withColumn("k", F.lit(1)), "seq", "k"))
    assert set(kept) == {1, 2, 3, 5}
    # the last arrival wins the reading time, not the latest record time
    w = windows.smoothed_windows(r.filter("seq <= 2")).collect()[0]
    assert w.seq == 2 and w.reading_ts == R.ts(100000)


def test_invalid_rule_update_leaves_list_in_force(spark):
    u = R.rule_updates(spark, [(1, "u", "s", 0, [R.rule("hot", 0, 100, 1000)]), (2, "u", "s", 1, [R.rule(None, 0, 100, 1000)]),
                               (3, "u", "s", 2, [R.rule("x", float("nan"), 1, 1)]), (4, "u", "s", 3, None)])
    latest = rules.latest_rules(u).collect()
    assert len(latest) == 1 and latest[0].seq == 1
    versions = rules.rule_versions(u).collect()
    assert [(v.valid_from_seq, v.valid_to_seq) for v in versions] == [(1, None)]
