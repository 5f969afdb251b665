"""Streaming jobs equal their batch jobs, whatever the micro-batch cuts, across a restart."""

from __future__ import annotations

import os
import shutil
import time
from collections import Counter

import compare
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from thermoflow import schemas
from thermoflow.plans import jobs
from thermoflow.session import job_path
from thermoflow.streaming import jobs as sjobs
from thermoflow.streaming import ordering

TABLES = ["sensor_readings", "alert_rule_updates", "temperature_log", "alert_config_log", "temperature_alert_log", "http_requests"]
ORDER = {"http_requests": "request_id"}


def _split(src: str, dst: str, pieces: int) -> list[list[str]]:
    """Cut every table into ``pieces`` files at the same order boundaries (seq, so that the
    i-th files of all tables together form one stretch of arrivals); returns the file
    names of each piece."""
    os.makedirs(dst, exist_ok=True)
    tables = {t: pq.read_table(f"{src}/{t}.parquet") for t in TABLES}
    seqs = sorted(set(tables["sensor_readings"]["seq"].to_pylist()) | set(tables["alert_rule_updates"]["seq"].to_pylist()))
    bounds = [seqs[len(seqs) * i // pieces] for i in range(1, pieces)]
    files = [[] for _ in range(pieces)]
    for name, table in tables.items():
        col = ORDER.get(name, "seq")
        values = sorted(table[col].to_pylist())
        cuts = bounds if col == "seq" else [values[len(values) * i // pieces] for i in range(1, pieces)]
        lo = None
        for i in range(pieces):
            hi = cuts[i] if i < len(cuts) else None
            mask = None
            if lo is not None:
                mask = pc.greater_equal(table[col], lo)
            if hi is not None:
                m = pc.less(table[col], hi)
                mask = m if mask is None else pc.and_(mask, m)
            part = table if mask is None else table.filter(mask)
            files[i].append(f"{name}-{i:03d}.parquet")
            pq.write_table(part, f"{dst}/staging-{files[i][-1]}")
            lo = hi
    return files


def _publish(dst: str, names: list[str], stamp: int) -> None:
    for n in names:
        shutil.move(f"{dst}/staging-{n}", f"{dst}/{n}")
        os.utime(f"{dst}/{n}", (stamp, stamp))


PAIRS = [
    ("alert_feed_stream", "alert_feed"),
    ("current_feed_stream", "current_feed"),
    ("smoothed_updates_stream", "smoothed_updates"),
    ("smoothed_windows_stream", "smoothed_windows"),
    ("latest_by_sensor_stream", "latest_by_sensor"),
    ("latest_rules_stream", "latest_rules"),
    ("rules_by_sensor_stream", "rules_by_sensor"),
    ("decode_readings_log_stream", "decode_readings_log"),
    ("decode_rule_log_stream", "decode_rule_log"),
    ("notification_outbox_stream", "notification_outbox"),
    ("alert_feed_from_logs_stream", "alert_feed_from_logs"),
    ("sensor_feeds_stream", "sensor_feeds"),
    ("alert_deliveries_stream", "alert_deliveries"),
    ("alert_feed_partition_scope_stream", "alert_feed_partition_scope"),
]


@pytest.fixture(scope="module")
def cut_inputs(data_dir, tmp_path_factory):
    src = f"{data_dir}/sf0.001"
    dst = str(tmp_path_factory.mktemp("cut"))
    files = _split(src, dst, 4)
    return src, dst, files


@pytest.mark.parametrize("stream_job,batch_job", PAIRS)
def test_stream_equals_batch_across_cuts_and_restart(spark, cut_inputs, stream_job, batch_job):
    src, dst, files = cut_inputs
    folder = f"{dst}/{stream_job}"
    os.makedirs(folder)
    for piece in files:
        for n in piece:
            shutil.copy(f"{dst}/staging-{n}", f"{folder}/staging-{n}")
    run = getattr(sjobs, stream_job)
    _publish(folder, files[0], 1_000_000)
    _publish(folder, files[1], 1_000_001)
    run(spark, folder, max_files=1)  # first start: two micro-batches
    for i, piece in enumerate(files[2:]):
        _publish(folder, piece, 2_000_000 + i)
    got = run(spark, folder, max_files=1)  # restart from the checkpoint
    again = run(spark, folder, max_files=1)  # a rerun with nothing new adds nothing
    expected = getattr(jobs, batch_job)(spark, src)
    assert compare.diff(compare.spark_rows(got), compare.spark_rows(expected)) is None
    assert again.count() == got.count()


def test_ingest_stream_routes_each_request_once(spark, cut_inputs):
    src, dst, files = cut_inputs
    folder = f"{dst}/ingest"
    os.makedirs(folder)
    for piece in files:
        for n in piece:
            shutil.copy(f"{dst}/staging-{n}", f"{folder}/staging-{n}")
    _publish(folder, files[0], 1_000_000)
    sjobs.ingest_requests_stream(spark, folder, max_files=1)
    for i, piece in enumerate(files[1:]):
        _publish(folder, piece, 2_000_000 + i)
    got = sjobs.ingest_requests_stream(spark, folder, max_files=1)
    temps = jobs.ingest_readings(spark, src).select("request_id", "key", "value")
    confs = jobs.ingest_rule_updates(spark, src).select("request_id", "key", "value")
    assert got.count() == got.select("request_id").distinct().count()
    assert sorted(got.filter("topic = 'temperatures'").drop("topic").collect()) == sorted(temps.collect())
    assert sorted(got.filter("topic = 'alert-configurations'").drop("topic").collect()) == sorted(confs.collect())


def test_stream_with_no_input_yet_is_empty(spark, tmp_path):
    folder = str(tmp_path / "nothing")
    os.makedirs(folder)
    assert sjobs.current_feed_stream(spark, folder).count() == 0


@pytest.mark.parametrize("stream_job,batch_job", [
    ("alert_feed_stream", "alert_feed"), ("sensor_feeds_stream", "sensor_feeds"), ("alert_feed_partition_scope_stream", "alert_feed_partition_scope"),
])
def test_tables_of_unequal_part_files_give_the_batch_result(spark, data_dir, tmp_path, stream_job, batch_job):
    """One table read ahead of the other loses nothing, and folders of part files are read."""
    src, folder = f"{data_dir}/sf0.001", str(tmp_path / "parts")
    spark.read.parquet(f"{src}/sensor_readings.parquet").repartition(5, "seq").write.parquet(f"{folder}/sensor_readings.parquet")
    spark.read.parquet(f"{src}/alert_rule_updates.parquet").coalesce(1).write.parquet(f"{folder}/alert_rule_updates.parquet")
    got = getattr(sjobs, stream_job)(spark, folder, max_files=1)
    expected = getattr(jobs, batch_job)(spark, src)
    assert compare.diff(compare.spark_rows(got), compare.spark_rows(expected)) is None


def test_a_batch_that_failed_half_way_or_before_its_commit_is_done_once(spark, data_dir, tmp_path):
    src, folder = f"{data_dir}/sf0.001", str(tmp_path / "replay")
    os.makedirs(folder)
    shutil.copy(f"{src}/sensor_readings.parquet", folder)
    first = sorted(sjobs.current_feed_stream(spark, folder).collect())
    base = job_path(spark, "current_feed_stream", folder).removeprefix("file:") + "/generation=0"
    commits = [f for f in os.listdir(f"{base}/checkpoint/commits") if f.lstrip(".").split(".")[0].isdigit()]
    last = max(int(f) for f in commits if f.isdigit())
    for name in commits:
        if name.lstrip(".").split(".")[0] == str(last):
            os.remove(f"{base}/checkpoint/commits/{name}")
    os.remove(f"{base}/current/batch={last}/_SUCCESS")
    assert sorted(sjobs.current_feed_stream(spark, folder).collect()) == first


def _write_parts(spark, src: str, folder: str, table: str, part: str, condition: str) -> None:
    spark.read.parquet(f"{src}/{table}.parquet").where(condition).coalesce(1).write.parquet(f"{folder}/{table}-{part}.parquet")


@pytest.mark.parametrize("stream_job,batch_job", [
    ("alert_feed_stream", "alert_feed"), ("alert_deliveries_stream", "alert_deliveries"), ("alert_feed_partition_scope_stream", "alert_feed_partition_scope"),
])
def test_an_input_that_lands_after_a_stop_changes_nothing(spark, data_dir, tmp_path, stream_job, batch_job):
    """Each run sees the readings far ahead of the rules; the last one brings rows from everywhere."""
    src, folder = f"{data_dir}/sf0.001", str(tmp_path)
    middle = spark.read.parquet(f"{src}/sensor_readings.parquet").agg({"seq": "avg"}).first()[0]
    run = getattr(sjobs, stream_job)
    steps = [("sensor_readings", f"seq < {middle} and seq % 97 <> 0"), ("alert_rule_updates", f"seq < {middle / 2}"),
             ("sensor_readings", f"seq >= {middle}"), ("alert_rule_updates", f"seq >= {middle / 2}"), ("sensor_readings", f"seq < {middle} and seq % 97 = 0")]
    for n, (table, condition) in enumerate(steps):
        _write_parts(spark, src, folder, table, str(n), condition)
        got = run(spark, folder)
        if n == 3:
            assert got.count() > 0
    assert compare.diff(compare.spark_rows(got), compare.spark_rows(getattr(jobs, batch_job)(spark, src))) is None


def test_ranges_of_a_run_that_stopped_early_lose_no_rows(spark, data_dir, tmp_path):
    src, folder = f"{data_dir}/sf0.001", str(tmp_path)
    middle = spark.read.parquet(f"{src}/sensor_readings.parquet").agg({"seq": "avg"}).first()[0]
    _write_parts(spark, src, folder, "sensor_readings", "a", f"seq < {middle}")
    sjobs.smoothed_updates_stream(spark, folder)
    base = job_path(spark, "smoothed_updates_stream", folder).removeprefix("file:")
    os.remove(f"{base}/generation=0/ordered/batch=0/_SUCCESS")
    # a further range that no cut has recorded, as a crash would leave it
    shutil.copytree(f"{base}/generation=0/ordered/batch=0", f"{base}/generation=0/ordered/batch=2")
    _write_parts(spark, src, folder, "sensor_readings", "b", f"seq >= {middle}")
    got = sjobs.smoothed_updates_stream(spark, folder)
    assert compare.diff(compare.spark_rows(got), compare.spark_rows(jobs.smoothed_updates(spark, src))) is None


def test_an_older_update_of_another_user_is_kept(spark, tmp_path):
    """Made-up updates: user b's comes later but is older."""
    def land(name, *rows):
        spark.createDataFrame([(*r, 0, 0, []) for r in rows], schemas.RULE_UPDATES).write.parquet(f"{tmp_path}/alert_rule_updates-{name}.parquet")

    land("1", (10, "a", "s"))
    sjobs.rules_by_sensor_stream(spark, str(tmp_path))
    land("2", (5, "b", "s"), (4, "a", "s"))
    assert sjobs.rules_by_sensor_stream(spark, str(tmp_path)).first().subscribers == {"a": [], "b": []}


def _live_checks(rows, started: int, ended: int) -> None:
    assert len({(r.feed, r.seq, r.user_id, r.rule_pos) for r in rows}) == len(rows)
    rows = sorted(rows, key=lambda r: (r.seq, -1 if r.rule_pos is None else r.rule_pos))
    clocks = [r.processed_ms for r in rows]
    assert clocks == sorted(clocks) and started <= clocks[0] and clocks[-1] <= ended
    last = {}
    for r in rows:
        key = (r.feed, r.sensor_id, r.user_id, r.name)
        assert r.passed == (key not in last or r.processed_ms - last[key] > r.interval_ms)
        if r.passed:
            last[key] = r.processed_ms


def test_live_feeds_pass_a_key_again_after_its_interval(spark, data_dir, tmp_path, monkeypatch):
    src, folder, now = f"{data_dir}/sf0.001", str(tmp_path), time.time_ns()
    middle = spark.read.parquet(f"{src}/sensor_readings.parquet").agg({"seq": "avg"}).first()[0]
    monkeypatch.setattr(ordering.time, "time_ns", lambda: now)
    earlier = set()
    for n, condition in enumerate((f"seq < {middle}", f"seq >= {middle}", "seq < 100")):
        for table in ("sensor_readings", "alert_rule_updates"):
            _write_parts(spark, src, folder, table, str(n), condition)
        rows = sjobs.live_feeds_stream(spark, folder).collect()
        assert earlier <= set(rows)
        earlier = set(rows)
        now += 90_000_000_000
    _live_checks(rows, (now - 270_000_000_000) // 1_000_000, now // 1_000_000)
    assert any(r.passed and r.processed_ms > min(x.processed_ms for x in rows) for r in rows)
    facts = lambda df, *keys: Counter(tuple(r) for r in df.select(*keys, "current_temp").collect())
    live = spark.createDataFrame(rows, sjobs.LIVE)
    assert facts(live.where("feed = 'current'"), "seq", "sensor_id") == facts(jobs.smoothed_updates(spark, src), "seq", "sensor_id")
    matches = jobs.match_rule_changes(spark, src)
    assert facts(live.where("feed = 'alert'"), "seq", "user_id", "rule_pos") == facts(matches, "seq", "user_id", "rule_pos")
