"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables,
and returns the job's result as a DataFrame.

Jobs that publish a table write it under ``spark.checkpoint.dir`` (see
``thermoflow.session``) with an idempotent writer, and return the table read back, so a
rerun over the same input adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.timefmt import epoch_millis
from thermoflow.operators import matching, notify, reports, rules, throttle, windows
from thermoflow.plans import feeds
from thermoflow.session import job_path, materialize
from thermoflow.sources import ingest, logs, sinks
from thermoflow.sources.tables import read_table

ALERT_KEY = ["seq", "target_id", "rule_pos"]


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def _rule_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_rule_updates")


def _path(spark: SparkSession, job: str, folder: str, table: str) -> str:
    return f"{job_path(spark, job, folder)}/{table}"


# --- windows and the fold ---------------------------------------------------------------


def assign_windows(spark: SparkSession, folder: str) -> DataFrame:
    r = windows.dedupe_by_seq(windows.clean_readings(_readings(spark, folder)))
    return windows.assign_windows(r).select("seq", "sensor_id", "record_ms", "window_start_ms", "window_end_ms")


def drop_late_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return windows.late_flags(_readings(spark, folder), windows.SENSOR_SCOPE).select(
        "seq", "sensor_id", "window_start_ms", "stream_time_ms", "late"
    )


def drop_late_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    return windows.late_flags(_readings(spark, folder), windows.PARTITION_SCOPE).select(
        "seq", "sensor_id", "source_partition", "window_start_ms", "stream_time_ms", "late"
    )


def smoothed_windows(spark: SparkSession, folder: str) -> DataFrame:
    return windows.smoothed_windows(_readings(spark, folder))


def smoothed_updates(spark: SparkSession, folder: str) -> DataFrame:
    return windows.smoothed_updates(_readings(spark, folder)).select(
        "seq", "sensor_id", "window_start_ms", "current_temp", "reading_ts"
    )


def latest_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return windows.latest_by_sensor(windows.smoothed_updates(_readings(spark, folder)))


def dedupe_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readings with replayed copies removed, merged into a table by seq."""
    deduped = windows.dedupe_by_seq(_readings(spark, folder))
    return sinks.append_new(deduped, _path(spark, "dedupe_sensor_readings", folder, "readings"), ["seq"])


# --- rule tables ------------------------------------------------------------------------


def latest_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rules.latest_rules(_rule_updates(spark, folder))


def rule_versions(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rule_versions(_rule_updates(spark, folder))


def rules_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rules_by_sensor(_rule_updates(spark, folder))


def join_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    latest = windows.latest_by_sensor(windows.smoothed_updates(_readings(spark, folder)))
    return rules.join_snapshot(latest, rules.rules_by_sensor(_rule_updates(spark, folder)))


def explode_rules_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    latest = windows.latest_by_sensor(windows.smoothed_updates(_readings(spark, folder)))
    return rules.explode_snapshot(latest, _rule_updates(spark, folder))


def match_rules_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return rules.in_range(explode_rules_snapshot(spark, folder))


def join_changes(spark: SparkSession, folder: str) -> DataFrame:
    readings = _readings(spark, folder)
    return rules.join_changes(windows.smoothed_updates(readings), _rule_updates(spark, folder), readings)


def explode_rule_changes(spark: SparkSession, folder: str) -> DataFrame:
    return rules.explode_changes(join_changes(spark, folder))


def match_rule_changes(spark: SparkSession, folder: str) -> DataFrame:
    return matching.match_changes(windows.smoothed_updates(_readings(spark, folder)), _rule_updates(spark, folder))


# --- feeds ------------------------------------------------------------------------------


def _write_current(spark: SparkSession, job: str, folder: str, current: DataFrame) -> DataFrame:
    return sinks.append_new(current, _path(spark, job, folder, "current"), ["seq"])


def _write_alerts(spark: SparkSession, job: str, folder: str, alerts: DataFrame) -> DataFrame:
    return sinks.append_new(alerts, _path(spark, job, folder, "alerts"), ALERT_KEY)


def current_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _write_current(spark, "current_feed", folder, feeds.current_feed(_readings(spark, folder)))


def current_feed_partition_scope(spark: SparkSession, folder: str) -> DataFrame:
    cur = feeds.current_feed(_readings(spark, folder), windows.PARTITION_SCOPE)
    return _write_current(spark, "current_feed_partition_scope", folder, cur)


def current_feed_live_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The current feed throttled by the wall clock of this run instead of the recorded one."""
    updates = throttle.with_live_clock(windows.smoothed_updates(_readings(spark, folder)))
    return feeds.current_from_updates(updates)


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    alerts = feeds.alert_feed(_readings(spark, folder), _rule_updates(spark, folder))
    return _write_alerts(spark, "alert_feed", folder, alerts)


def alert_feed_partition_scope(spark: SparkSession, folder: str) -> DataFrame:
    alerts = feeds.alert_feed(_readings(spark, folder), _rule_updates(spark, folder), windows.PARTITION_SCOPE)
    return _write_alerts(spark, "alert_feed_partition_scope", folder, alerts)


def alert_feed_live_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The alert feed with cooldowns on the wall clock of this run instead of the recorded one."""
    updates = throttle.with_live_clock(windows.smoothed_updates(_readings(spark, folder)))
    rule_updates = throttle.with_live_clock(_rule_updates(spark, folder))
    return feeds.alerts_from_updates(updates, rule_updates)


def sensor_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds from a single smoothing: the updates are written once and read by both."""
    base = job_path(spark, "sensor_feeds", folder)
    updates = sinks.append_new(windows.smoothed_updates(_readings(spark, folder)), f"{base}/updates", ["seq"])
    cur = sinks.append_new(feeds.current_from_updates(updates), f"{base}/current", ["seq"])
    alerts = sinks.append_new(feeds.alerts_from_updates(updates, _rule_updates(spark, folder)), f"{base}/alerts", ALERT_KEY)
    return feeds.tag_current(cur).unionByName(feeds.tag_alerts(alerts))


def publish_current_log(spark: SparkSession, folder: str) -> DataFrame:
    log = logs.encode_current(feeds.current_feed(_readings(spark, folder)))
    return sinks.append_new(log, _path(spark, "publish_current_log", folder, "log"), ["seq"])


def publish_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    alerts = feeds.alert_feed(_readings(spark, folder), _rule_updates(spark, folder))
    return sinks.append_new(logs.encode_alerts(alerts), _path(spark, "publish_alert_log", folder, "log"), ALERT_KEY)


# --- logs -------------------------------------------------------------------------------


def _decoded(spark: SparkSession, folder: str, table: str, decoder, columns, job: str):
    """(typed rows, rejects table) of a log. The log is parsed once: the decoded rows are
    checkpointed (raw text kept only for rejected records) and both outputs, and every
    later step, read that instead of parsing the JSON again."""
    decoded = decoder(read_table(spark, folder, table))
    slim = materialize(decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))
    ok, rejects = logs.split(slim, columns)
    return ok, sinks.append_new(rejects, _path(spark, job, folder, "rejects"), ["seq"])


def decode_readings_log(spark: SparkSession, folder: str) -> DataFrame:
    ok, _ = _decoded(spark, folder, "temperature_log", logs.decode_readings, logs.READING_COLUMNS, "decode_readings_log")
    return ok


def readings_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder, "temperature_log", logs.decode_readings, logs.READING_COLUMNS, "decode_readings_log")[1]


def decode_rule_log(spark: SparkSession, folder: str) -> DataFrame:
    ok, _ = _decoded(spark, folder, "alert_config_log", logs.decode_rule_updates, logs.RULE_UPDATE_COLUMNS, "decode_rule_log")
    return ok


def rule_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder, "alert_config_log", logs.decode_rule_updates, logs.RULE_UPDATE_COLUMNS, "decode_rule_log")[1]


def decode_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    ok, _ = _decoded(spark, folder, "temperature_alert_log", logs.decode_alerts, logs.ALERT_LOG_COLUMNS, "decode_alert_log")
    return ok


def alert_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder, "temperature_alert_log", logs.decode_alerts, logs.ALERT_LOG_COLUMNS, "decode_alert_log")[1]


def latest_rules_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Latest list per (user, sensor) of the payload ids straight from the rule topic,
    merged into a table keyed by user and sensor; rejects are written with reasons."""
    ok, _ = _decoded(spark, folder, "alert_config_log", logs.decode_rule_updates, logs.RULE_UPDATE_COLUMNS, "latest_rules_from_log")
    latest = rules.latest_rules(ok)
    path = _path(spark, "latest_rules_from_log", folder, "latest_rules")
    return sinks.upsert_latest(latest, path, ["user_id", "sensor_id"], "seq")


def current_feed_from_log(spark: SparkSession, folder: str) -> DataFrame:
    readings, _ = _decoded(spark, folder, "temperature_log", logs.decode_readings, logs.READING_COLUMNS, "current_feed_from_log")
    return _write_current(spark, "current_feed_from_log", folder, feeds.current_feed(readings))


def alert_feed_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    job = "alert_feed_from_logs"
    readings, _ = _decoded(spark, folder, "temperature_log", logs.decode_readings, logs.READING_COLUMNS, job + "/temperatures")
    updates, _ = _decoded(spark, folder, "alert_config_log", logs.decode_rule_updates, logs.RULE_UPDATE_COLUMNS, job + "/rules")
    return _write_alerts(spark, job, folder, feeds.alert_feed(readings, updates))


def encode_readings_log(spark: SparkSession, folder: str) -> DataFrame:
    log = logs.encode_readings(_readings(spark, folder))
    return sinks.append_new(log, _path(spark, "encode_readings_log", folder, "log"), ["seq"])


def encode_rule_updates_log(spark: SparkSession, folder: str) -> DataFrame:
    log = logs.encode_rule_updates(_rule_updates(spark, folder))
    return sinks.append_new(log, _path(spark, "encode_rule_updates_log", folder, "log"), ["seq"])


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    records = ingest.ingest_readings(read_table(spark, folder, "http_requests"))
    return sinks.append_new(records, _path(spark, "ingest_readings", folder, "temperatures"), ["request_id"])


def ingest_rule_updates(spark: SparkSession, folder: str) -> DataFrame:
    records = ingest.ingest_rule_updates(read_table(spark, folder, "http_requests"))
    return sinks.append_new(records, _path(spark, "ingest_rule_updates", folder, "alert_configurations"), ["request_id"])


# --- notifications ----------------------------------------------------------------------


def _alerts_from_topic(spark: SparkSession, folder: str, job: str) -> DataFrame:
    ok, _ = _decoded(spark, folder, "temperature_alert_log", logs.decode_alerts, logs.ALERT_LOG_COLUMNS, job)
    return ok


def render_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return notify.render_notifications(_alerts_from_topic(spark, folder, "render_notifications"))


def explode_recipients(spark: SparkSession, folder: str) -> DataFrame:
    rendered = notify.render_notifications(_alerts_from_topic(spark, folder, "explode_recipients"))
    return notify.explode_recipients(rendered, ["seq", "sensor_id"]).select("seq", "recipient", "sensor_id", "subject", "body")


def notification_outbox(spark: SparkSession, folder: str) -> DataFrame:
    rendered = notify.render_notifications(_alerts_from_topic(spark, folder, "notification_outbox"))
    out = notify.outbox(notify.explode_recipients(rendered, ["seq"]))
    return sinks.append_new(out, _path(spark, "notification_outbox", folder, "outbox"), ["delivery_id"])


def _deliver(alerts: DataFrame, key: list[str], path: str) -> DataFrame:
    """Render ``alerts`` and write one delivery per recipient to the outbox at ``path``."""
    deliveries = notify.explode_recipients(notify.render(alerts, key), key)
    keyed = deliveries.withColumn("delivery_id", F.sha2(F.to_json(F.struct(*key, "recipient")), 256))
    return sinks.append_new(keyed, path, ["delivery_id"]).select(*key, "recipient", "subject", "body")


def alert_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts with cooldowns, rendered, one delivery per recipient; writes the alerts table
    and the outbox."""
    base = job_path(spark, "alert_deliveries", folder)
    alerts = feeds.alert_feed(_readings(spark, folder), _rule_updates(spark, folder))
    return _deliver(sinks.append_new(alerts, f"{base}/alerts", ALERT_KEY), ALERT_KEY, f"{base}/outbox")


def alert_deliveries_from_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay landed requests through ingest, both topic logs, the alert job and the notifier.

    Requests count in the order of their receipt, which also sets record times and clocks; a
    sorted range partitioning numbers them without passing them through one task."""
    base = job_path(spark, "alert_deliveries_from_requests", folder)
    requests = read_table(spark, folder, "http_requests")
    in_order = requests.select("request_id", "received_ts").repartitionByRange("received_ts", "request_id")
    received = epoch_millis(F.col("received_ts"))
    arrivals = materialize(
        in_order.sortWithinPartitions("received_ts", "request_id")
        .select("request_id", F.monotonically_increasing_id().alias("seq"), received.alias("record_ms"), received.alias("clock_ms"))
    )
    readings = sinks.append_new(ingest.ingest_readings(requests), f"{base}/temperatures", ["request_id"])
    updates = sinks.append_new(ingest.ingest_rule_updates(requests), f"{base}/alert_configurations", ["request_id"])
    alerts = feeds.alert_feed(
        readings.join(arrivals, "request_id").withColumn("source_partition", F.lit(0)), updates.join(arrivals, "request_id")
    )
    key = ["request_id", "target_id", "rule_pos"]
    named = alerts.join(arrivals.select("seq", "request_id"), "seq").drop("seq")
    return _deliver(sinks.append_new(named, f"{base}/alerts", key), key, f"{base}/outbox")


# --- reports ----------------------------------------------------------------------------


def backtest_current_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and alerts that each user's current rules would have had on all readings, to tune
    ranges and cooldowns."""
    return reports.backtest(windows.smoothed_updates(_readings(spark, folder)), _rule_updates(spark, folder))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents: every stretch in which a sensor stayed in the range of a user's rule."""
    return reports.episodes(join_changes(spark, folder))
