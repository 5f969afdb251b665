"""Streaming jobs over file streams of the landed tables.

Each job reads its tables with ``readStream`` (explicit schemas), writes through
``foreachBatch`` with the idempotent writers of ``thermoflow.sources.sinks`` and keeps its
progress (and any keyed state) in a checkpoint under the job's folder. A job runs with
``trigger(availableNow=True)``: it processes everything present, stops, and on the next
start resumes from its checkpoint; a micro-batch replayed after a failure adds nothing.
The returned DataFrame is the sink table read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow import schemas
from thermoflow.operators import notify, rules, windows
from thermoflow.session import job_path, materialize
from thermoflow.sources import ingest, kafka, logs, sinks
from thermoflow.sources.sinks import latest_per_key
from thermoflow.sources.tables import read_stream_table
from thermoflow.streaming import sensor_state
from thermoflow.streaming.ordering import READING, RULES, Arrival, Source, order_changes, run_stream, state_tasks
from thermoflow.streaming.sensor_state import Feeds


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()
UPDATES = _struct(("seq", _L), ("sensor_id", _S), ("window_start_ms", _L), ("current_temp", _D), ("reading_ts", _TS))
WINDOWS = _struct(("sensor_id", _S), ("window_start_ms", _L), ("window_end_ms", _L), ("seq", _L), ("current_temp", _D),
                  ("reading_ts", _TS))
LATEST = _struct(("sensor_id", _S), ("seq", _L), ("current_temp", _D), ("reading_ts", _TS))
OUTBOX = _struct(("delivery_id", _S), ("seq", _L), ("recipient", _S), ("subject", _S), ("body", _S))
DELIVERIES = _struct(("seq", _L), ("target_id", _S), ("rule_pos", T.IntegerType()), ("recipient", _S), ("subject", _S), ("body", _S))
LOG_RECORDS = _struct(("request_id", _L), ("key", _S), ("value", _S))
LATEST_RULES = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("sensor_id", T.StringType()),
     T.StructField("seq", T.LongType()), T.StructField("alerts", schemas.RULES)]
)
SUBSCRIBERS = T.StructType(
    [T.StructField("sensor_id", T.StringType()), T.StructField("subscribers", T.MapType(T.StringType(), schemas.RULES)),
     T.StructField("version", T.LongType())]
)
ALERT_COLUMNS = ["seq", "rule_pos", "sensor_id", "target_id", "email", "name", "current_temp", "reading_ts", "message", "record_ms"]


def _paths(spark: SparkSession, job: str, folder: str) -> str:
    return job_path(spark, job, folder)


# --- stateless streams ------------------------------------------------------------------


def _decode_stream(spark, folder, table, decoder, columns, job, max_files):
    base = _paths(spark, job, folder)

    def batch(df: DataFrame, epoch: int) -> None:
        ok, rejects = logs.split(decoder(df), columns)
        sinks.write_batch(ok, f"{base}/rows", epoch)
        sinks.write_batch(rejects, f"{base}/rejects", epoch)

    run_stream(read_stream_table(spark, folder, table, max_files), batch, f"{base}/checkpoint")
    return base


def decode_readings_log_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    base = _decode_stream(spark, folder, "temperature_log", logs.decode_readings, logs.READING_COLUMNS,
                          "decode_readings_log_stream", max_files)
    return sinks.read_batches(spark, f"{base}/rows", schemas.READINGS)


def decode_rule_log_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    base = _decode_stream(spark, folder, "alert_config_log", logs.decode_rule_updates, logs.RULE_UPDATE_COLUMNS,
                          "decode_rule_log_stream", max_files)
    return sinks.read_batches(spark, f"{base}/rows", schemas.RULE_UPDATES)


def ingest_requests_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Route landed requests into the temperature log and the rule log, each record once."""
    base = _paths(spark, "ingest_requests_stream", folder)

    def batch(df: DataFrame, epoch: int) -> None:
        sinks.write_batch(ingest.ingest_readings(df).select("request_id", "key", "value"), f"{base}/temperatures", epoch)
        sinks.write_batch(
            ingest.ingest_rule_updates(df).select("request_id", "key", "value"), f"{base}/alert_configurations", epoch
        )

    run_stream(read_stream_table(spark, folder, "http_requests", max_files), batch, f"{base}/checkpoint")
    temps = sinks.read_batches(spark, f"{base}/temperatures", LOG_RECORDS).select(
        "request_id", F.lit(ingest.TOPIC_READINGS).alias("topic"), "key", "value")
    confs = sinks.read_batches(spark, f"{base}/alert_configurations", LOG_RECORDS).select(
        "request_id", F.lit(ingest.TOPIC_RULES).alias("topic"), "key", "value")
    return temps.unionByName(confs)


def notification_outbox_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Tail the alert topic into the delivery outbox; rejects go to their own table."""
    base = _paths(spark, "notification_outbox_stream", folder)

    def batch(df: DataFrame, epoch: int) -> None:
        ok, rejects = logs.split(logs.decode_alerts(df), logs.ALERT_LOG_COLUMNS)
        sinks.write_batch(rejects, f"{base}/rejects", epoch)
        out = notify.outbox(notify.explode_recipients(notify.render_notifications(ok), ["seq"]))
        sinks.write_batch(out, f"{base}/outbox", epoch)

    run_stream(read_stream_table(spark, folder, "temperature_alert_log", max_files), batch, f"{base}/checkpoint")
    return sinks.read_batches(spark, f"{base}/outbox", OUTBOX)


def latest_rules_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Merge each batch's latest valid list per (user, sensor) into a table; an older update
    arriving later never replaces a newer one."""
    base = _paths(spark, "latest_rules_stream", folder)
    keys = ["user_id", "sensor_id"]

    def batch(df: DataFrame, epoch: int) -> None:
        sinks.write_batch(rules.latest_rules(df), f"{base}/latest_rules", epoch)

    run_stream(read_stream_table(spark, folder, "alert_rule_updates", max_files), batch, f"{base}/checkpoint")
    return latest_per_key(sinks.read_batches(spark, f"{base}/latest_rules", LATEST_RULES), keys, "seq")


def rules_by_sensor_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Keep each sensor's subscriber map in keyed state and upsert the map of every sensor a
    micro-batch changed into a table keyed by sensor."""
    base = _paths(spark, "rules_by_sensor_stream", folder)
    updates = rules.valid_rule_updates(read_stream_table(spark, folder, "alert_rule_updates", max_files)).select(
        "sensor_id", "seq", "user_id", F.to_json("alerts", {"ignoreNullFields": "false"}).alias("alerts_json")
    )
    maps = updates.groupBy("sensor_id").applyInPandasWithState(
        sensor_state.subscribers_function(),
        sensor_state.SUBSCRIBERS_OUTPUT,
        sensor_state.SUBSCRIBERS_STATE,
        "append",
        "NoTimeout",
    )

    def batch(df: DataFrame, epoch: int) -> None:
        typed = df.select(
            "sensor_id", F.from_json("subscribers_json", T.MapType(T.StringType(), schemas.RULES)).alias("subscribers"), "version"
        )
        sinks.write_batch(typed, f"{base}/subscribers", epoch)

    run_stream(maps, batch, f"{base}/checkpoint")
    table = sinks.read_batches(spark, f"{base}/subscribers", SUBSCRIBERS)
    return latest_per_key(table, ["sensor_id"], "version").select("sensor_id", "subscribers")


# --- keyed-state streams ----------------------------------------------------------------

#: Reads a table of the job, ``(name, schema)``, final rows and those of open changes together.
Tables = Callable[[str, T.StructType], DataFrame]


def reading_changes(readings: DataFrame) -> DataFrame:
    """Readings as rows of the per-sensor state operator. Unusable ones only tell how far the source has come."""
    return readings.select(
        F.lit(READING).alias("kind"), F.coalesce(windows.is_usable_reading(), F.lit(False)).alias("usable"), F.lit(None).cast("boolean").alias("late"),
        "seq", F.coalesce("source_partition", F.lit(-1)).alias("source_partition"), _offset(readings), "sensor_id", "t", "reading_ts", "record_ms",
        "clock_ms", F.lit(None).cast("long").alias("closed_ms"), F.lit(None).cast("string").alias("user_id"), F.lit(None).cast("string").alias("alerts_json"),
    )


def rule_changes(rule_updates: DataFrame) -> DataFrame:
    """Rule updates as rows of the per-sensor state operator. Invalid ones only tell how far the source has come."""
    partition = F.col("source_partition") if "source_partition" in rule_updates.columns else F.lit(-1)
    return rule_updates.select(
        F.lit(RULES).alias("kind"), F.coalesce(rules.is_valid_update(), F.lit(False)).alias("usable"), F.lit(None).cast("boolean").alias("late"),
        "seq", partition.alias("source_partition"), _offset(rule_updates), "sensor_id", F.lit(None).cast("double").alias("t"),
        F.lit(None).cast("timestamp_ntz").alias("reading_ts"), "record_ms", "clock_ms", F.lit(None).cast("long").alias("closed_ms"), "user_id",
        F.to_json("alerts", {"ignoreNullFields": "false"}).alias("alerts_json"),
    )


def _offset(rows: DataFrame):
    return (F.col("source_offset") if "source_offset" in rows.columns else F.lit(0)).cast("long").alias("source_offset")


def _reading_source(spark, folder, max_files) -> dict[str, Source]:
    return {READING: (read_stream_table(spark, folder, "sensor_readings", max_files), lambda df, _: reading_changes(df))}


def _rule_source(spark, folder, max_files) -> dict[str, Source]:
    return {RULES: (read_stream_table(spark, folder, "alert_rule_updates", max_files), lambda df, _: rule_changes(df))}


def _decoded(base: str, name: str, decoder, to_changes):
    """Decode a topic's micro-batch, once, quarantine its rejects and turn it into changes. Rejects are
    not usable, but they show how far the topic has come."""

    def changes(df: DataFrame, epoch: int) -> DataFrame:
        decoded = materialize(decoder(df).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))
        sinks.write_batch(decoded.where("reason is not null").select("source_partition", *logs.REJECT_COLUMNS), f"{base}/rejects/{name}", epoch)
        rows = to_changes(decoded.withColumn("sensor_id", F.when(F.col("reason").isNull(), F.col("sensor_id"))))
        return rows

    return changes


def _topic_sources(base: str, readings: DataFrame | None, rule_updates: DataFrame | None) -> dict[str, Source]:
    """The sources of one or both raw topics, given as streams of log rows."""
    found = {}
    if readings is not None:
        found[READING] = readings, _decoded(base, "readings", logs.decode_readings, reading_changes)
    if rule_updates is not None:
        found[RULES] = rule_updates, _decoded(base, "rules", logs.decode_rule_updates, rule_changes)
    return found


def run_feeds(
    spark: SparkSession, base: str, sources: dict[str, Source], feeds: Feeds, write: Callable[[DataFrame, str, int], None],
    arrival: Arrival = Arrival(),
) -> Tables:
    """Process all available input of ``sources`` in its order of arrival and return a reader of the results.

    ``sources`` may be any streams, such as decoded topics of a message broker. ``write(rows,
    folder, epoch)`` stores the feeds' rows of a micro-batch in tables under ``folder``. Rows of
    changes that a source may still precede are computed from a copy of the state, into tables of
    their own, which the next run replaces. State and progress are kept under ``base``."""
    ordered = order_changes(spark, base, sources, arrival)
    group = sensor_state.sensor_group()
    if ordered.stream is not None:
        unread = ([] if feeds.alerts else ["user_id", "alerts_json"]) + (["late", "closed_ms"] if feeds.judge_late else [])
        changes = ordered.stream.where("usable").drop("usable", *unread)
        changes = changes.withColumn("sensor_group", group).groupBy("sensor_group")
        rows = changes.applyInPandasWithState(sensor_state.state_function(feeds), feeds.output, sensor_state.STATE, "append", "NoTimeout")
        run_stream(rows, lambda df, epoch: write(df, ordered.root, epoch), f"{ordered.root}/checkpoint", state_tasks(spark))
    still_open, any_open = f"{ordered.root}/open/{ordered.cuts}", not ordered.open.isEmpty()
    if any_open and not sinks.committed_batches(spark, f"{still_open}/done"):
        changes = ordered.open.withColumn("sensor_group", group)
        if ordered.stream is not None:
            state = spark.read.format("statestore").load(f"{ordered.root}/checkpoint").select("key.sensor_group", "value.groupState.*")
            state = state.join(changes.select("sensor_group").distinct(), "sensor_group", "left_semi")
        else:
            state = spark.createDataFrame([], T.StructType([T.StructField("sensor_group", T.IntegerType()), *sensor_state.STATE]))
        rows = changes.groupBy("sensor_group").cogroup(state.groupBy("sensor_group")).applyInPandas(sensor_state.open_function(feeds), feeds.output)
        write(rows, still_open, 0)
        sinks.write_batch(spark.range(0), f"{still_open}/done", 0)

    def read(name: str, schema: T.StructType) -> DataFrame:
        final = sinks.read_batches(spark, f"{ordered.root}/{name}", schema)
        return final.unionByName(sinks.read_batches(spark, f"{still_open}/{name}", schema)) if any_open else final

    return read


def _writer(name: str, columns: list[str]) -> Callable[[DataFrame, str, int], None]:
    return lambda df, folder, epoch: sinks.write_batch(df.select(*columns), f"{folder}/{name}", epoch)


def smoothed_updates_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    base = _paths(spark, "smoothed_updates_stream", folder)
    read = run_feeds(spark, base, _reading_source(spark, folder, max_files), Feeds(updates=True), _writer("updates", UPDATES.fieldNames()))
    return read("updates", UPDATES)


def smoothed_windows_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Upsert every touched window's latest value into a table keyed by (sensor, window)."""
    base = _paths(spark, "smoothed_windows_stream", folder)
    keys = ["sensor_id", "window_start_ms"]

    def batch(df: DataFrame, tables: str, epoch: int) -> None:
        rows = df.select(*keys, (F.col("window_start_ms") + F.lit(windows.WINDOW_MS)).alias("window_end_ms"), "seq",
                         "current_temp", "reading_ts")
        sinks.write_batch(rows, f"{tables}/windows", epoch)

    read = run_feeds(spark, base, _reading_source(spark, folder, max_files), Feeds(updates=True, last_of="window"), batch)
    return latest_per_key(read("windows", WINDOWS), keys, "seq")


def latest_by_sensor_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    base = _paths(spark, "latest_by_sensor_stream", folder)
    feeds = Feeds(updates=True, last_of="sensor")
    read = run_feeds(spark, base, _reading_source(spark, folder, max_files), feeds, _writer("latest", LATEST.fieldNames()))
    return latest_per_key(read("latest", LATEST), ["sensor_id"], "seq")


def _current(spark, base: str, sources: dict[str, Source]) -> DataFrame:
    return run_feeds(spark, base, sources, Feeds(current=True), _writer("current", schemas.CURRENT.fieldNames()))("current", schemas.CURRENT)


def current_feed_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    base = _paths(spark, "current_feed_stream", folder)
    return _current(spark, base, _reading_source(spark, folder, max_files))


def current_feed_from_log_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Decode the temperature topic (rejects to their own table) and publish current values."""
    base = _paths(spark, "current_feed_from_log_stream", folder)
    return _current(spark, base, _topic_sources(base, read_stream_table(spark, folder, "temperature_log", max_files), None))


def _alerts(spark, base: str, sources: dict[str, Source], arrival: Arrival = Arrival()) -> DataFrame:
    feeds = Feeds(alerts=True, judge_late=not arrival.by_partition)
    return run_feeds(spark, base, sources, feeds, _writer("alerts", ALERT_COLUMNS), arrival)("alerts", schemas.ALERTS)


def alert_feed_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Readings and rule updates, in one order of arrival, into the alert table."""
    base = _paths(spark, "alert_feed_stream", folder)
    return _alerts(spark, base, _reading_source(spark, folder, max_files) | _rule_source(spark, folder, max_files))


def alert_feed_partition_scope_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The alert table with lateness judged by the record times of each source partition, so that
    one sensor can make another's reading late."""
    base = _paths(spark, "alert_feed_partition_scope_stream", folder)
    sources = _reading_source(spark, folder, max_files) | _rule_source(spark, folder, max_files)
    return _alerts(spark, base, sources, Arrival(by_partition=True))


def alert_feed_from_logs_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Both raw topics decoded as streams (rejects to their own tables) into the alert table."""
    base = _paths(spark, "alert_feed_from_logs_stream", folder)
    topics = [read_stream_table(spark, folder, name, max_files) for name in ("temperature_log", "alert_config_log")]
    return _alerts(spark, base, _topic_sources(base, *topics))


TOPIC_ALERTS = _struct(
    ("topic", _S), ("source_partition", T.IntegerType()), ("source_offset", _L), ("rule_pos", T.IntegerType()), ("sensor_id", _S),
    ("target_id", _S), ("email", _S), ("name", _S), ("current_temp", _D), ("reading_ts", _TS), ("message", _S), ("record_ms", _L),
)


def alert_feed_from_topics(spark: SparkSession, base: str, temperatures: DataFrame, configurations: DataFrame) -> DataFrame:
    """Alerts from the record streams of a message broker, as ``thermoflow.sources.kafka`` reads them:
    ``key``, ``value``, ``partition``, ``offset`` and ``timestamp``.

    The topics share no sequence. A record counts from the largest timestamp up to its offset in its
    partition; at the same moment rules come before readings, then partition and offset decide.
    Results are final once every partition has passed their moment. Readings are late by their
    partition, and cooldowns use the records' own timestamps. Each alert names the record that raised
    it. Undecodable records go to tables of rejects under ``base``, where state and progress are too."""
    name = F.when(F.col("kind") == RULES, ingest.TOPIC_RULES).otherwise(ingest.TOPIC_READINGS)

    def batch(df: DataFrame, tables: str, epoch: int) -> None:
        sinks.write_batch(df.withColumn("topic", name).select(*TOPIC_ALERTS.fieldNames()), f"{tables}/alerts", epoch)

    sources = _topic_sources(base, kafka.as_log(temperatures), kafka.as_log(configurations))
    placed = {kind: (stream, lambda df, e, f=changes: f(df, e).withColumn("source_offset", F.col("seq"))) for kind, (stream, changes) in sources.items()}
    return run_feeds(spark, base, placed, Feeds(alerts=True, judge_late=False), batch, Arrival(by_moment=True, by_partition=True))("alerts", TOPIC_ALERTS)


def alert_deliveries_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """From readings and rule updates to mail deliveries: every micro-batch's alerts go to the
    alert table and, rendered and with one row per recipient, to the outbox."""
    base = _paths(spark, "alert_deliveries_stream", folder)
    keys = ["seq", "target_id", "rule_pos"]

    def batch(df: DataFrame, tables: str, epoch: int) -> None:
        sinks.write_batch(df.select(*ALERT_COLUMNS), f"{tables}/alerts", epoch)
        written = sinks.read_batches(spark, f"{tables}/alerts", schemas.ALERTS, epoch)
        deliveries = notify.explode_recipients(notify.render(written, keys), keys)
        sinks.write_batch(deliveries.select(*DELIVERIES.fieldNames()), f"{tables}/outbox", epoch)

    sources = _reading_source(spark, folder, max_files) | _rule_source(spark, folder, max_files)
    return run_feeds(spark, base, sources, Feeds(alerts=True), batch)("outbox", DELIVERIES)


FEEDS = _struct(
    ("feed", _S), ("seq", _L), ("rule_pos", T.IntegerType()), ("sensor_id", _S), ("target_id", _S), ("email", _S),
    ("name", _S), ("current_temp", _D), ("reading_ts", _TS), ("message", _S), ("record_ms", _L),
)


def sensor_feeds_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Both feeds from one per-sensor state: the throttled current values (feed 'current')
    and the alerts (feed 'alert'), in one table; columns a feed lacks are null."""
    base = _paths(spark, "sensor_feeds_stream", folder)
    sources = _reading_source(spark, folder, max_files) | _rule_source(spark, folder, max_files)
    return run_feeds(spark, base, sources, Feeds(current=True, alerts=True), _writer("feeds", FEEDS.fieldNames()))("feeds", FEEDS)


LIVE = _struct(
    ("feed", _S), ("seq", _L), ("user_id", _S), ("rule_pos", T.IntegerType()), ("sensor_id", _S), ("name", _S), ("interval_ms", _L),
    ("current_temp", _D), ("reading_ts", _TS), ("processed_ms", _L), ("passed", T.BooleanType()),
)


def live_feeds_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Both feeds throttled by the time at which the job takes changes in, which is kept with them, so
    that a replay decides alike and a key passes again once its interval has gone by.

    Returns every decision; what passed is also appended to the tables ``current`` and ``alerts``.
    Changes must be delivered in ``seq`` order: later ones are kept in the table ``late``."""
    base = _paths(spark, "live_feeds_stream", folder)

    def batch(df: DataFrame, tables: str, epoch: int) -> None:
        decisions = df.withColumnsRenamed({"target_id": "user_id", "clock_ms": "processed_ms"}).select(*LIVE.fieldNames(), "email", "message", "record_ms")
        sinks.write_batch(decisions, f"{tables}/decisions", epoch)
        passed = sinks.read_batches(spark, f"{tables}/decisions", decisions.schema, epoch).where("passed")
        sinks.write_batch(passed.where("feed = 'current'").select(*schemas.CURRENT.fieldNames()), f"{tables}/current", epoch)
        alerts = passed.where("feed = 'alert'").withColumnRenamed("user_id", "target_id").select(*ALERT_COLUMNS)
        sinks.write_batch(alerts, f"{tables}/alerts", epoch)

    sources = _reading_source(spark, folder, max_files) | _rule_source(spark, folder, max_files)
    return run_feeds(spark, base, sources, Feeds(current=True, alerts=True, decisions=True), batch, Arrival(live=True))("decisions", LIVE)
