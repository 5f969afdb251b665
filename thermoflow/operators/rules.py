"""Alert rules as tables: valid updates, the latest list per (user, sensor), validity
intervals, subscribers per sensor, and the joins of rules with sensor values.

A user's update replaces that user's whole list for one sensor. An invalid update is
ignored and leaves the earlier list in force; an empty list means unsubscribed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow import schemas
from thermoflow.operators import prefix
from thermoflow.session import materialize

RULE_FIELDS = ["name", "temp_from", "temp_to", "interval_ms", "message", "email"]


def _rule_ok(r: Column) -> Column:
    return (
        r.isNotNull()
        & r["name"].isNotNull()
        & r["interval_ms"].isNotNull()
        & r["temp_from"].isNotNull()
        & ~F.isnan(r["temp_from"])
        & r["temp_to"].isNotNull()
        & ~F.isnan(r["temp_to"])
    )


def is_valid_update() -> Column:
    """A user, a sensor and a list whose every rule has a name, an interval and two non-NaN
    bounds. The empty list is valid."""
    return (
        F.col("user_id").isNotNull()
        & F.col("sensor_id").isNotNull()
        & F.col("alerts").isNotNull()
        & F.forall("alerts", _rule_ok)
    )


def valid_rule_updates(rule_updates: DataFrame) -> DataFrame:
    return rule_updates.filter(is_valid_update())


def latest_rules(rule_updates: DataFrame) -> DataFrame:
    """One row per (user_id, sensor_id): the valid update with the largest seq, its whole
    list in order. Computed as a partial aggregate, so a rewritten pair is pre-reduced."""
    latest = F.max_by(F.struct("seq", "alerts"), F.col("seq"))
    return (
        valid_rule_updates(rule_updates)
        .groupBy("user_id", "sensor_id")
        .agg(latest.alias("_l"))
        .select("user_id", "sensor_id", F.col("_l.seq").alias("seq"), F.col("_l.alerts").alias("alerts"))
    )


def rule_versions(rule_updates: DataFrame) -> DataFrame:
    """One row per valid update with its validity interval over the arrival sequence:
    ``[valid_from_seq, valid_to_seq)``, open (null) for the list currently in force."""
    valid = valid_rule_updates(rule_updates).select("user_id", "sensor_id", "seq", "alerts")
    keys = ["user_id", "sensor_id"]
    chunked = prefix.with_chunks(valid, keys, "seq")
    nxt = prefix.next_order(chunked, keys, "seq", "valid_to_seq")
    return nxt.select(
        "user_id", "sensor_id", F.col("seq").alias("valid_from_seq"), "valid_to_seq", "alerts"
    )


def rules_by_sensor(rule_updates: DataFrame) -> DataFrame:
    """One row per sensor: a map from each user who ever set a valid list on it to that
    user's latest list. Users are never removed; an empty list stays as an entry."""
    latest = latest_rules(rule_updates)
    return latest.groupBy("sensor_id").agg(
        F.map_from_entries(F.collect_list(F.struct("user_id", "alerts"))).alias("subscribers")
    )


def join_snapshot(latest_values: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Inner equi-join of each sensor's latest value with its subscriber map."""
    return latest_values.join(subscribers, "sensor_id", "inner").select(
        "sensor_id", "seq", "current_temp", "reading_ts", "subscribers"
    )


def _rule_columns() -> list[Column]:
    return [F.col("rule")[f].alias(f) for f in RULE_FIELDS]


def explode_snapshot(latest_values: DataFrame, rule_updates: DataFrame) -> DataFrame:
    """One row per (sensor, subscribed user, rule) beside the sensor's latest value.
    Joins the latest value with the per-user latest lists directly (the rows of the
    subscriber map), so no per-sensor map is built."""
    rules = latest_rules(rule_updates).select("sensor_id", "user_id", F.posexplode("alerts").alias("rule_pos", "rule"))
    return latest_values.join(rules, "sensor_id", "inner").select(
        "sensor_id", "user_id", "rule_pos", *_rule_columns(), "current_temp", "reading_ts"
    )


def in_range(df: DataFrame) -> DataFrame:
    """Rules whose closed range holds the value, compared as doubles; a reversed range
    never matches."""
    return df.filter((F.col("temp_from") <= F.col("current_temp")) & (F.col("current_temp") <= F.col("temp_to")))


VALUE_TYPE = "struct<current_temp:double,reading_ts:timestamp_ntz>"


def join_changes(updates: DataFrame, rule_updates: DataFrame, readings: DataFrame | None = None) -> DataFrame:
    """As-of join of both change streams of each sensor.

    Changes are the smoothed updates (kind 'reading') and the valid rule updates (kind
    'rules'). A change at seq s on sensor x is evaluated against x's latest value at s and
    every user's list in force on x at s: one row per (change, user with a list), when x
    has a value. A rule update thus re-evaluates every user of the sensor, against the
    last value however old.

    Both lookups are forward fills in seq order - per sensor for the value, per (sensor,
    user) for the list - computed as two-level chunked scans, so a hot sensor is split
    across tasks. The per-user rows come from an equi-join with the distinct (sensor,
    user) pairs; no range join is used.
    """
    valid = valid_rule_updates(rule_updates)
    value = F.struct("current_temp", "reading_ts")
    reading_changes = updates.select(
        "seq",
        "sensor_id",
        F.lit(None).cast("string").alias("author"),
        F.lit("reading").alias("kind"),
        "clock_ms",
        value.alias("value"),
        F.lit(None).cast(schemas.RULES).alias("list"),
    )
    rule_changes = valid.select(
        "seq",
        "sensor_id",
        F.col("user_id").alias("author"),
        F.lit("rules").alias("kind"),
        "clock_ms",
        F.lit(None).cast(VALUE_TYPE).alias("value"),
        F.col("alerts").alias("list"),
    )
    stats = None
    if readings is not None:
        landed = readings.filter(F.col("sensor_id").isNotNull()).select("sensor_id", "seq")
        stats = materialize(prefix.chunk_stats(landed.unionByName(valid.select("sensor_id", "seq")), ["sensor_id"], "seq"))
    changes = prefix.with_chunks(reading_changes.unionByName(rule_changes), ["sensor_id"], "seq", stats=stats)
    # the forward fills and their summaries all read the changes; compute the fold behind them once
    changes = materialize(changes)
    own = changes.filter(F.col("kind") == "rules").withColumnRenamed("author", "user_id")
    chunks = changes.select("sensor_id", prefix.CHUNK).distinct()
    changes = prefix.fill_forward(changes, ["sensor_id"], "seq", "value", "value_asof")

    pairs = valid.select("sensor_id", F.col("user_id")).distinct()
    per_user = (
        changes.drop("value")
        .join(pairs, "sensor_id", "inner")
        .withColumn("own_list", F.when((F.col("kind") == "rules") & (F.col("author") == F.col("user_id")), F.col("list")))
        .drop("list", "author")
    )
    # lists come from rule updates only, so the chunk summaries need no row per reading and user
    keys = ["sensor_id", "user_id"]
    lists = chunks.join(pairs, "sensor_id").join(prefix.last_per_chunk(own, keys, "seq", "list"), [*keys, prefix.CHUNK], "left")
    per_user = prefix.fill_forward(per_user, keys, "seq", "own_list", "in_force", summary=lists)
    return per_user.filter(F.col("value_asof").isNotNull() & F.col("in_force").isNotNull()).select(
        "seq",
        "user_id",
        "kind",
        "sensor_id",
        "clock_ms",
        F.col("value_asof.current_temp").alias("current_temp"),
        F.col("value_asof.reading_ts").alias("reading_ts"),
        F.col("in_force").alias("alerts"),
    )


def explode_changes(changes: DataFrame) -> DataFrame:
    """One row per rule of each (change, user) list, with its 0-based ``rule_pos``."""
    return changes.select(
        "seq", "user_id", F.posexplode("alerts").alias("rule_pos", "rule"), "kind", "sensor_id", "clock_ms",
        "current_temp", "reading_ts",
    ).select(
        "seq", "user_id", "rule_pos", "kind", "sensor_id", "clock_ms", *_rule_columns(), "current_temp", "reading_ts"
    )
