"""Reports over the whole history: how today's rules would have fared, and how long each rule's
sensor stayed in range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.operators import prefix, rules, throttle
from thermoflow.session import materialize

RULE_KEY = ["user_id", "sensor_id", "rule_pos"]
NAME_KEY = ["user_id", "sensor_id", "name"]


def backtest(updates: DataFrame, rule_updates: DataFrame) -> DataFrame:
    """How often each rule now in force would have matched and alerted on all smoothed updates.

    One row per rule of every user's latest list, with ``matches`` and ``alerts`` (0 when there
    is none). Rules of one name in a list share their cooldown, as in the alert feed."""
    lists = rules.latest_rules(rule_updates).select("user_id", "sensor_id", F.posexplode("alerts").alias("rule_pos", "rule"))
    current = materialize(
        lists.select(*RULE_KEY, *[F.col("rule")[c].alias(c) for c in ("name", "temp_from", "temp_to", "interval_ms")])
    )
    tested = updates.select("sensor_id", "seq", "clock_ms", "current_temp").join(current, "sensor_id")
    matched = materialize(rules.in_range(tested).select(*NAME_KEY, "seq", "rule_pos", "clock_ms", "interval_ms"))
    counts = matched.groupBy(*RULE_KEY).agg(F.count("*").alias("matches"))
    fired = throttle.cooldown(matched).groupBy(*RULE_KEY).agg(F.count("*").alias("alerts"))
    return (
        current.select(*RULE_KEY, "name").join(counts, RULE_KEY, "left").join(fired, RULE_KEY, "left")
        .fillna(0, ["matches", "alerts"])
    )


def episodes(changes: DataFrame) -> DataFrame:
    """Every stretch of changes in which a user's rule, by name, stayed in range.

    ``changes`` are the rows of the change join. An episode starts with the first change in range
    and ends before the user's next change that is not (null when there is none yet). It has the
    number of its changes, the extremes of the value, and the alerts that it raised."""
    pair = ["user_id", "sensor_id"]
    changes = materialize(changes)
    moments = prefix.with_chunks(changes.select(*pair, "seq", F.struct("seq", "clock_ms").alias("moment")), pair, "seq")
    following = prefix.next_order(moments, pair, "moment", "next").select(*pair, "seq", "next")

    matched = materialize(
        rules.in_range(rules.explode_changes(changes)).select(*NAME_KEY, "seq", "rule_pos", "clock_ms", "interval_ms", "current_temp")
    )
    fired = throttle.cooldown(matched.drop("current_temp")).groupBy(*NAME_KEY, "seq").agg(F.count("*").alias("alerts"))
    in_range = (
        matched.select(*NAME_KEY, "seq", "clock_ms", "current_temp").distinct()
        .join(fired, [*NAME_KEY, "seq"], "left").join(following, [*pair, "seq"])
        .withColumn("next_seq", F.col("next.seq"))
    )
    # the last change in range before this one was followed by this one, unless an episode starts here
    chunked = prefix.with_chunks(materialize(in_range), NAME_KEY, "seq")
    marked = prefix.running_max_before(chunked, NAME_KEY, "seq", "next_seq", "expected")
    starts = F.when(~F.col("expected").eqNullSafe(F.col("seq")), F.col("seq"))
    runs = prefix.fill_forward(materialize(marked.withColumn("starts", starts)), NAME_KEY, "seq", "starts", "start_seq")
    last = F.max_by("next", "seq")
    return runs.groupBy(*NAME_KEY, "start_seq").agg(
        last["seq"].alias("end_seq"),
        F.min_by("clock_ms", "seq").alias("start_ms"),
        last["clock_ms"].alias("end_ms"),
        F.count("*").alias("changes"),
        F.min("current_temp").alias("min_temp"),
        F.max("current_temp").alias("max_temp"),
        F.coalesce(F.sum("alerts"), F.lit(0)).alias("alerts"),
    ).select(*NAME_KEY, "start_seq", "end_seq", "start_ms", "end_ms", "changes", "min_temp", "max_temp", "alerts")
