"""The keyed JSON logs: decode them into typed tables with a rejects table, and encode
typed tables back into logs.

Each decoder returns one row per record with a ``reason`` (null when the record decodes);
``split`` turns that into the typed rows and the rejects (seq, key, value, reason), which
together cover every record exactly once. A reason is the first that applies, in the
order: 'empty', 'malformed', 'missing_field', 'missing_key'.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow import schemas
from thermoflow.functions.jsontext import (
    any_fields, is_empty, is_scalar, is_text, json_array, json_object, text_fields, text_of, with_computed, with_parsed,
)
from thermoflow.functions.numbers import integer_value, is_finite, number_value
from thermoflow.functions.timefmt import parse_iso_local

READING_TEXT = text_fields("t", "p", "timestamp")
RULE_TEXT = T.StructType([*any_fields("name", "message", "email"), *text_fields("tempFrom", "tempTo", "interval")])
UPDATE_RAW = text_fields("alerts")
UPDATE_TEXT = T.StructType([*any_fields("userId", "sensorId"), T.StructField("alerts", T.ArrayType(RULE_TEXT))])
ALERT_TEXT = T.StructType([*any_fields("targetId", "email", "name", "message"), *text_fields("currentTemp", "timestamp")])

READING_COLUMNS = [f.name for f in schemas.READINGS.fields]
RULE_UPDATE_COLUMNS = [f.name for f in schemas.RULE_UPDATES.fields]
ALERT_LOG_COLUMNS = [
    "seq", "sensor_id", "target_id", "email", "name", "current_temp", "reading_ts", "message", "record_ms",
]
REJECT_COLUMNS = ["seq", "key", "value", "reason"]


def _reason(value: Column, malformed: Column, missing: Column | None, key: Column) -> Column:
    r = F.when(is_empty(value), F.lit("empty")).when(malformed, F.lit("malformed"))
    if missing is not None:
        r = r.when(missing, F.lit("missing_field"))
    return r.when(key.isNull(), F.lit("missing_key"))


def split(decoded: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejects) of a decoder's output."""
    ok = decoded.filter(F.col("reason").isNull()).select(*columns)
    rejects = decoded.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return ok, rejects


def decode_readings(log: DataFrame) -> DataFrame:
    """Temperature-log records as readings: sensor from the record key (the payload's
    sensorId is ignored), ``t`` and ``p`` as doubles (numbers may be quoted), the payload's
    ISO local time as ``reading_ts`` (truncated to microseconds), ``clock_ms`` = record time.

    The value is parsed once into a column and the checks read that column, so the JSON
    parse is not repeated per derived field or predicate."""
    parsed = with_parsed(log, F.col("value"), READING_TEXT, "_o")
    derived = F.struct(
        number_value(F.col("_o.t")).alias("t"),
        number_value(F.col("_o.p")).alias("p"),
        parse_iso_local(F.col("_o.timestamp")).alias("ts"),
    )
    fields = with_computed(parsed, "_d", derived).select(
        "*", F.col("_d.t").alias("_t"), F.col("_d.p").alias("_p"), F.col("_d.ts").alias("_ts")
    )
    obj = F.col("_o")
    t_txt, p_txt, ts_txt = obj["t"], obj["p"], obj["timestamp"]
    bad_t = t_txt.isNotNull() & ~is_finite(F.col("_t"))
    bad_p = p_txt.isNotNull() & ~is_finite(F.col("_p"))
    malformed = obj.isNull() | bad_t | bad_p | (ts_txt.isNotNull() & F.col("_ts").isNull())
    missing = t_txt.isNull() | ts_txt.isNull()
    return fields.select(
        "seq",
        F.col("key").alias("sensor_id"),
        F.col("_t").alias("t"),
        F.col("_p").alias("p"),
        F.col("_ts").alias("reading_ts"),
        "record_ms",
        F.col("record_ms").alias("clock_ms"),
        "source_partition",
        "key",
        "value",
        _reason(F.col("value"), malformed, missing, F.col("key")).alias("reason"),
    )


def _rule_number(text: Column) -> Column:
    # a number literal beyond the double range is valid JSON; Spark reports it as '"Infinity"'
    overflow = F.when(text == F.lit('"Infinity"'), F.lit(float("inf"))).when(
        text == F.lit('"-Infinity"'), F.lit(float("-inf"))
    )
    return F.coalesce(overflow, number_value(text))


def _rule_absent(text: Column) -> Column:
    return text.isNull() | (text == "NaN")


def _rule_bad(r: Column) -> Column:
    def num_bad(x: Column) -> Column:
        return ~_rule_absent(x) & _rule_number(x).isNull()

    bad_interval = ~_rule_absent(r["interval"]) & integer_value(r["interval"]).isNull()
    return r.isNotNull() & (num_bad(r["tempFrom"]) | num_bad(r["tempTo"]) | bad_interval | ~rule_has_text(r))


def rule_has_text(r: Column) -> Column:
    return is_text(r["name"]) & is_text(r["message"]) & is_text(r["email"])


def _rule_lacking(r: Column) -> Column:
    return (
        r.isNull()
        | text_of(r["name"]).isNull()
        | _rule_absent(r["tempFrom"])
        | _rule_absent(r["tempTo"])
        | _rule_absent(r["interval"])
    )


def typed_rules(rules: Column) -> Column:
    """Text rules (camel-case JSON fields) as the typed rule list, in order."""
    return F.transform(
        rules,
        lambda r: F.when(
            r.isNotNull(),
            F.struct(
                text_of(r["name"]).alias("name"),
                _rule_number(r["tempFrom"]).alias("temp_from"),
                _rule_number(r["tempTo"]).alias("temp_to"),
                integer_value(r["interval"]).alias("interval_ms"),
                text_of(r["message"]).alias("message"),
                text_of(r["email"]).alias("email"),
            ),
        ),
    ).cast(schemas.RULES)


def decode_rule_updates(log: DataFrame) -> DataFrame:
    """Rule-log records as rule updates: ids from the payload (not the concatenated key),
    the list in order with tempFrom, tempTo (numbers may be quoted) and an integral interval.
    A field of the wrong type is 'malformed'; a missing or null (or NaN) id, list, name,
    bound or interval is 'missing_field'. An empty list is valid."""
    parsed = with_parsed(with_parsed(log, F.col("value"), UPDATE_RAW, "_raw"), F.col("value"), UPDATE_TEXT, "_o")
    obj = F.col("_o")
    rules = obj["alerts"]
    malformed = (
        obj.isNull()
        | ~is_text(obj["userId"])
        | ~is_text(obj["sensorId"])
        | (F.col("_raw.alerts").isNotNull() & rules.isNull())
        | F.coalesce(F.exists(rules, _rule_bad), F.lit(False))
    )
    missing = text_of(obj["userId"]).isNull() | text_of(obj["sensorId"]).isNull() | rules.isNull() | F.exists(rules, _rule_lacking)
    return parsed.select(
        "seq",
        text_of(obj["userId"]).alias("user_id"),
        text_of(obj["sensorId"]).alias("sensor_id"),
        "record_ms",
        F.col("record_ms").alias("clock_ms"),
        typed_rules(rules).alias("alerts"),
        "source_partition",
        "key",
        "value",
        _reason(F.col("value"), malformed, missing, F.col("key")).alias("reason"),
    )


def decode_alerts(log: DataFrame) -> DataFrame:
    """Alert-log records as alerts: sensor from the key, missing fields as nulls. Rejects
    are 'empty', 'malformed' (not one strict object, a non-numeric currentTemp, a
    timestamp that is not an ISO local time, an object or list for a text) and 'missing_key'."""
    parsed = with_parsed(log, F.col("value"), ALERT_TEXT, "_o")
    derived = F.struct(
        number_value(F.col("_o.currentTemp")).alias("temp"), parse_iso_local(F.col("_o.timestamp")).alias("ts")
    )
    fields = with_computed(parsed, "_d", derived).select("*", F.col("_d.temp").alias("_temp"), F.col("_d.ts").alias("_ts"))
    obj = F.col("_o")
    temp_txt, ts_txt = obj["currentTemp"], obj["timestamp"]
    bad_temp = temp_txt.isNotNull() & ~is_finite(F.col("_temp"))
    texts = [obj[name] for name in ("targetId", "email", "name", "message")]
    unreadable = reduce(or_, [~is_scalar(text) for text in texts])
    malformed = obj.isNull() | unreadable | bad_temp | (ts_txt.isNotNull() & F.col("_ts").isNull())
    return fields.select(
        "seq",
        F.col("key").alias("sensor_id"),
        text_of(obj["targetId"]).alias("target_id"),
        text_of(obj["email"]).alias("email"),
        text_of(obj["name"]).alias("name"),
        F.col("_temp").alias("current_temp"),
        F.col("_ts").alias("reading_ts"),
        text_of(obj["message"]).alias("message"),
        "record_ms",
        "key",
        "value",
        _reason(F.col("value"), malformed, None, F.col("key")).alias("reason"),
    )


def reading_json(sensor_id: Column, t: Column, p: Column, ts: Column) -> Column:
    """``{"sensorId":..,"t":..,"p":..,"timestamp":..}`` with nulls written."""
    return json_object([("sensorId", "string", sensor_id), ("t", "double", t), ("p", "double", p), ("timestamp", "timestamp", ts)])


def rule_json(r: Column) -> Column:
    return F.when(r.isNull(), F.lit("null")).otherwise(
        json_object(
            [
                ("name", "string", r["name"]),
                ("tempFrom", "bound", r["temp_from"]),
                ("tempTo", "bound", r["temp_to"]),
                ("interval", "long", r["interval_ms"]),
                ("message", "string", r["message"]),
                ("email", "string", r["email"]),
            ]
        )
    )


def rule_update_json(user_id: Column, sensor_id: Column, alerts: Column) -> Column:
    """``{"userId":..,"sensorId":..,"alerts":[{name,tempFrom,tempTo,interval,message,email}]}``."""
    return json_object(
        [("userId", "string", user_id), ("sensorId", "string", sensor_id), ("alerts", "json", json_array(alerts, rule_json))]
    )


def rule_log_key(user_id: Column, sensor_id: Column) -> Column:
    """User id followed by sensor id with no separator, a null part written as 'null'.
    Distinct pairs can share a key, so grouping always uses the payload's ids."""
    return F.concat(F.coalesce(user_id, F.lit("null")), F.coalesce(sensor_id, F.lit("null")))


def encode_readings(readings: DataFrame) -> DataFrame:
    """Typed readings as the temperature log: key = sensor id, JSON value, one record per seq."""
    return readings.dropDuplicates(["seq"]).select(
        F.col("sensor_id").alias("key"),
        reading_json(F.col("sensor_id"), F.col("t"), F.col("p"), F.col("reading_ts")).alias("value"),
        "source_partition",
        "seq",
        "record_ms",
    )


def encode_rule_updates(rule_updates: DataFrame) -> DataFrame:
    """Typed rule updates as the rule log, keyed by user id followed by sensor id."""
    return rule_updates.select(
        rule_log_key(F.col("user_id"), F.col("sensor_id")).alias("key"),
        rule_update_json(F.col("user_id"), F.col("sensor_id"), F.col("alerts")).alias("value"),
        "seq",
        "record_ms",
    )


def alert_json(df: DataFrame) -> Column:
    return json_object(
        [
            ("targetId", "string", F.col("target_id")),
            ("email", "string", F.col("email")),
            ("name", "string", F.col("name")),
            ("currentTemp", "double", F.col("current_temp")),
            ("timestamp", "timestamp", F.col("reading_ts")),
            ("message", "string", F.col("message")),
        ]
    )


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts as the alert log the notifier reads, keyed by sensor."""
    return alerts.select(
        "seq", "target_id", "rule_pos", F.col("sensor_id").alias("key"), alert_json(alerts).alias("value"), "record_ms"
    )


def encode_current(current: DataFrame) -> DataFrame:
    """Current values as a keyed JSON log: ``{"currentTemp":..,"timestamp":..}``."""
    value = json_object([("currentTemp", "double", F.col("current_temp")), ("timestamp", "timestamp", F.col("reading_ts"))])
    return current.select(F.col("sensor_id").alias("key"), value.alias("value"), "seq")
