"""Values that look like JSON objects but are not, or hold the wrong types, are rejected."""

from __future__ import annotations

import pytest

from thermoflow.functions.jsontext import parse_object, text_fields
from thermoflow.sources import logs

TIME = '"timestamp":"2026-03-02T10:15:30"'
READING = '{"sensorId":"s","t":1.5,' + TIME + "}"
RULE = '{"name":"n","tempFrom":1,"tempTo":2,"interval":9007199254740993,"message":"m","email":"e"}'
UPDATE = '{"userId":"u","sensorId":"s","alerts":[' + RULE + "]}"
ALERT = '{"targetId":"u","currentTemp":1.5,' + TIME + "}"
LOG = "key string, value string, source_partition int, seq long, record_ms long"

#: Invented broken values, by what is appended or replaced.
TRAILING = ["] junk", "]", " {}", ",{}", "}", " x"]


def _reasons(spark, decoder, values):
    log = spark.createDataFrame([("k", v, 0, n, 0) for n, v in enumerate(values)], LOG)
    return [r.reason for r in decoder(log).orderBy("seq").select("reason").collect()]


@pytest.mark.parametrize("decoder,good", [
    (logs.decode_readings, READING), (logs.decode_rule_updates, UPDATE), (logs.decode_alerts, ALERT),
])
def test_text_after_the_object_is_malformed(spark, decoder, good):
    assert _reasons(spark, decoder, [good, f" {good}\n", *[good + t for t in TRAILING]]) == [None, None] + ["malformed"] * len(TRAILING)


def test_numbers_and_times_with_a_line_break_are_malformed(spark):
    values = [READING.replace("1.5", '"1\\n"'), READING.replace(":30\"", ':30\\n"')]
    assert _reasons(spark, logs.decode_readings, values) == ["malformed"] * 2


def test_objects_and_lists_in_text_fields_are_malformed(spark):
    values = [UPDATE.replace('"u"', '{"a":1}'), UPDATE.replace('"n"', "[1]"), UPDATE.replace('"s"', "[]"), UPDATE.replace('"m"', '"{1}"')]
    assert _reasons(spark, logs.decode_rule_updates, values) == ["malformed"] * 3 + [None]


def test_unknown_fields_may_hold_anything_at_any_level(spark):
    """Names of known text fields count only where these fields are."""
    extra = '"more":{"userId":[1],"name":{"email":[2]}},"list":[{"message":[]}],'
    readings = [READING.replace("{", '{"email":["x"],"sensorId":[7],' + extra, 1), READING.replace('"s"', '{"name":[]}')]
    assert _reasons(spark, logs.decode_readings, readings) == [None, None]
    updates = [UPDATE.replace("{", '{"email":["x"],' + extra, 1), UPDATE.replace('"n"', '"n","userId":[1]'), UPDATE.replace('"m"', '"\\"email\\":[1]"')]
    assert _reasons(spark, logs.decode_rule_updates, updates) == [None] * 3
    assert _reasons(spark, logs.decode_alerts, [ALERT.replace("{", '{"userId":["x"],' + extra, 1), ALERT.replace('"u"', "[1]")]) == [None, "malformed"]


def test_long_intervals_keep_every_digit(spark):
    log = spark.createDataFrame([("k", UPDATE, 0, 1, 0)], LOG)
    assert logs.decode_rule_updates(log).first().alerts[0].interval_ms == 9007199254740993


def test_a_record_is_parsed_once(spark):
    log = spark.createDataFrame([('{"t":1}',)], "value string")
    plan = log.select(parse_object(log.value, text_fields("t")).alias("parsed"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
