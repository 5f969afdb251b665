"""Round-trip laws of the encoders over whole tables: decoding what was encoded gives the
typed rows back."""

from __future__ import annotations

import json

import compare
import pytest
from pyspark.sql import functions as F

from thermoflow.functions.numbers import is_finite
from thermoflow.operators import rules
from thermoflow.sources import logs
from thermoflow.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def _same(got, expected) -> bool:
    return compare.diff(compare.spark_rows(got), compare.spark_rows(expected)) is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_readings_round_trip(spark, data_dir, folder):
    r = read_table(spark, f"{data_dir}/{folder}", "sensor_readings")
    ok, _ = logs.split(logs.decode_readings(logs.encode_readings(r)), logs.READING_COLUMNS)
    expected = r.dropDuplicates(["seq"]).filter(F.col("sensor_id").isNotNull() & is_finite(F.col("t")))
    assert _same(ok, expected.withColumn("clock_ms", F.col("record_ms")).select(*logs.READING_COLUMNS))


@pytest.mark.parametrize("folder", FOLDERS)
def test_rule_updates_round_trip(spark, data_dir, folder):
    u = read_table(spark, f"{data_dir}/{folder}", "alert_rule_updates")
    log = logs.encode_rule_updates(u).withColumn("source_partition", F.lit(0))
    ok, _ = logs.split(logs.decode_rule_updates(log), logs.RULE_UPDATE_COLUMNS)
    expected = rules.valid_rule_updates(u).withColumn("clock_ms", F.col("record_ms"))
    assert _same(ok, expected.select(*logs.RULE_UPDATE_COLUMNS))
