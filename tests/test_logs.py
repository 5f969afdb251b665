"""Decoding and encoding of the JSON logs: reasons for bad records and round trips."""

from __future__ import annotations

import rows as R
from pyspark.sql import functions as F

from thermoflow import schemas
from thermoflow.sources import logs
from thermoflow.streaming import jobs as stream_jobs

TS = '"timestamp":"2024-01-01T00:00:05"'


def _log(spark, values, key="s1"):
    return spark.createDataFrame([(key if i != 99 else None, v, 0, i + 1, 1000 + i) for i, v in enumerate(values)], schemas.LOG)


def _reasons(decoded):
    return [r.reason for r in decoded.orderBy("seq").collect()]


def test_reading_reasons(spark):
    values = [
        '{"t":20.5,"extra":1,' + TS + "}",
        '{"t":"20.5",' + TS + "}",
        '{"sensorId":"s2","t":1,' + TS + "}",
        '{"t":"hot",' + TS + "}",
        '{"t":NaN,' + TS + "}",
        "{'t':1," + TS.replace('"', "'") + "}",
        "{oops",
        "",
        None,
        '{"p":1000,' + TS + "}",
        '{"t":1e400,' + TS + "}",
        '{"t":1,' + TS + '} trailing',
        '{"t":1,"timestamp":"2024-01-01 00:00"}',
        '{"t":1,"timestamp":"yesterday"}',
        '{"t":1}',
    ]
    decoded = logs.decode_readings(_log(spark, values))
    assert _reasons(decoded) == [None, None, None, "malformed", "malformed", "malformed", "malformed", "empty", "empty",
                                 "missing_field", "malformed", "malformed", None, "malformed", "missing_field"]
    rows = decoded.orderBy("seq").collect()
    assert rows[1].t == 20.5 and rows[2].sensor_id == "s1" and rows[0].reading_ts == R.ts(5000)


def test_missing_key(spark):
    df = spark.createDataFrame([(None, '{"t":1,' + TS + "}", 0, 1, 5)], schemas.LOG)
    assert _reasons(logs.decode_readings(df)) == ["missing_key"]


def test_rule_reasons(spark):
    rule = '{"name":"hot","tempFrom":25,"tempTo":"100","interval":60000,"message":null,"email":"a@x"}'
    values = [
        '{"userId":"u","sensorId":"s","alerts":[' + rule + "]}",
        '{"userId":"u","sensorId":"s","alerts":[]}',
        '{"userId":null,"sensorId":"s","alerts":[]}',
        '{"userId":"u","sensorId":"s","alerts":null}',
        '{"userId":"u","sensorId":"s","alerts":"x"}',
        '{"userId":"u","sensorId":"s","alerts":[{"name":"hot","tempFrom":"warm","tempTo":1,"interval":1}]}',
        '{"userId":"u","sensorId":"s","alerts":[{"name":"hot","tempFrom":1,"tempTo":2,"interval":1.5}]}',
        '{"userId":"u","sensorId":"s","alerts":[{"tempFrom":1,"tempTo":2,"interval":1}]}',
        '{"userId":"u","sensorId":"s","alerts":[{"name":"a","tempFrom":"NaN","tempTo":2,"interval":1}]}',
        '{"userId":"u","sensorId":"s","alerts":[',
    ]
    decoded = logs.decode_rule_updates(_log(spark, values, key="us"))
    assert _reasons(decoded) == [None, None, "missing_field", "missing_field", "malformed", "malformed", "malformed",
                                 "missing_field", "missing_field", "malformed"]
    first = decoded.orderBy("seq").first()
    assert first.alerts[0].asDict() == dict(name="hot", temp_from=25.0, temp_to=100.0, interval_ms=60000, message=None, email="a@x")


def test_reading_log_round_trip(spark):
    r = R.readings(spark, [(1, "s ü", 21.37, 5120), (2, "x", 0.15000000000000002, 0), (3, None, 1.0, 0), (4, "y", None, 0)])
    back = logs.decode_readings(logs.encode_readings(r))
    ok, rejects = logs.split(back, logs.READING_COLUMNS)
    expected = r.filter(F.col("sensor_id").isNotNull() & F.col("t").isNotNull()).withColumn("clock_ms", F.col("record_ms"))
    assert sorted(ok.collect()) == sorted(expected.select(*logs.READING_COLUMNS).collect())
    assert rejects.count() == 2


def test_rule_log_round_trip(spark):
    u = R.rule_updates(spark, [(1, "u", "s", 0, [R.rule("hot", -1.5, 1e-4, 60000, None, "a@x, b@x")]), (2, "u", "s", 1, []),
                               (3, None, "s", 2, [])])
    log = logs.encode_rule_updates(u)
    assert [r.key for r in log.orderBy("seq").collect()] == ["us", "us", "nulls"]
    ok, _ = logs.split(logs.decode_rule_updates(log.withColumn("source_partition", F.lit(0))), logs.RULE_UPDATE_COLUMNS)
    assert sorted(ok.collect()) == sorted(u.filter("user_id is not null").withColumn("clock_ms", F.col("record_ms")).collect())


def test_a_stream_decodes_each_record_once(spark, tmp_path):
    """Made-up records, every third of them a reject; rejects and changes come from one decoding."""
    decoded = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            decoded.add(len(frame))
            yield frame

    log = spark.range(30).selectExpr("id as seq", "'s' as key", "'{}' as value", "0 as source_partition", "if(id % 3 = 0, 'bad', null) as reason", "'s' as sensor_id")
    changes = stream_jobs._decoded(str(tmp_path), "made_up", lambda df: df.mapInPandas(count, df.schema), lambda df: df)
    rows = changes(log, 0).collect()
    assert sum(r.sensor_id is None for r in rows) == 10
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/rejects/made_up/batch=0").select("seq", "value").collect()} == {(n, "{}") for n in range(0, 30, 3)}
    assert decoded.value == 30
