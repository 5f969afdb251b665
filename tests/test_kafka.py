"""Kafka rows map to the log envelope and back (no broker needed)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from thermoflow.sources import kafka, logs

KAFKA_ROWS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def test_kafka_rows_decode_as_a_log(spark):
    # made up for the test: two records as a Kafka source would deliver them
    rows = [
        (b"s1", b'{"sensorId":"s1","t":21.5,"p":null,"timestamp":"2024-01-01T00:00:05"}', "temperatures", 3, 7,
         dt.datetime(2024, 1, 1, 0, 0, 5, tzinfo=dt.timezone.utc)),
        (None, b"{oops", "temperatures", 3, 8, dt.datetime(2024, 1, 1, 0, 0, 6, tzinfo=dt.timezone.utc)),
    ]
    log = kafka.as_log(spark.createDataFrame(rows, KAFKA_ROWS))
    got = logs.decode_readings(log).orderBy("seq").collect()
    assert [(r.seq, r.source_partition, r.record_ms, r.reason) for r in got] == [
        (7, 3, 1704067205000, None), (8, 3, 1704067206000, "malformed")
    ]
    back = kafka.as_records(log).collect()
    assert back[0].key == bytearray(b"s1") and back[0].value.startswith(b'{"sensorId"')
    assert kafka.topic_options("b:9092", "temperatures")["kafka.isolation.level"] == "read_committed"
