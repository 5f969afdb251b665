"""Kafka topics as logs, for clusters that have the Spark Kafka connector.

A Kafka source (batch ``spark.read`` or ``spark.readStream`` with ``format("kafka")``)
yields ``key``/``value`` as binary plus ``topic``, ``partition``, ``offset`` and
``timestamp``. :func:`as_log` turns those rows into the log envelope the decoders read
(key, value, source_partition, seq, record_ms), and :func:`as_records` turns an encoded log
back into the key/value rows a Kafka sink writes.

``seq`` must order arrivals. Offsets order the records of one partition, which is enough
for readings-only jobs when each sensor lives in one partition (the topic is keyed by
sensor); jobs that interleave two topics (readings and rule updates) need a ``seq`` that
orders both, supplied by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_options(servers: str, topic: str, starting: str = "earliest", max_offsets: int | None = None) -> dict:
    """Reader options for one topic: committed records only, resuming from the checkpoint
    after the first start (``starting`` applies to a first start only)."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "kafka.isolation.level": "read_committed",
    }
    if max_offsets:
        opts["maxOffsetsPerTrigger"] = str(max_offsets)
    return opts


def read_topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                      max_offsets: int | None = None) -> DataFrame:
    return spark.readStream.format("kafka").options(**topic_options(servers, topic, starting, max_offsets)).load()


def as_log(records: DataFrame, seq: Column | None = None) -> DataFrame:
    """Kafka rows as the log envelope; ``seq`` defaults to the partition offset."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").alias("source_partition"),
        (F.col("offset") if seq is None else seq).cast("bigint").alias("seq"),
        F.unix_millis(F.col("timestamp")).alias("record_ms"),
    )


def as_records(log: DataFrame) -> DataFrame:
    """An encoded log as the key/value rows of a Kafka sink (UTF-8 text)."""
    return log.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
