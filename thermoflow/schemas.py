"""Explicit Spark schemas for every table and log the jobs read or write.

Schemas are never inferred: a log record either fits these types or is
quarantined with a reason.
"""

from pyspark.sql import types as T

RULE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("temp_from", T.DoubleType()),
        T.StructField("temp_to", T.DoubleType()),
        T.StructField("interval_ms", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)
RULES = T.ArrayType(RULE)

READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("reading_ts", T.TimestampNTZType()),
        T.StructField("record_ms", T.LongType()),
        T.StructField("clock_ms", T.LongType()),
        T.StructField("source_partition", T.IntegerType()),
    ]
)

RULE_UPDATES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("record_ms", T.LongType()),
        T.StructField("clock_ms", T.LongType()),
        T.StructField("alerts", RULES),
    ]
)

LOG = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("record_ms", T.LongType()),
    ]
)

HTTP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_ts", T.TimestampNTZType()),
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("rule_pos", T.IntegerType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("target_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("current_temp", T.DoubleType()),
        T.StructField("reading_ts", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
        T.StructField("record_ms", T.LongType()),
    ]
)

CURRENT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("current_temp", T.DoubleType()),
        T.StructField("reading_ts", T.TimestampNTZType()),
    ]
)

# Table name -> schema of the landed tables in a data folder.
TABLES = {
    "sensor_readings": READINGS,
    "alert_rule_updates": RULE_UPDATES,
    "temperature_log": LOG,
    "alert_config_log": LOG,
    "temperature_alert_log": LOG,
    "http_requests": HTTP_REQUESTS,
}
