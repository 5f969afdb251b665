"""Number and time text, recipients and notification rendering."""

from __future__ import annotations

import datetime as dt

import rows as R
from pyspark.sql import functions as F

from thermoflow.functions import numbers
from thermoflow.functions.numbers import java_double
from thermoflow.functions.timefmt import iso_local_text, parse_iso_local


def test_java_double_text():
    cases = [(30.0, "30.0"), (21.37, "21.37"), (0.15000000000000002, "0.15000000000000002"), (1e-4, "1.0E-4"),
             (0.001, "0.001"), (1e7, "1.0E7"), (9999999.0, "9999999.0"), (-2.5e-5, "-2.5E-5"), (123456.75, "123456.75"),
             (2.82879384806159e17, "2.82879384806159E17"), (-0.0, "-0.0"), (0.0, "0.0"), (100.0, "100.0")]
    for x, s in cases:
        assert java_double(x) == s


def test_time_text_and_parse(spark):
    ts = [R.ts(0), R.ts(5000), R.ts(5120), dt.datetime(2024, 1, 1, 0, 0, 5, 123456)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    got = [r[0] for r in df.select(iso_local_text(F.col("ts"))).collect()]
    assert got == ["2024-01-01T00:00", "2024-01-01T00:00:05", "2024-01-01T00:00:05.120", "2024-01-01T00:00:05.123456"]
    texts = ["2024-01-01T00:00", "2024-01-01 00:00:05", "2024-01-01T00:00:05.123456789", "2024-02-30T00:00",
             "2024-01-01T25:00", "yesterday", "2024-01-01T00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_local(F.col("s"))).collect()]
    assert got == [R.ts(0), R.ts(5000), dt.datetime(2024, 1, 1, 0, 0, 5, 123456), None, None, None, None]


def test_common_numbers_need_no_decimal_arithmetic(monkeypatch):
    monkeypatch.setattr(numbers, "Decimal", None)
    assert [java_double(x) for x in (21.5, -0.001, 9999999.0, 0.1 + 0.2)] == ["21.5", "-0.001", "9999999.0", "0.30000000000000004"]
