"""Builders of small input tables for tests."""

from __future__ import annotations

import datetime as dt

from thermoflow import schemas

BASE = dt.datetime(2024, 1, 1)
BASE_MS = 1704067200000


def ts(ms: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=ms)


def readings(spark, rows):
    """rows: (seq, sensor, t, ms) or (seq, sensor, t, ms, partition); all clocks equal."""
    out = []
    for r in rows:
        seq, sensor, t, ms = r[:4]
        part = r[4] if len(r) > 4 else 0
        out.append((seq, sensor, t, 1000.0, ts(ms), BASE_MS + ms, BASE_MS + ms, part))
    return spark.createDataFrame(out, schemas.READINGS)


def rule(name, lo, hi, interval, message="msg", email="u@example.test"):
    return (name, float(lo) if lo is not None else None, float(hi) if hi is not None else None, interval, message, email)


def rule_updates(spark, rows):
    """rows: (seq, user, sensor, ms, [rule, ...] or None)."""
    out = [(seq, user, sensor, BASE_MS + ms, BASE_MS + ms, alerts) for seq, user, sensor, ms, alerts in rows]
    return spark.createDataFrame(out, schemas.RULE_UPDATES)
