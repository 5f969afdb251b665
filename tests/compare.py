"""Helpers to compare a Spark result with a DuckDB result exactly, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["sensor_readings", "alert_rule_updates", "temperature_log", "alert_config_log", "temperature_alert_log", "http_requests"]


def norm(v):
    """A hashable, exactly comparable form of a value (lists, dicts, rows, floats, times)."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str | None:
    """None when both hold the same rows (by column name), else a short description."""
    scols, srows = spark_result
    dcols, drows = duck_result
    if sorted(scols) != sorted(dcols):
        return f"columns differ: {scols} vs {dcols}"
    order = [dcols.index(c) for c in scols]
    s = Counter(tuple(norm(v) for v in r) for r in srows)
    d = Counter(tuple(norm(r[i]) for i in order) for r in drows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return f"{len(srows)} vs {len(drows)} rows; only spark: {only_s}; only duckdb: {only_d}"
