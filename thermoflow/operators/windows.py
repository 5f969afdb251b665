"""Tumbling windows, late readings and the halving fold over each sensor's readings.

A sensor's value in a five-minute window is not a mean: the first kept reading sets
``v = t`` and each later one, in arrival (``seq``) order, sets ``v = (v + t) / 2``.
Every kept reading produces an update (the running value after it).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.functions.numbers import is_finite
from thermoflow.operators import prefix
from thermoflow.session import materialize

WINDOW_MS = 300_000
SENSOR_SCOPE = ("sensor_id",)
PARTITION_SCOPE = ("source_partition",)


def is_usable_reading() -> Column:
    return F.col("sensor_id").isNotNull() & is_finite(F.col("t"))


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings the jobs can use: a sensor id and a finite temperature. Copies of a
    reading (same ``seq``) are left in; the operators below count them once."""
    return readings.filter(is_usable_reading())


def dedupe_by_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a seq are copies of one arrival."""
    return df.dropDuplicates(["seq"])


def assign_windows(readings: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms``: epoch-aligned tumbling windows
    ``[w, w + size)`` on record time; a record time on a boundary starts the next window."""
    start = F.col("record_ms") - F.pmod(F.col("record_ms"), F.lit(size_ms))
    return readings.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))


def mark_late(windowed: DataFrame, scope: Sequence[str] = SENSOR_SCOPE, firsts_from: DataFrame | None = None) -> DataFrame:
    """Add boolean ``late``: the reading's window had closed when it arrived, i.e. some
    reading of the same scope with a smaller ``seq`` has a record time at or after this
    window's end (zero grace).

    That holds exactly when a reading of a later window of the scope arrived earlier, so
    it is computed from one row per (scope, window) - the window's first ``seq`` - and a
    suffix minimum over the scope's windows, a table that grows with time, not with rows.
    ``firsts_from`` (the same rows, not yet shuffled) lets that table be built with a
    map-side partial aggregate when ``windowed`` is already repartitioned for a later step.
    """
    closes = window_closes(windowed if firsts_from is None else firsts_from, scope)
    return (
        windowed.join(closes, [*scope, "window_start_ms"], "left")
        .withColumn("late", F.coalesce(F.col("seq") > F.col("_close_seq"), F.lit(False)))
        .drop("_close_seq")
    )


def window_closes(windowed: DataFrame, scope: Sequence[str], order: str = "seq") -> DataFrame:
    """``_close_seq`` of every window of a scope: the first ``order`` of its later windows, after which
    readings of this one are late (null when there is no later window)."""
    firsts = windowed.groupBy(*scope, "window_start_ms").agg(F.min(order).alias("_first_seq"))
    later = Window.partitionBy(*scope).orderBy(F.col("window_start_ms").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return firsts.select(*scope, "window_start_ms", F.min("_first_seq").over(later).alias("_close_seq"))


def stream_time(readings: DataFrame, scope: Sequence[str] = SENSOR_SCOPE) -> DataFrame:
    """Add ``stream_time_ms``: the largest record time among readings of the same scope
    with a smaller ``seq`` (null for the first), one row per ``seq``.

    Copies of a reading share scope and seq, hence chunk, and lie side by side in the order that
    the scan needs anyway: one shuffle and one sort for both. Large tables get as many
    partitions as chunks' worth of rows, so that a task's share does not grow with the table."""
    scope, spark = list(scope), readings.sparkSession
    stats = materialize(prefix.chunk_stats(readings, scope, "seq"))
    chunked = prefix.with_chunks(readings, scope, "seq", stats=stats)
    total = stats.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    parts = -(-total // prefix.DEFAULT_ROWS_PER_CHUNK)
    keys = [*scope, prefix.CHUNK]
    dealt = [parts, *keys] if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else keys
    before = F.lag("seq").over(Window.partitionBy(*keys).orderBy("seq"))
    deduped = chunked.repartition(*dealt).withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("seq"))).drop("_before")
    return prefix.running_max_before(deduped, scope, "seq", "record_ms", "stream_time_ms", unshuffled=chunked).drop(
        prefix.CHUNK
    )


def late_flags(readings: DataFrame, scope: Sequence[str] = SENSOR_SCOPE, size_ms: int = WINDOW_MS) -> DataFrame:
    """One row per reading (copies counted once) with its window, stream time and whether
    it is late."""
    r = stream_time(assign_windows(clean_readings(readings), size_ms), scope)
    return r.withColumn("late", F.coalesce(F.col("window_end_ms") <= F.col("stream_time_ms"), F.lit(False)))


def kept_readings(readings: DataFrame, scope: Sequence[str] = SENSOR_SCOPE, size_ms: int = WINDOW_MS) -> DataFrame:
    """Usable readings with their window, late ones removed (copies still present).

    The rows are hash-partitioned on (sensor, window) before the lateness join, so the join
    (broadcast or sort-merge) and the fold after it share that one shuffle."""
    windowed = assign_windows(clean_readings(readings), size_ms)
    by_window = windowed.repartition("sensor_id", "window_start_ms")
    return mark_late(by_window, scope, firsts_from=windowed).filter(~F.col("late")).drop("late")


UPDATE_COLUMNS = ["seq", "sensor_id", "window_start_ms", "t", "reading_ts", "clock_ms"]
UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("window_start_ms", T.LongType()),
        T.StructField("current_temp", T.DoubleType()),
        T.StructField("reading_ts", T.TimestampNTZType()),
        T.StructField("clock_ms", T.LongType()),
    ]
)


_BLOCK = 256
_POW_IN = np.ldexp(1.0, np.arange(_BLOCK))
_POW_OUT = np.ldexp(1.0, np.arange(1, _BLOCK + 1))


def _fold_loop(v: float, temps: np.ndarray) -> np.ndarray:
    out = np.empty(len(temps))
    for i, t in enumerate(temps.tolist()):
        v = (v + t) / 2
        out[i] = v
    return out


def _fold_continue(v: float, temps: np.ndarray) -> np.ndarray:
    """Running values of ``v = (v + t) / 2`` over ``temps`` from ``v``, bit-identical to
    the step-by-step loop.

    Scaling by a power of two is exact, so with ``u_j = 2**j * v_j`` the step becomes
    ``u_j = u_(j-1) + 2**(j-1) * t_j`` with the same rounding: a sequential cumulative sum.
    Blocks of 256 keep the powers in range; a block that would overflow or reach
    subnormal values is replayed step by step."""
    out = np.empty(len(temps))
    for a in range(0, len(temps), _BLOCK):
        blk = temps[a : a + _BLOCK]
        k = len(blk)
        with np.errstate(over="ignore", invalid="ignore"):
            u = np.cumsum(np.concatenate(([v], blk * _POW_IN[:k])))
            vals = u[1:] / _POW_OUT[:k]
        tiny = np.abs(vals[vals != 0]).min(initial=1.0) < 2.0**-1000
        if not np.isfinite(u).all() or tiny:
            vals = _fold_loop(v, blk)
        out[a : a + k] = vals
        v = float(vals[-1])
    return out


def _fold_batches(batches: Iterator[pd.DataFrame], last_only: bool) -> Iterator[pd.DataFrame]:
    """Halving fold over rows sorted by (sensor, window, seq), state carried across Arrow
    batches. Copies (a repeated seq) are skipped. With ``last_only`` only the final
    update of each (sensor, window) is emitted."""
    key = None  # (sensor, window) of the last kept row seen
    last_seq = None
    v = 0.0
    pending = None  # last row of the previous batch when its group may continue
    cols = UPDATES_SCHEMA.fieldNames()
    for pdf in batches:
        if pdf.empty:
            continue
        seqs = pdf["seq"].to_numpy(dtype=np.int64)
        s_all = pdf["sensor_id"].to_numpy(dtype=object)
        w_all = pdf["window_start_ms"].to_numpy(dtype=np.int64)
        first_copy = last_seq is not None and seqs[0] == last_seq and (s_all[0], int(w_all[0])) == key
        copies = (seqs[1:] == seqs[:-1]) & (s_all[1:] == s_all[:-1]) & (w_all[1:] == w_all[:-1])
        pdf = pdf[np.r_[not first_copy, ~copies]]
        seqs = pdf["seq"].to_numpy(dtype=np.int64)
        if pdf.empty:
            continue
        sensors = pdf["sensor_id"].to_numpy(dtype=object)
        wins = pdf["window_start_ms"].to_numpy(dtype=np.int64)
        temps = pdf["t"].to_numpy(dtype=np.float64)
        n = len(pdf)
        starts_new = np.r_[(sensors[0], int(wins[0])) != key, (sensors[1:] != sensors[:-1]) | (wins[1:] != wins[:-1])]
        bounds = np.flatnonzero(starts_new).tolist()
        values = np.empty(n)
        segments = ([0] if not starts_new[0] else []) + bounds
        for i, a in enumerate(segments):
            b = segments[i + 1] if i + 1 < len(segments) else n
            if starts_new[a]:
                values[a] = temps[a]
                values[a + 1 : b] = _fold_continue(float(temps[a]), temps[a + 1 : b])
            else:
                values[a:b] = _fold_continue(v, temps[a:b])
            v = float(values[b - 1])
        key = (sensors[-1], int(wins[-1]))
        last_seq = int(seqs[-1])
        out = pdf.assign(current_temp=values)[cols]
        if not last_only:
            yield out
            continue
        if pending is not None and starts_new[0]:
            yield pending
        ends = np.r_[starts_new[1:], False]
        if ends.any():
            yield out[ends]
        pending = out.iloc[[n - 1]]
    if last_only and pending is not None:
        yield pending


def smoothed_updates(
    readings: DataFrame, scope: Sequence[str] = SENSOR_SCOPE, size_ms: int = WINDOW_MS, last_only: bool = False
) -> DataFrame:
    """Running halving fold per (sensor, window) in ``seq`` order over the kept readings.

    Windows fold independently, so rows are hash-partitioned on (sensor, window) and
    sorted within partitions; each task streams its partition through the fold in Arrow
    batches with constant state. A hot sensor spreads over all of its windows.
    Output: seq, sensor_id, window_start_ms, current_temp, reading_ts, clock_ms.
    """
    kept = kept_readings(readings, scope, size_ms).select(*UPDATE_COLUMNS)
    ordered = kept.sortWithinPartitions("sensor_id", "window_start_ms", "seq")
    return ordered.mapInPandas(lambda it: _fold_batches(it, last_only), UPDATES_SCHEMA)


def smoothed_windows(readings: DataFrame, scope: Sequence[str] = SENSOR_SCOPE, size_ms: int = WINDOW_MS) -> DataFrame:
    """One row per (sensor, window) with a kept reading: the window's final folded value,
    with the seq and reading time of its last arrival."""
    last = smoothed_updates(readings, scope, size_ms, last_only=True)
    return last.select(
        "sensor_id",
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        "seq",
        "current_temp",
        "reading_ts",
    )


def latest_by_sensor(updates: DataFrame) -> DataFrame:
    """Each sensor's most recent update (largest seq) across windows; it never expires.
    A partial (map-side) aggregate, so a hot sensor is pre-reduced before the shuffle."""
    latest = F.max_by(F.struct("seq", "current_temp", "reading_ts"), F.col("seq"))
    return updates.groupBy("sensor_id").agg(latest.alias("_l")).select(
        "sensor_id", F.col("_l.seq").alias("seq"), F.col("_l.current_temp").alias("current_temp"),
        F.col("_l.reading_ts").alias("reading_ts")
    )
