"""Keyed prefix scans that stay parallel when one key holds a large share of the rows.

A running maximum, a forward fill or a "next row" over ``Window.partitionBy(key).orderBy(seq)``
puts every row of a key into one task. These scans are associative, so they are computed
in two levels instead: each key's order range is cut into chunks of about
``rows_per_chunk`` rows, the scan runs inside each (key, chunk) in parallel, a one-row
summary per chunk is scanned across the key's chunks (a small table), and the summary of
the earlier (or later) chunks is joined back and combined with the in-chunk result.
The answer is exactly that of the single-partition window.

Each scan shuffles its rows once, on (key, chunk), for the in-chunk window. The chunk summaries
are aggregated before that shuffle, so only a row per key and chunk of each task moves for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.session import materialize

CHUNK = "_chunk"
DEFAULT_ROWS_PER_CHUNK = 1 << 20
# Session setting that overrides the target chunk size.
ROWS_PER_CHUNK_CONF = "thermoflow.scan.rowsPerChunk"
# Session setting: the most keys that are cut into chunks, whose ranges are broadcast to the rows.
MAX_BROADCAST_KEYS_CONF = "thermoflow.scan.maxBroadcastKeys"
MAX_BROADCAST_KEYS = 2_000_000


def chunk_stats(df: DataFrame, keys: Sequence[str], order: str, *more: Column) -> DataFrame:
    """Per key: row count and order range, the input of :func:`with_chunks`, and ``more``
    aggregates. A partial aggregate, so it is cheap; it may be taken from a cheaper superset
    of the rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"), F.max(order).alias("_hi"), *more)


def rows_per_chunk(spark: SparkSession) -> int:
    """The target chunk size of the session."""
    return int(spark.conf.get(ROWS_PER_CHUNK_CONF, str(DEFAULT_ROWS_PER_CHUNK)))


def with_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    size: int | None = None,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Add ``_chunk``: 0 for keys with up to ``size`` rows, and for larger keys the
    number, from 1 on, of one of the equal ranges into which their ``order`` is cut, about one
    for every ``size`` rows. The size defaults to the session setting
    ``thermoflow.scan.rowsPerChunk`` (about a million).

    ``stats`` (from :func:`chunk_stats`; they are read twice, so materialize them) may come from
    a cheaper source that covers the rows; any chunking is correct, the statistics only balance the chunks, and keys without
    statistics are not cut. The ranges of the large keys are broadcast, so that a hot key's rows
    are not shuffled together. An entry is four numbers, and chunks are made wide enough that
    at most ``thermoflow.scan.maxBroadcastKeys`` (default two million) keys are large."""
    keys = list(keys)
    spark = df.sparkSession
    if size is None:
        size = rows_per_chunk(spark)
    if stats is None:
        stats = materialize(chunk_stats(df, keys, order))
    most = max(1, int(spark.conf.get(MAX_BROADCAST_KEYS_CONF, str(MAX_BROADCAST_KEYS))))
    total, largest = stats.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.coalesce(F.max("_n"), F.lit(0))).first()
    size = max(size, -(-total // most))
    if largest <= size:
        return df.withColumn(CHUNK, F.lit(0).cast("bigint"))
    width = F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.ceil(F.col("_n") / F.lit(size))).cast("bigint")
    # two hashes stand for the key, whose own text has no bound
    hashes = [F.xxhash64(*keys), F.xxhash64(F.lit(1), *keys)]
    large = stats.filter(F.col("_n") > size).select(
        hashes[0].alias("_key1"), hashes[1].alias("_key2"), "_lo", F.greatest(F.lit(1), width).alias("_width")
    )
    chunk = F.floor((F.col(order) - F.col("_lo")) / F.col("_width")).cast("bigint") + 1
    # rows outside the statistics' range (a cheaper source may miss them) fall into the first chunk or later ones
    return (
        df.join(F.broadcast(large), (hashes[0] == F.col("_key1")) & (hashes[1] == F.col("_key2")), "left")
        .withColumn(CHUNK, F.when(F.col("_lo").isNull(), 0).otherwise(F.greatest(F.lit(1), chunk)))
        .drop("_key1", "_key2", "_lo", "_width")
    )


def _carry(summary: DataFrame, keys: list[str], col: str, agg, frame: tuple[int, int], out: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(*frame)
    return summary.select(*keys, CHUNK, agg(F.col(col)).over(w).alias(out))


def running_max_before(
    df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, unshuffled: DataFrame | None = None
) -> DataFrame:
    """``out`` = max of ``value`` over rows of the same key with a smaller ``order``
    (null when there is none). ``df`` must carry ``_chunk`` from :func:`with_chunks`;
    when it is already hash-partitioned on (keys, chunk), ``unshuffled`` gives the same
    rows, copies allowed, from before that shuffle."""
    keys = list(keys)
    kc = keys + [CHUNK]
    summary = (df if unshuffled is None else unshuffled).groupBy(*kc).agg(F.max(value).alias("_cmax"))
    if unshuffled is None:
        df = df.repartition(*kc)
    inner = Window.partitionBy(*kc).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    carry = _carry(summary, keys, "_cmax", F.max, (Window.unboundedPreceding, -1), "_carry")
    return (
        df.withColumn("_in", F.max(value).over(inner))
        .join(carry, kc, "left")
        .withColumn(out, F.greatest("_in", "_carry"))
        .drop("_in", "_carry")
    )


def last_per_chunk(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """The chunk summary of :func:`fill_forward`: the last non-null ``value`` of each key and chunk."""
    last = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))
    return df.groupBy(*keys, CHUNK).agg(last.alias("_clast"))


def fill_forward(
    df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, summary: DataFrame | None = None
) -> DataFrame:
    """``out`` = the non-null ``value`` of the row with the largest ``order`` at or before
    this row within its key (an as-of lookup). ``df`` must carry ``_chunk``. ``summary`` gives
    the result of :func:`last_per_chunk`, with a row for every key and chunk of ``df``, where
    fewer rows than ``df`` suffice to compute it."""
    keys = list(keys)
    kc = keys + [CHUNK]
    if summary is None:
        summary = last_per_chunk(df, keys, order, value)
    df = df.repartition(*kc)
    inner = Window.partitionBy(*kc).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    carry = _carry(
        summary, keys, "_clast", lambda c: F.last(c, ignorenulls=True), (Window.unboundedPreceding, -1), "_carry"
    )
    return (
        df.withColumn("_in", F.last(value, ignorenulls=True).over(inner))
        .join(carry, kc, "left")
        .withColumn(out, F.coalesce("_in", "_carry"))
        .drop("_in", "_carry")
    )


def next_order(df: DataFrame, keys: Sequence[str], order: str, out: str) -> DataFrame:
    """``out`` = the smallest ``order`` greater than this row's within its key (null for the
    last row). ``df`` must carry ``_chunk`` and have unique ``order`` per key."""
    keys = list(keys)
    kc = keys + [CHUNK]
    summary = df.groupBy(*kc).agg(F.min(order).alias("_cmin"))
    df = df.repartition(*kc)
    inner = Window.partitionBy(*kc).orderBy(order)
    carry = _carry(summary, keys, "_cmin", F.min, (1, Window.unboundedFollowing), "_carry")
    return (
        df.withColumn("_in", F.lead(order, 1).over(inner))
        .join(carry, kc, "left")
        .withColumn(out, F.coalesce("_in", "_carry"))
        .drop("_in", "_carry")
    )
