"""Throttles measured from the last emitted row: the current-value throttle per sensor and
the alert cooldown per (user, sensor, rule name).

A row passes when its key has never passed before, or when its clock exceeds the clock of
the key's last passed row by more than the interval (strict). Suppressed rows are lost,
and only a passing row moves the state, so neither ``lag`` nor time buckets express it.

The rule depends on the key's whole history, yet a key with very many rows is split. What a
chunk of its rows does depends only on the last passed clock before it, and that lies between
the largest ``clock - interval`` and the largest ``clock`` seen so far. So each chunk is first
summed up, in parallel, by its outcome for every clock in that range; the outcomes are chained
from chunk to chunk; and then all chunks are replayed in parallel, each from its known start.
A pass costs a binary search per passing row, not a Python step per row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators import prefix
from thermoflow.session import materialize

CURRENT_INTERVAL_MS = 60_000
#: Last passed clock of a key of which nothing has passed yet.
NEVER = -(2**63)
#: Upper end of the entry that stands for "nothing passes in this chunk".
ALL = 2**63 - 1


def _loop(clocks: list, gaps: list, last):
    """Plain replay of one key segment; returns (passed positions, last)."""
    passed = []
    for i, (c, g) in enumerate(zip(clocks, gaps)):
        if last is None or c - last > g:
            passed.append(i)
            last = c
    return passed, last


def _search(clocks: np.ndarray, gaps: np.ndarray, last):
    """Vectorized replay of one key segment with non-negative intervals.

    A row passes when ``clock - gap > last``. Every earlier row of the key has
    ``clock - gap <= last`` (it either failed that test against a smaller ``last``, or
    passed and set ``last`` to its clock), so the next passing row is the first whose
    running maximum of ``clock - gap`` exceeds ``last``: one binary search per passing row."""
    passed = []
    start = 0
    if last is None:
        passed.append(0)
        last = int(clocks[0])
        start = 1
    d = clocks[start:] - gaps[start:]
    if len(d):
        top = np.maximum.accumulate(d)
        while True:
            j = int(np.searchsorted(top, last, side="right"))
            if j >= len(top):
                break
            passed.append(start + j)
            last = int(clocks[start + j])
    return passed, last


def _segments(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Each batch's runs of rows with equal keys, with those keys. A run that goes on in the next
    batch comes in parts."""
    for pdf in batches:
        if pdf.empty:
            continue
        cols = [pdf[k].to_numpy(dtype=object) for k in keys]
        change = np.zeros(len(pdf), dtype=bool)
        change[0] = True
        for col in cols:
            change[1:] |= col[1:] != col[:-1]
        starts = np.flatnonzero(change).tolist()
        for a, b in zip(starts, [*starts[1:], len(pdf)]):
            yield tuple(col[a] for col in cols), pdf.iloc[a:b]


def _gap_batches(
    batches: Iterator[pd.DataFrame], keys: list[str], clock: str, interval: str | None, fixed: int, start: str | None = None
) -> Iterator[pd.DataFrame]:
    """Rows sorted by (keys, order) that pass the last-passed gap rule; one clock of state
    per key carried across Arrow batches. ``start`` is the column with a key's last passed
    clock before its first row."""
    current = None
    last = None
    for pdf in batches:
        keep = []
        for key, rows in _segments([pdf], keys):
            clocks = rows[clock].to_numpy(dtype=np.int64)
            gaps = rows[interval].to_numpy(dtype=np.int64) if interval else np.full(len(rows), fixed, dtype=np.int64)
            if key != current:
                current, last = key, int(rows[start].iloc[0]) if start else NEVER
                last = None if last == NEVER else last
            if (gaps < 0).any():
                passed, last = _loop(clocks.tolist(), gaps.tolist(), last)
            else:
                passed, last = _search(clocks, gaps, last)
            before = keep[-1][1] if keep else 0
            keep.append((np.array(passed, dtype=np.int64) + before, before + len(rows)))
        if keep:
            yield pdf.iloc[np.concatenate([k for k, _ in keep])]


class Outcomes:
    """The last passed clock after a stretch of rows, for every one before it from ``low`` to ``high``.

    A start below ``below[k]``, but not below the entry before, ends at ``ends[k]``; for a start
    that no entry exceeds, nothing passes."""

    def __init__(self, low: int, high: int):
        self.reached, self.high = low, high
        self.below = self.ends = np.empty(0, dtype=np.int64)

    def extend(self, clocks: np.ndarray, gaps: np.ndarray) -> None:
        """Append rows with non-negative intervals to the stretch."""
        top = np.maximum.accumulate(clocks - gaps)
        # only rows that raise the running maximum can pass; each leads to the next one above its clock
        rising = np.flatnonzero(np.r_[True, top[1:] > top[:-1]])
        top, clocks = top[rising], clocks[rising]
        leads = np.searchsorted(top, clocks, side="right")
        leads = np.where(leads < len(top), leads, np.arange(len(top)))
        while ((further := leads[leads]) != leads).any():
            leads = further
        final = clocks[leads]
        first = np.searchsorted(top, self.ends, side="right")
        moved = first < len(top)
        self.ends = np.where(moved, final[np.where(moved, first, 0)], self.ends)
        if self.reached <= self.high:
            a, b = np.searchsorted(top, [self.reached, self.high], side="right")
            self.below, self.ends = np.r_[self.below, top[a:b + 1]], np.r_[self.ends, final[a:b + 1]]
            self.reached = max(self.reached, int(top[min(b, len(top) - 1)]))


def _chunk_outcomes(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The outcomes of each key and chunk, one row per entry, closed by one that ends at ``ALL``."""

    def entries(key, done):
        below, ends = np.r_[done.below, ALL], np.r_[done.ends, NEVER]
        # of neighbouring entries with one end, the last says it all
        last = np.r_[ends[1:] != ends[:-1], True]
        return pd.DataFrame({**dict(zip(keys, key)), "_below": below[last], "_end": ends[last]})

    current = done = None
    for key, rows in _segments(batches, keys):
        if key != current:
            if done:
                yield entries(current, done)
            current, done = key, Outcomes(int(rows["_low"].iloc[0]), int(rows["_high"].iloc[0]))
        done.extend(rows["_clock"].to_numpy(dtype=np.int64), rows["_gap"].to_numpy(dtype=np.int64))
    if done:
        yield entries(current, done)


def _chunk_starts(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The last passed clock before each chunk (the last of ``keys``), from outcomes sorted by chunk."""
    current, last, settled = (None,), NEVER, False
    for pdf in batches:
        found = []
        for key, rows in _segments([pdf], keys):
            if key != current:
                last = last if key[:-1] == current[:-1] else NEVER
                current, settled = key, False
                found.append((*key, last))
            k = np.searchsorted(rows["_below"].to_numpy(dtype=np.int64), last, side="right")
            if not settled and k < len(rows):
                end, settled = int(rows["_end"].iloc[k]), True
                last = last if end == NEVER else end
        yield pd.DataFrame(found, columns=[*keys, "_start"])


def pass_after_gap(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    clock: str = "clock_ms",
    interval_col: str | None = None,
    interval_ms: int = CURRENT_INTERVAL_MS,
) -> DataFrame:
    """Rows that pass the last-emitted throttle per ``keys`` in ``order``. The interval is
    the column ``interval_col`` of each row when given, else ``interval_ms``.

    Keys are split over tasks by ranges of the first ``order`` column, except keys with a
    negative interval, where a passing row may lower the state: these stay one pass each."""
    keys, columns = list(keys), rows.columns
    split_keys = [*keys, prefix.CHUNK]
    gap = F.col(interval_col) if interval_col else F.lit(interval_ms).cast("bigint")
    rows = materialize(rows)
    stats = prefix.chunk_stats(rows.dropna(subset=keys), keys, order[0], F.min(gap).alias("_least")).filter("_least >= 0")
    chunked = prefix.with_chunks(rows, keys, order[0], stats=materialize(stats))

    split = chunked.filter(F.col(prefix.CHUNK) > 0).select(*split_keys, *order, F.col(clock).alias("_clock"), gap.alias("_gap"))
    earlier = Window.partitionBy(*keys).orderBy(prefix.CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    bounds = split.groupBy(*split_keys).agg(F.max(F.col("_clock") - F.col("_gap")).alias("_low"), F.max("_clock").alias("_high"))
    bounds = bounds.select(*split_keys, *[F.coalesce(F.max(c).over(earlier), F.lit(NEVER)).alias(c) for c in ("_low", "_high")])
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in split.select(*split_keys).schema)
    outcomes = (
        split.join(bounds, split_keys).repartition(*split_keys).sortWithinPartitions(*split_keys, *order)
        .mapInPandas(lambda it: _chunk_outcomes(it, split_keys), f"{types}, _below bigint, _end bigint")
    )
    starts = materialize(
        outcomes.repartition(*keys).sortWithinPartitions(*split_keys, "_below")
        .mapInPandas(lambda it: _chunk_starts(it, split_keys), f"{types}, _start bigint")
    )

    ordered = (
        chunked.join(starts, split_keys, "left").withColumn("_start", F.coalesce("_start", F.lit(NEVER)))
        .repartition(*split_keys).sortWithinPartitions(*split_keys, *order)
    )
    return ordered.mapInPandas(
        lambda it: (p[columns] for p in _gap_batches(it, split_keys, clock, interval_col, interval_ms, "_start")), rows.schema
    )


def throttle(updates: DataFrame, interval_ms: int = CURRENT_INTERVAL_MS, clock: str = "clock_ms") -> DataFrame:
    """Current-value throttle: a sensor's first update passes, then an update only when its
    clock exceeds the last passed one's by more than ``interval_ms``. State spans windows."""
    return pass_after_gap(updates, ["sensor_id"], ["seq"], clock=clock, interval_ms=interval_ms)


def cooldown(matches: DataFrame, clock: str = "clock_ms") -> DataFrame:
    """Per (user, sensor, exact rule name), candidates in (seq, rule_pos) order fire when the
    triple never fired or when the clock exceeds its last firing's by more than the
    candidate's own ``interval_ms``. Leaving the range or replacing rules does not reset it."""
    return pass_after_gap(
        matches, ["user_id", "sensor_id", "name"], ["seq", "rule_pos"], clock=clock, interval_col="interval_ms"
    )


def with_live_clock(rows: DataFrame, clock: str = "clock_ms") -> DataFrame:
    """Replace the recorded clock by the processing wall clock of this run, as the original
    service measured throttles live. Results then depend on when the job runs."""
    return rows.withColumn(clock, F.unix_millis(F.current_timestamp()))
