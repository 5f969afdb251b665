"""Bring the changes of several streams into one order of arrival before keyed state sees them.

Readings and rule updates come from separate sources, in files or offsets of their own, and one
can be read far ahead of the other. The keyed state needs them in one order. So each source first
lands what it has, in bounded micro-batches. Whatever all sources have passed is final: it is cut
into ranges, each a batch of files of the ordered table, and the state reads that table one range at a time.
Changes beyond that point stay open; their results are computed from a copy of the state and
replaced by the next run.

Should a change turn up where the order is already final, the job starts over from all that has
landed, in a new generation of its tables, so that results never depend on how input was cut.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.operators import prefix
from thermoflow.operators.windows import WINDOW_MS, assign_windows, window_closes
from thermoflow.session import materialize
from thermoflow.sources import sinks
from thermoflow.streaming.sensor_state import sensor_group

READING, RULES = "reading", "rules"
CHANGES = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("usable", T.BooleanType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("seq", T.LongType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("reading_ts", T.TimestampNTZType()),
        T.StructField("record_ms", T.LongType()),
        T.StructField("clock_ms", T.LongType()),
        T.StructField("closed_ms", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("alerts_json", T.StringType()),
    ]
)
#: What a run leaves for the next one. ``edge`` is the last final ``seq``; ``landed`` tells how far each
#: source has come, ``streams`` the latest final reading of each partition, ``closed_ms`` the end of
#: the windows that no known partition can reach any more.
CUT = """
    generation int, ranges int, edge long, clock_ms long, closed_ms long, batches map<string, int>,
    landed array<struct<kind: string, source_partition: int, last: long, latest: long>>, streams map<int, long>
"""
FIRST = Row(generation=0, ranges=0, edge=-(2**63), clock_ms=0, closed_ms=None, batches={}, landed=[], streams={})
#: Every range costs a micro-batch, which reads and writes the state of nearly all sensors.
ROWS_PER_RANGE = 64_000_000
#: A task holds a group's rows of a range in memory. Where a few sensors have many of the rows, ranges are shorter.
ROWS_PER_GROUP = 1_000_000
#: The stream takes so many files at a time, so that each of its micro-batches is one range.
FILES_PER_RANGE = 24
#: More open changes than this are not kept waiting for a source that has nothing new.
OPEN_ROWS = 1_000_000

PARTITIONS = "spark.sql.shuffle.partitions"
LEAST_STATE_TASKS = 36

#: A stream and what turns one of its micro-batches (with its id) into changes.
Source = tuple[DataFrame, Callable[[DataFrame, int], DataFrame]]


@dataclass(frozen=True)
class Arrival:
    """How changes are ordered and judged.

    ``by_moment``: sources are records with a partition and an offset but no common ``seq``. A
    record's place is the largest timestamp up to its offset in its partition, then rules before
    readings, then partition, then offset.

    ``by_partition``: a reading is late by the record times of its source partition; otherwise the
    state judges it by those of its sensor.

    ``live``: changes are stamped with the time at which the job takes them in and are final at
    once. What comes after its place in the order was taken is kept in the ``late`` table."""

    by_moment: bool = False
    by_partition: bool = False
    live: bool = False


@dataclass(frozen=True)
class Ordered:
    """The tables of the present generation under ``root``, the stream of its ranges (None while
    there are none) and the changes that cut number ``cuts`` left open."""

    root: str
    cuts: int
    stream: DataFrame | None
    open: DataFrame


def run_stream(stream: DataFrame, handle_batch, checkpoint: str, tasks: int | None = None) -> None:
    """Run ``handle_batch(batch_df, epoch)`` over all available input, then stop.

    ``tasks`` is the most shuffle partitions that a new stream gets. One with state keeps the number of
    its first start."""
    conf = stream.sparkSession.conf
    partitions = conf.get(PARTITIONS)
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    try:
        conf.set(PARTITIONS, str(min(int(partitions), tasks or int(partitions))))
        query = writer.start()
    finally:
        conf.set(PARTITIONS, partitions)
    query.awaitTermination()


def state_tasks(spark: SparkSession) -> int:
    """How many tasks share the keyed state: a few for each core, since loading and committing its part
    costs a task far more than the rows of a sensor."""
    return max(LEAST_STATE_TASKS, 3 * spark.sparkContext.defaultParallelism)


def order_changes(
    spark: SparkSession, base: str, sources: dict[str, Source], arrival: Arrival = Arrival(),
    rows_per_range: int = ROWS_PER_RANGE, open_rows: int = OPEN_ROWS,
) -> Ordered:
    """Land all available input of ``sources`` (keyed by kind of change) and put it in order.

    A run that stops half-way leaves no record of its cut, and the next one cuts again."""
    for kind, (stream, to_changes) in sources.items():
        def land(batch: DataFrame, epoch: int, kind=kind, to_changes=to_changes) -> None:
            sinks.write_batch(to_changes(batch, epoch).select(*CHANGES.fieldNames()), f"{base}/landed/{kind}", epoch)

        run_stream(stream, land, f"{base}/landing/{kind}")

    run = sinks.committed_batches(spark, f"{base}/cuts")
    cut = spark.read.schema(CUT).parquet(f"{base}/cuts/batch={run - 1}").first() if run else FIRST
    batches = {kind: sinks.next_batch(spark, f"{base}/landed/{kind}") for kind in sources}
    if batches != {kind: cut.batches.get(kind, 0) for kind in sources}:
        new = _landed(spark, base, cut.batches, batches)
        new = materialize(_placed(new, cut)) if arrival.by_moment else new
        if arrival.live:
            sinks.write_batch(_misplaced(spark, base, new, cut, arrival), f"{base}/late", run)
            new = new.where(F.col("seq") > cut.edge)
        elif not _misplaced(spark, base, new, cut, arrival).isEmpty():
            cut = Row(**FIRST.asDict() | {"generation": cut.generation + 1})
            new = _landed(spark, base, {}, batches)
            new = materialize(_placed(new, cut)) if arrival.by_moment else new
        elif run:
            new = new.where(F.col("seq") > cut.edge).unionByName(sinks.read_batches(spark, f"{base}/open", CHANGES, run - 1))
        cut = _cut(spark, base, new, cut, batches, run, arrival, rows_per_range, open_rows)
        run += 1
    root = _root(base, cut)
    stream = spark.readStream.schema(CHANGES).option("maxFilesPerTrigger", FILES_PER_RANGE).parquet(f"{root}/ordered/batch=*") if cut.ranges else None
    return Ordered(root, run, stream, sinks.read_batches(spark, f"{base}/open", CHANGES, run - 1))


def _root(base: str, cut: Row) -> str:
    return f"{base}/generation={cut.generation}"


def _landed(spark: SparkSession, base: str, done: dict[str, int], upto: dict[str, int]) -> DataFrame:
    """All changes of the landed batches that are not among those ``done``."""
    paths = [f"{base}/landed/{kind}/batch={n}" for kind, end in upto.items() for n in range(done.get(kind, 0), end)]
    return spark.read.schema(CHANGES).parquet(*paths)


def _with_latest(rows: DataFrame, keys: list[str], known: list, schema: str) -> DataFrame:
    """``rows`` with the column ``latest`` of ``known``, which has one row for each source partition."""
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(known, schema)), keys, "left")


def _placed(rows: DataFrame, cut: Row) -> DataFrame:
    """Records with ``seq`` set to their moment: the largest timestamp up to their offset."""
    keys = ["kind", "source_partition"]
    known = _with_latest(rows, keys, [(r.kind, r.source_partition, r.latest) for r in cut.landed], "kind string, source_partition int, latest long")
    before = prefix.running_max_before(prefix.with_chunks(known, keys, "source_offset"), keys, "source_offset", "record_ms", "before_ms")
    return before.withColumn("seq", F.greatest("record_ms", "before_ms", "latest")).select(*CHANGES.fieldNames())


def _misplaced(spark: SparkSession, base: str, new: DataFrame, cut: Row, arrival: Arrival) -> DataFrame:
    """The new changes that belong where the order is final, copies of known ones apart."""
    if not cut.landed:
        return new.where("false")
    key = ["kind", "seq", "source_partition", "source_offset"]
    ordered = sinks.read_batches(spark, f"{_root(base, cut)}/ordered", CHANGES).select(*key)
    found = new.where("usable").where(F.col("seq") <= cut.edge).join(ordered, key, "left_anti")
    if arrival.by_moment:
        known = [(r.kind, r.source_partition, r.last) for r in cut.landed]
        known = _with_latest(new, ["kind", "source_partition"], known, "kind string, source_partition int, latest long")
        found = found.unionByName(known.where("source_offset <= latest").drop("latest"))
    if arrival.by_partition and cut.closed_ms is not None:
        unknown = ~F.col("source_partition").isin([*cut.streams])
        found = found.unionByName(new.where("usable").where((F.col("kind") == READING) & unknown & (_window_end() <= cut.closed_ms)))
    return found


def _window_end():
    return F.col("record_ms") - F.pmod("record_ms", F.lit(WINDOW_MS)) + WINDOW_MS


def _judged(rows: DataFrame, cut: Row, order: str) -> DataFrame:
    """Readings marked late where their window ended at or before the record time of an earlier one of
    the same source partition; the latest of earlier runs is carried over.

    An earlier reading closes a window by lying in a later one. So a table with a row for each partition
    and window tells which readings are late, and the changes themselves are neither sorted nor shuffled."""
    keys = ["source_partition"]
    judgeable = (F.col("kind") == READING) & F.col("usable")
    placed = assign_windows(rows)
    closes = materialize(window_closes(placed.where(judgeable), keys, order))
    known = _with_latest(placed, keys, [*cut.streams.items()], "source_partition int, latest long")
    late = F.coalesce(F.col(order) > F.col("_close_seq"), F.lit(False)) | F.coalesce(F.col("window_end_ms") <= F.col("latest"), F.lit(False))
    judged = known.join(closes, [*keys, "window_start_ms"], "left").withColumns(
        {"late": F.when(judgeable, late), "closed_ms": F.when(judgeable, F.lit(cut.closed_ms).cast("long"))}
    )
    return judged.select(*CHANGES.fieldNames())


def _file() -> Column:
    """The number of the file, among those of its range, that takes a row."""
    return F.pmod(F.xxhash64("seq"), F.lit(FILES_PER_RANGE)).cast("int")


def _write_range(rows: DataFrame, path: str, number: int) -> None:
    """Write a range as exactly ``FILES_PER_RANGE`` files. Spark leaves out files without rows, so each
    of them also gets an unusable row."""
    fillers = rows.sparkSession.range(0, FILES_PER_RANGE, 1, 1).select(F.lit(False).alias("usable"), F.col("id").cast("int").alias("file"))
    dealt = rows.withColumn("file", _file()).unionByName(fillers, allowMissingColumns=True).repartitionById(FILES_PER_RANGE, "file")
    sinks.write_batch(dealt.drop("file"), path, number)


def _deal(rows: DataFrame, edges: list[int]) -> list[DataFrame]:
    """``rows`` cut after each of ``edges``. They are dealt in one pass, into files that hold rows of one part
    only, so that a part is read by many tasks and without the others."""
    if not edges:
        return [rows]
    part = reduce(lambda a, b: a + b, [(F.col("seq") > edge).cast("int") for edge in edges])
    file = F.col("part") * FILES_PER_RANGE + _file()
    dealt = materialize(rows.withColumn("part", part).repartitionById((len(edges) + 1) * FILES_PER_RANGE, file))
    return [dealt.where(F.col("part") == n).drop("part") for n in range(len(edges) + 1)]


def _cut(
    spark: SparkSession, base: str, rows: DataFrame, cut: Row, batches: dict[str, int], run: int, arrival: Arrival,
    rows_per_range: int, open_rows: int,
) -> Row:
    """Write what has become final as new ranges, keep the rest open, and record both."""
    place = "source_offset" if arrival.by_moment else "seq"
    if arrival.by_partition:
        rows = _judged(rows, cut, place)
    partition = F.col("source_partition") if arrival.by_moment else F.lit(-1)
    reached = {(r.kind, r.source_partition): (r.last, r.latest) for r in cut.landed}
    for kind, part, last, latest in rows.select("kind", partition.alias("part"), place, "record_ms").groupBy("kind", "part").agg(F.max(place), F.max("record_ms")).collect():
        known = reached.get((kind, part), (last, latest))
        reached[kind, part] = max(last, known[0]), max(latest, known[1])

    # every source has passed what lies before the edge
    edge = cut.edge
    if {kind for kind, _ in reached} == {*batches}:
        edge = max(edge, min(latest - 1 if arrival.by_moment else last for last, latest in reached.values()))
    rest = rows.where(F.col("seq") > edge).agg(F.count("*"), F.max("seq")).first()
    if rest[0] and (arrival.live or rest[0] > open_rows):
        edge = rest[1]

    final, now = rows.where("usable").where(F.col("seq") <= edge), cut.clock_ms
    groups = final.groupBy(sensor_group().alias("group")).count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    parts = max(-(-groups[0] // rows_per_range), -(-groups[1] // ROWS_PER_GROUP))
    number, streams = cut.ranges, dict(cut.streams)
    if parts:
        cuts = final.agg(F.percentile_approx("seq", [k / parts for k in range(1, parts)])).first()[0] if parts > 1 else []
        for part in _deal(final, sorted(set(cuts))):
            if arrival.live:
                now = max(now, time.time_ns() // 1_000_000)
                part = part.withColumn("clock_ms", F.lit(now))
            _write_range(part, f"{_root(base, cut)}/ordered", number)
            number += 1
        for part, latest in final.where(F.col("kind") == READING).groupBy("source_partition").agg(F.max("record_ms")).collect():
            streams[part] = max(latest, streams.get(part, latest))
    # ranges of a run that stopped before it recorded its cut
    for stale in range(number, sinks.next_batch(spark, f"{_root(base, cut)}/ordered")):
        _write_range(rows.where("false"), f"{_root(base, cut)}/ordered", stale)
        number = stale + 1

    sinks.write_batch(rows.where("usable").where(F.col("seq") > edge), f"{base}/open", run)
    after = Row(
        generation=cut.generation, ranges=number, edge=edge, clock_ms=now, closed_ms=min(streams.values(), default=None), batches=batches,
        landed=[(kind, part, *known) for (kind, part), known in reached.items()], streams=streams,
    )
    sinks.write_batch(spark.createDataFrame([tuple(after)], CUT), f"{base}/cuts", run)
    return after
