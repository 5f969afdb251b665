"""Dividing documents into shards by balanced label propagation, with DataFrame functions only.

Documents with equal texts are linked. Large groups are placed first, each in one shard if it fits.
In each round every group of linked documents moves to the
shard that holds most of it, as far as that shard's quota allows, so fewer links are cut. In the
end documents without links fill the shards up to equal counts.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.session import materialize

CHUNK_ROWS = 1_000_000


def numbered(rows: DataFrame, keys: list[str], order: str, number: str, chunks: int) -> DataFrame:
    """Number the rows of each key gapless from 0 by ``order``, then by a hash of doc_id.

    The hash cuts each key's rows into chunks that are numbered apart and then shifted by what
    comes before them, so no task has to sort a whole key."""
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.lit(number)), F.lit(chunks)))
    places = [*keys, order, "chunk"]
    before = Window.partitionBy(*keys).orderBy(order, "chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = chunked.groupBy(*places).count().withColumn("base", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = F.row_number().over(Window.partitionBy(*places).orderBy("doc_id")) - 1
    return chunked.withColumn("within", within).join(bases, places).withColumn(number, F.col("base") + F.col("within")).drop("base", "within", "chunk")


def large_group_places(groups: list[tuple[int, int]], free: list[int]) -> dict[int, list[tuple[int, int]]]:
    """For each (key, rows), the shards that take its rows, as (rows up to here, shard).

    Groups over a shard's size are cut into full shards and a rest. The largest parts go first, each
    to the fullest shard that still has room for it; only where none has, it is cut again. ``free``
    holds the room in each shard and is brought up to date."""
    whole = max(min(free), 1)
    parts = [(-n, key) for key, rows in groups for n in [whole] * (rows // whole) + [rows % whole] if n]
    heapify(parts)
    places: dict[int, list[tuple[int, int]]] = {key: [] for key, _ in groups}
    while parts:
        rows, key = heappop(parts)
        shard = min((s for s in range(len(free)) if free[s] >= -rows), key=free.__getitem__, default=free.index(max(free)))
        taken = min(-rows, free[shard])
        free[shard] -= taken
        places[key].append(((places[key][-1][0] if places[key] else 0) + taken, shard))
        if taken < -rows:
            heappush(parts, (rows + taken, key))
    return places


def assign_shards(docs: DataFrame, shards: int = 40, rounds: int = 8, slack: float = 0.25) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot`` of every row.

    Shards hold equally many documents, give or take one; ``slot`` numbers those of a shard from
    0. ``size`` is the text's UTF-8 bytes plus 16. Null texts count as empty ones. Groups larger
    than an eighth of a shard are placed before the rounds, and cut only where no shard has room. During the rounds a shard may be over its quota by ``slack``."""
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("text_key"),
    ))
    total = rows.count()
    quota, large_rows = total / shards, max(total // (8 * shards), 1)
    groups = rows.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1")
    large = [(r.text_key, r.copies) for r in groups.where(F.col("copies") > large_rows).collect()]
    free = [total // shards + (s < total % shards) for s in range(shards)]
    places = large_group_places(large, free)
    ends = F.array(*[F.lit(sum(free[:s + 1])) for s in range(shards)])
    start = F.size(F.filter(ends, lambda end: end <= F.pmod(F.xxhash64("doc_id"), F.lit(max(sum(free), 1)))))
    is_large = F.col("text_key").isin([key for key, _ in large])
    columns = ["doc_id", "size", "text_crc32"]
    placed = rows.where(~is_large).join(groups, "text_key", "left").select(
        *columns, F.when(F.col("copies") > 1, F.col("text_key")).alias("unit"), F.least(start, F.lit(shards - 1)).alias("shard"), F.lit(False).alias("large")
    )
    if large:
        one = lambda end, shard: F.struct(F.lit(end).cast("long").alias("end"), F.lit(shard).alias("shard"))
        known = F.create_map(*[x for key, cuts in places.items() for x in (F.lit(key).cast("long"), F.array(*[one(*c) for c in cuts]))])
        nth = numbered(rows.where(is_large), ["text_key"], "size", "nth", max(8 * shards, total // CHUNK_ROWS + 1))
        shard = F.filter(F.element_at(known, F.col("text_key")), lambda cut: cut.end > F.col("nth"))[0].shard
        nth = nth.select(*columns, "text_key", shard.alias("shard"))
        placed = placed.unionByName(nth.select(*columns, F.xxhash64("text_key", "shard").alias("unit"), "shard", F.lit(True).alias("large")))
    state = materialize(placed)
    for turn in range(rounds):
        moved = materialize(_moved(state, shards, quota, slack, turn))
        if moved.where("moved").isEmpty():
            break
        state = moved.drop("moved")
    return _levelled(state, shards, total)


def _moved(state: DataFrame, shards: int, quota: float, slack: float, turn: int) -> DataFrame:
    """One round: linked documents move to the shard where most of their unit is.

    Where more want to come than there is room for, a hash picks the units that may. Documents
    without links take no room from linked ones, as they give way in the end."""
    held = state.where("unit is not null").groupBy("unit", "shard").count()
    tie = F.xxhash64("unit", "shard")
    wanted = held.groupBy("unit").agg(F.max_by("shard", F.struct("count", tie)).alias("target"))
    flows = held.join(wanted, "unit").where("shard <> target")
    coming = flows.groupBy(F.col("target").alias("shard")).agg(F.sum("count").alias("coming"))
    held_rows = state.groupBy("shard").agg(F.count("*").alias("all"), F.count("unit").alias("linked")).collect()
    room = {r.shard: max(quota * (1 + slack) - r["all"], quota - r.linked) for r in held_rows}
    leaving = {r.shard: r.leaving for r in flows.groupBy("shard").agg(F.sum("count").alias("leaving")).collect()}
    let_in = {r.shard: min(1.0, max(room.get(r.shard, quota) + leaving.get(r.shard, 0), 0) / r.coming) for r in coming.collect()}
    chance = F.element_at(F.array(*[F.lit(float(let_in.get(s, 1.0))) for s in range(shards)]), F.col("target") + 1)
    draw = F.pmod(F.xxhash64("unit", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
    goes = (F.col("target") != F.col("shard")) & (draw < chance)
    columns = ["doc_id", "size", "text_crc32", "unit", "large"]
    linked = state.join(wanted, "unit").select(*columns, F.when(goes, F.col("target")).otherwise(F.col("shard")).alias("shard"), goes.alias("moved"))
    return linked.unionByName(state.where("unit is null").select(*columns, "shard", F.lit(False).alias("moved")))


def _levelled(state: DataFrame, shards: int, total: int) -> DataFrame:
    """Move what a shard has over its share to shards below theirs, unlinked documents first and large groups last."""
    chunks = total // CHUNK_ROWS + 1
    share = [total // shards + (s < total % shards) for s in range(shards)]
    ranked = materialize(numbered(state.withColumn("loose", F.when(F.col("unit").isNull(), 2).when(F.col("large"), 0).otherwise(1)), ["shard"], "loose", "slot", chunks))
    held = {r.shard: r["count"] for r in ranked.groupBy("shard").count().collect()}
    over = F.col("slot") >= _of(share, F.col("shard"))
    kept, surplus = ranked.where(~over), ranked.where(over).withColumn("all", F.lit(0)).drop("slot", "shard")
    gaps = [max(share[s] - held.get(s, 0), 0) for s in range(shards)]
    ends = [sum(gaps[:s + 1]) for s in range(shards)]
    placed = numbered(surplus, ["all"], "loose", "nth", chunks)
    shard = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("nth")))
    placed = placed.withColumn("shard", shard)
    first = [share[s] - gaps[s] - (ends[s] - gaps[s]) for s in range(shards)]
    placed = placed.withColumn("slot", F.col("nth") + _of(first, F.col("shard")))
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return kept.select(columns).unionByName(placed.select(columns))


def _of(values: list[int], shard: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), shard + 1)
