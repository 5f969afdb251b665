"""Mixing sources to target weights by capped water-filling, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Weight the sources of a ``source`` column in code-point order, null last, by cycling."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).cast("double"))


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target``: each source's share of the whole by ``weight``, at most ``max_epochs``
    times its ``source_size``, with the excess shared by weight among the others.

    Sources saturate in the order of size to weight. At each one, the level is what the
    saturated ones leave, per unit of remaining weight; the first source above the level fixes
    it for all that follow."""
    cap = F.col("source_size") * F.lit(max_epochs)
    by_ratio = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = sources.withColumn("own_level", left / weight)
    free = cap > F.col("own_level") * F.col("weight")
    return (
        ranked.withColumn("level", F.max(F.when(free, F.col("own_level"))).over(whole))
        .withColumn("target", F.when(F.col("level").isNull(), cap).otherwise(F.least(cap, F.col("level") * F.col("weight"))))
        .drop("own_level", "level")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """How often the mix repeats each document: ``doc_id``, ``source``, ``size`` (words of its
    text, null: none), ``source_size``, ``target`` (words its source should give) and ``copies``.

    Every document of a source is taken as many whole times as fit the target. The fraction
    left is drawn from the source in an order fixed by ``seed``, up to the document that comes
    nearest to the target. Documents without words are taken with the whole repetitions.
    Rows with equal ids are drawn one by one."""
    sizes = materialize(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = fill_targets(cycled_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights), max_epochs)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    sources = materialize(
        sources.withColumn("whole", whole).withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size")).drop("weight")
    )

    drawn = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")).withColumn("slice", F.pmod("draw", F.lit(SLICES)))
    per_slice = drawn.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    upto = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice"))
    slices = (
        per_slice.withColumn("slice_end", upto)
        .join(sources, per_slice.source.eqNullSafe(sources.source)).drop(sources.source)
        .withColumn("slice_start", F.col("slice_end") - F.col("slice_size"))
    )
    placed = drawn.alias("d").join(
        slices.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.slice") == F.col("s.slice"))
    ).select("d.doc_id", "d.source", "d.size", "d.draw", "s.source_size", "s.target", "s.whole", "s.wanted", "s.slice_start", "s.slice_end")

    cut = (F.col("slice_start") < F.col("wanted")) & (F.col("slice_end") > F.col("wanted"))
    whole_slices = placed.where(~cut).withColumn("extra", (F.col("slice_end") <= F.col("wanted")) & (F.col("size") > 0))
    in_order = Window.partitionBy("source").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("slice_start") + F.sum("size").over(in_order) - F.col("size") / 2
    last_slices = placed.where(cut).withColumn("extra", (middle < F.col("wanted")) & (F.col("size") > 0))
    return whole_slices.unionByName(last_slices).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + _one(F.col("extra"))).alias("copies")
    )


def _one(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
