"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for each linked node.

    ``links`` has two columns of comparable ids; direction, repeats and self-links do not
    matter. Each round points every node at the smallest one it sees, first on the side of
    its larger neighbours, then of its smaller ones. The link count never grows, and the
    rounds needed grow with the logarithm of the component size. Nodes without links are
    absent from the result."""
    a, b = links.columns
    edges = materialize(_downward(links.select(F.col(a).alias("u"), F.col(b).alias("v"))))
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = _downward(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")))
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialize(_downward(small.unionByName(lowest.withColumnRenamed("low", "v"))))
    leaves = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.unionByName(leaves.select(F.col("component").alias("node"), "component").distinct())


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal link sets: their number and two sums of hashes."""
    low = F.xxhash64("u", "v").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned(F.xxhash64("v", "u"), 32)
    return tuple(edges.agg(F.count("*"), F.sum(low), F.sum(high)).first())
