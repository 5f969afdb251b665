"""Approximate nearest neighbours by cross-polytope hashing with several probes per table.

A fast pseudo-rotation (random signs, then a Hadamard transform, three times) turns a unit
vector, and the signed axis nearest to it is its bucket. Each table has its own rotation. A
query looks into the buckets of the axes nearest to it and is compared exactly with what they
hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.llm.vectors import NO_ID, by_length, from_bytes, to_bytes, unit, usable_vectors
from thermoflow.session import materialize


#: What vectors must share to be compared.
BUCKET = ["length", "table", "bucket"]


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of each row, in place."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        a, b = pairs[:, :, 0].copy(), pairs[:, :, 1]
        pairs[:, :, 0] += b
        np.subtract(a, b, out=b)
        half *= 2
    x /= np.sqrt(n)
    return x


def axis_scores(vectors: np.ndarray, table: int) -> np.ndarray:
    """How near each vector is to each signed axis under the rotation of ``table``."""
    size = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    x = np.zeros((len(vectors), size))
    x[:, :vectors.shape[1]] = unit(vectors)
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, size)):
        x = hadamard(x * signs)
    return np.concatenate([x, -x], axis=1)


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int = 5, tables: int = 8, probes: int = 20, part_rows: int = 50_000) -> DataFrame:
    """The ``k`` rows of ``index`` with the largest cosine to each query, other than itself.

    Both sides have ``vec_id`` and ``embedding``. One row per query and neighbour found:
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; equal scores go by vec_id. A bucket of
    more than ``part_rows`` vectors is split and each part searched on its own. Queries that find
    fewer than ``k`` rows look into every bucket, so no query misses rows in a small table.
    Vectors without a direction are neither queries nor neighbours, and only vectors of the same
    length are compared. Rows that share an id, null included, are not each other's neighbours."""
    asked = usable_vectors(queries)
    hashed = materialize(usable_vectors(index).transform(_hashed, range(tables), 1))
    large = hashed.groupBy(BUCKET).count().where(F.col("count") > part_rows)
    parts = large.select(*BUCKET, F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))

    found = materialize(_searched(hashed, asked.transform(_hashed, range(tables), probes), parts, k))
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = materialize(asked.join(enough, asked.vec_id == enough.query_id, "left_anti"))
    if not short.isEmpty():
        rest = _searched(hashed.where("table = 0"), short.transform(_hashed, range(1), 1 << 30), parts, k)
        found = found.unionByName(rest)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = [F.nullif(c, F.lit(NO_ID)).alias(c) for c in ("query_id", "vec_id")]
    return best.select(ids[0], "rank", ids[1], "score")


def _hashed(rows: DataFrame, tables: range, probes: int) -> DataFrame:
    """A row for each table and each of the ``probes`` axes nearest to the vector."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, vectors in by_length(batches):
            data = np.array(to_bytes(vectors), object)
            for table in tables:
                scores = axis_scores(vectors, table)
                few = min(probes, scores.shape[1])
                buckets = scores.argmax(axis=1)[:, None] if few == 1 else np.argsort(-scores, axis=1)[:, :few]
                yield pd.DataFrame({
                    "vec_id": np.repeat(part.vec_id.to_numpy(), few), "length": vectors.shape[1], "table": table,
                    "bucket": buckets.ravel(), "vector": np.repeat(data, few),
                })

    return rows.mapInPandas(spread, "vec_id long, length int, table int, bucket int, vector binary")


def _searched(hashed: DataFrame, probing: DataFrame, parts: DataFrame, k: int) -> DataFrame:
    """Each probe's ``k`` best rows of its bucket, or of each part of a large one."""

    def best(probes: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(probes) and len(rows):
            ids, vectors = rows.vec_id.to_numpy(), unit(from_bytes(rows.vector))
            for at in range(0, len(probes), 256):
                some = probes.iloc[at:at + 256]
                asked = unit(from_bytes(some.vector))
                near = asked @ vectors.T
                near[some.vec_id.to_numpy()[:, None] == ids] = -np.inf
                edge = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(some), -2.0)
                for query, own, row, least in zip(some.vec_id, asked, near, edge):
                    close = np.flatnonzero(row >= max(least - 1e-9, -2.0))
                    exact = (vectors[close] * own).sum(axis=1)
                    first = np.lexsort([ids[close], -exact])[:k]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[close][first], "score": exact[first]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys, split = [*BUCKET, "part"], F.coalesce("parts", F.lit(1))
    left = probing.join(parts, BUCKET, "left").withColumn("part", F.explode(F.sequence(F.lit(0), split - 1))).drop("parts")
    right = hashed.join(parts, BUCKET, "left").withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), split).cast("int")).drop("parts")
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(best, "query_id long, vec_id long, score double")
