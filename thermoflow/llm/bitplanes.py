"""K-means over small-integer vectors, with distances counted on bit planes.

A vector of 64 integers is held as one 64-bit word for each binary digit: word ``b`` has bit ``i``
set where component ``i`` has digit ``b``. The dot product of two vectors is then the sum, over all
pairs of digits, of the bits that two words share, weighted by the digits' powers of two. Numbers
are two's complement, so the top digit counts as negative. All of it is exact integer arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.session import materialize

COMPONENTS = 64
#: Larger components could make a squared distance exceed 64 bits.
LARGEST = 2**27


def digit_weights(digits: int) -> np.ndarray:
    weights = 1 << np.arange(digits, dtype=np.int64)
    weights[-1] *= -1
    return weights


def pack(values: np.ndarray, digits: int) -> np.ndarray:
    """One row of ``digits`` words for each row of 64 integers."""
    bits = values[:, None, :] >> np.arange(digits)[:, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of packed vectors, component by component."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return digit_weights(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of packed vectors; the words are the last dimension, the others are broadcast."""
    weights = digit_weights(left.shape[-1])
    return sum(own * other * np.bitwise_count(left[..., a] & right[..., b]).astype(np.int64)
               for a, own in enumerate(weights) for b, other in enumerate(weights))


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each packed vector's nearest centroid, the first of equally near ones, and its squared distance."""
    shared = dot_products(planes[:, None], pack(centroids, planes.shape[1])[None])
    distance = dot_products(planes, planes)[:, None] + (centroids**2).sum(axis=1) - 2 * shared
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(planes)), best]


def scaled_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``units``, the floor of ``scale`` times each component, of the rows whose
    ``embedding`` has 64 finite components."""
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double") * scale) < LARGEST))
    units = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int"))
    return rows.where((F.size(x) == COMPONENTS) & usable).select("vec_id", units.alias("units"))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes with the seed, in the order of these hashes."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.units for r in vectors.orderBy(place, "units").limit(count).collect()], np.int64).reshape(-1, COMPONENTS)


def packed_vectors(vectors: DataFrame, digits: int) -> DataFrame:
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                planes = pack(np.stack(rows.units).astype(np.int64), digits)
                yield pd.DataFrame({"row": rows.row, "planes": [p.tobytes() for p in planes]})

    # ids stay out of pandas, where a null would turn them into floats
    return vectors.select(F.struct("vec_id").alias("row"), "units").mapInPandas(packed, "row struct<vec_id: long>, planes binary")


def planes_of(rows: pd.DataFrame, digits: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows.planes), "<u8").reshape(-1, digits)


def moved_centroids(packed: DataFrame, digits: int, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; a centroid without vectors stays."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            planes = planes_of(rows, digits)
            best, _ = nearest(planes, centroids)
            found = np.unique(best)
            yield pd.DataFrame({"cluster": found, "n": np.bincount(best)[found],
                                "sums": [component_sums(planes[best == c]) for c in found]})

    sums = packed.select("planes").mapInPandas(summed, "cluster int, n long, sums array<long>")
    total = sums.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(COMPONENTS)])
    moved = centroids.copy()
    for cluster, n, *components in total.collect():
        moved[cluster] = [c // n for c in components]
    return moved


def cluster_vectors(rows: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign each usable row of ``rows`` (``vec_id``, ``embedding``) to one of ``clusters`` centroids.

    Components become the floor of ``scale`` times their value. Vectors that are null, that do not
    have 64 components, or hold null, non-finite or huge ones (2**27 and more, scaled) are left
    out. Repeated ids are rows of their own. With fewer vectors than ``clusters`` each is a centroid.

    Returns ``vec_id``, ``cluster``, the squared ``distance`` to its centroid, ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and ``centroid_sha256``, the
    hash of the centroid's components as text. An empty table gives no rows."""
    vectors = materialize(scaled_vectors(rows, scale))
    centroids = first_centroids(vectors, clusters, seed)
    low, high = vectors.agg(F.min(F.array_min("units")), F.max(F.array_max("units"))).first()
    digits = 1 + max((-(low or 0) - 1).bit_length(), (high or 0).bit_length())
    packed = materialize(packed_vectors(vectors, digits))
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(packed, digits, centroids)

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            best, distance = nearest(planes_of(part, digits), centroids)
            yield pd.DataFrame({"row": part.row, "cluster": best, "distance": distance})

    placed = materialize(packed.mapInPandas(assigned, "row struct<vec_id: long>, cluster int, distance long"))
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    hashes = {c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest() for c in inertia}
    return placed.select(
        "row.vec_id", "cluster", "distance", per_cluster(inertia, "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), per_cluster(hashes, "string").alias("centroid_sha256"),
    )


def per_cluster(values: dict, kind: str) -> Column:
    """The entry of the row's cluster; there is one for each of the few centroids."""
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return (F.create_map(*pairs)[F.col("cluster")] if pairs else F.lit(None)).cast(kind)
