"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with cosine ``c`` or more lie within a squared distance of ``2 - 2c``. Rotated and cut
into blocks, two such vectors are, in at least one block, within that block's share of the
distance. Each block is joined on its own under that share, and every pair found is checked on the
whole vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.graph import connected_components
from thermoflow.llm.vectors import NO_ID, by_length, from_bytes, to_bytes, unit, usable_vectors
from thermoflow.session import materialize

AT_ONCE = 1 << 17
SLACK = 1e-5


def rotation(dimension: int, seed: int = 11) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, dimension)))[0]


def near_duplicate_vectors(rows: DataFrame, least_cosine: float = 0.95, blocks: int = 4, cell_rows: int = 16_384) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vec_id`` and ``embedding``.

    Rows whose cosine is ``least_cosine`` or more are linked; ``component_id`` is the smallest id
    reachable. Equal vectors are joined as one and counted apart. Vectors without a direction
    link with nothing, nor do vectors of different lengths. Rows without an id share one.

    Within a block, the signs of its first coordinates make cells of about ``cell_rows`` vectors. A
    vector belongs to its own cell and visits every cell that its distance share reaches."""
    good = usable_vectors(rows)
    classes = materialize(good.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    number = classes.count()

    def layout(dimension: int) -> tuple[list, np.ndarray]:
        """Where the blocks of a vector begin and end, and their shares of the distance."""
        spans = [(s[0], s[-1] + 1) for s in np.array_split(np.arange(dimension), min(blocks, dimension))]
        return spans, np.array([(2 - 2 * least_cosine) * (b - a) / dimension for a, b in spans])

    def celled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, vectors in by_length(batches):
            length = vectors.shape[1]
            spans, shares = layout(length)
            signs = min(max(number // cell_rows, 1).bit_length() - 1, spans[-1][1] - spans[-1][0])
            flips = np.array([*product([0, 1], repeat=signs)], int).reshape(2**signs, signs)
            turned, data = unit(vectors) @ rotation(length), np.array(to_bytes(vectors), object)
            for block, (a, _) in enumerate(spans):
                corner = turned[:, a:a + signs]
                own = (corner > 0) @ (1 << np.arange(signs))
                row, flip = np.nonzero(corner**2 @ flips.T <= shares[block] + SLACK)
                yield pd.DataFrame({
                    "length": length, "block": block, "cell": own[row] ^ (flips @ (1 << np.arange(signs)))[flip], "home": flip == 0,
                    "node": part.node.to_numpy()[row], "copies": part.copies.to_numpy()[row], "vector": data[row],
                })

    def joined(cell: pd.DataFrame) -> pd.DataFrame:
        block, home = int(cell.block.iloc[0]), np.flatnonzero(cell.home)
        node, copies = cell.node.to_numpy(), cell.copies.to_numpy()
        whole = unit(from_bytes(cell.vector))
        spans, shares = layout(whole.shape[1])
        turned, (a, b) = whole @ rotation(whole.shape[1]), spans[block]
        # two more coordinates carry the lengths, so that one product tells by its sign which pairs are within the share
        own, one = turned[:, a:b], np.ones(len(cell))
        half = (own**2).sum(axis=1) / 2
        left = np.column_stack([own, one, -half]).astype(np.float32)
        right = np.column_stack([own, (shares[block] + SLACK) / 2 - half, one]).astype(np.float32).T
        links, parent = np.zeros(len(cell), np.int64), np.arange(len(cell))
        step = max(1, (1 << 22) // len(cell))
        for at in range(0, len(home), step):
            here = home[at:at + step]
            within = left[here] @ right >= 0
            x, y = np.divmod(np.flatnonzero(within), len(cell))
            x = here[x]
            for k in range(0, len(x), AT_ONCE):
                i, j = x[k:k + AT_ONCE], y[k:k + AT_ONCE]
                linked = (i != j) & ((whole[i] * whole[j]).sum(axis=1) >= least_cosine)
                i, j = i[linked], j[linked]
                apart = np.add.reduceat((turned[i] - turned[j])**2, [s[0] for s in spans], axis=1)
                first = (apart <= shares + SLACK / 2).argmax(axis=1) == block
                np.add.at(links, i[first], copies[j[first]])
                unite(parent, i[first], j[first])
        keep = (links > 0) | (parent != np.arange(len(cell)))
        return pd.DataFrame({"node": node[keep], "links": links[keep], "other": node[parent[keep]]})

    cells = classes.mapInPandas(celled, "length int, block int, cell long, home boolean, node long, copies long, vector binary")
    found = materialize(cells.groupBy("length", "block", "cell").applyInPandas(joined, "node long, links long, other long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "other"))
    known = classes.join(links, "node", "left").join(components, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    linked = good.join(known, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.select(F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id")).join(linked.select("vec_id"), "vec_id", "left_anti")
    every = linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return every.withColumns({c: F.nullif(c, F.lit(NO_ID)) for c in ("vec_id", "component_id")})


def unite(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of each pair; ``parent`` leads every place straight to its set's smallest."""
    while len(i):
        a, b = parent[i], parent[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]
