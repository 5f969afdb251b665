"""Near-duplicate texts by 64-bit SimHash fingerprints, compared through pivot distances.

A fingerprint's distances to a fixed set of pivot fingerprints are its coordinates. By the
triangle inequality two fingerprints that differ in at most ``d`` bits differ by at most ``d``
in every coordinate, so the largest coordinate difference discards most pairs and only the
rest are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.graph import connected_components
from thermoflow.llm.ids import filled_id, with_null_ids
from thermoflow.session import materialize

PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
SHINGLES_AT_ONCE = 1 << 17


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Majority of the XXH64 bits (seed 42) over all word shingles, repeats included.

    Words are runs without ASCII white space, with A-Z lowered; a text shorter than a
    shingle is hashed whole, and one without words gives zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    width = min(shingle, len(words))
    begins, ends = starts[:-width], starts[width:] - 1
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(begins), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = [digest(line[a:b], 42) for a, b in zip(begins[part].tolist(), ends[part].tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begins), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row's ``text``."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            prints = np.array([text_fingerprint(t, shingle) for t in rows.text], np.int64)
            yield pd.DataFrame({"doc_id": rows.doc_id, "fingerprint": prints})

    return with_null_ids(docs.select(filled_id(), "text").mapInPandas(hashed, "doc_id long, fingerprint long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Fingerprints that differ in at most ``max_bits`` bits are linked; ``component_id`` is the
    smallest doc_id reachable over links. Null and empty texts share fingerprint zero. Rows
    with equal texts are one fingerprint from the start, so copies cost nothing here. Rows without
    an id take the id of a row with the same fingerprint, or null."""
    prints = materialize(fingerprints(docs, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(close_pairs(distinct.where("node is not null"), max_bits))
    labelled = (
        distinct.join(components, "node", "left")
        .select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes, enough to connect all fingerprints within ``max_bits``.

    The bits are cut into ``max_bits + 2`` segments. Two close fingerprints agree on at least
    two of them, so they meet under one of the keys made of two segments. Fingerprints under a
    key are compared by their pivot distances, then exactly."""
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int)
    segments = [
        F.shiftrightunsigned("fingerprint", int(a)).bitwiseAND(F.lit((1 << int(b - a)) - 1))
        for a, b in zip(cuts, cuts[1:])
    ]
    keys = F.array(*[
        F.xxhash64(F.lit(k), x, y) for k, (x, y) in enumerate(combinations(segments, 2))
    ])

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups_of(batches, "key"):
            yield pd.DataFrame(spanning_links(group.fingerprint.to_numpy(), group.node.to_numpy(), max_bits))

    keyed = distinct.select(F.explode(keys).alias("key"), "fingerprint", "node")
    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(linked, "a long, b long")


def groups_of(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The groups of two or more rows with an equal ``key`` in batches sorted by it."""
    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        keys = rows[key].to_numpy()
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        last = edges[-1] if len(edges) else 0
        starts = np.concatenate([[0], edges])[:-1] if len(edges) else np.empty(0, int)
        for a, b in zip(starts, edges):
            if b - a > 1:
                yield rows.iloc[a:b]
        rest = rows.iloc[last:]
    if rest is not None and len(rest) > 1:
        yield rest


def spanning_links(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> dict[str, np.ndarray]:
    """Links that connect whatever is connected within ``max_bits`` in one group.

    Each fingerprint reached is compared with those not reached yet, so a group of n gives at
    most n - 1 links and a tight group of copies is done in a few steps."""
    prints = prints.view(np.uint64)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, reached, a, b = np.arange(1, len(prints)), [0], [], []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
            continue
        here = reached.pop()
        close = np.abs(table[left] - table[here]).max(axis=1) <= max_bits
        close[close] = np.bitwise_count(prints[left[close]] ^ prints[here]) <= max_bits
        found, left = left[close], left[~close]
        reached.extend(found)
        a.append(np.full(len(found), nodes[here]))
        b.append(nodes[found])
    return {"a": np.concatenate(a) if a else nodes[:0], "b": np.concatenate(b) if b else nodes[:0]}
