"""Exact ranked search with posting lists cut into blocks of similar documents.

Each task indexes its own documents, some thousand at a time. For every term it keeps the list of
documents that hold it, grouped into blocks of documents that are alike, and for every block a
summary: the highest value of each term in any of the block's documents. A query goes through the
lists of its terms, the weightiest first. A summary bounds the score of all documents of its block,
so a block is skipped exactly when that bound cannot reach the best results so far; the documents
of other blocks are scored in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.llm.ids import filled_id, with_null_ids
from thermoflow.session import materialize

#: Splits at ASCII characters other than letters and digits, and lowers A-Z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Queries per pass over the documents; their terms are kept by every task.
QUERIES = 2000
#: Entries (a term in a document) that a task indexes at a time.
ENTRIES = 1_000_000
#: Documents per task. Counted terms take little space, so files alone would make few, long tasks.
TASK_DOCUMENTS = 10_000
BLOCK_DOCUMENTS = 48
SKETCH = 16
#: Binary digits of the highest value that a term has in a document, just below a million.
BITS = 20


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def counted_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Each document's length in terms and how often it holds the numbered ``terms``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lengths, places, times = [], [], []
            for text in rows.column("text"):
                found = terms_of(text.as_py())
                own = [(terms[t], n) for t, n in Counter(found).items() if t in terms]
                lengths.append(len(found))
                places.append([t for t, _ in own])
                times.append([n for _, n in own])
            yield pa.record_batch([rows.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(places, pa.list_(pa.int32())),
                                   pa.array(times, pa.list_(pa.int64()))], ["doc_id", "length", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, length long, terms array<int>, times array<long>")


class Rows:
    """Sparse rows of non-negative integers of at most ``BITS`` digits."""

    def __init__(self, columns: np.ndarray, values: np.ndarray, lengths: np.ndarray):
        self.columns, self.values, self.lengths = columns, values, lengths
        self.starts = np.cumsum(lengths) - lengths

    def take(self, rows: np.ndarray) -> Rows:
        lengths = self.lengths[rows]
        at = np.repeat(self.starts[rows] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return Rows(self.columns[at], self.values[at], lengths)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.columns] * self.values, self.starts)

    def highest(self, sizes: np.ndarray) -> Rows:
        """The highest value in each column of consecutive groups of rows."""
        group = np.repeat(np.repeat(np.arange(len(sizes)), sizes), self.lengths)
        width = self.columns.max() + 1
        # sorted as single numbers; the last one of each group and column holds its highest value
        entries = np.sort((group * width + self.columns << BITS) + self.values)
        place = entries >> BITS
        last = np.r_[place[1:] != place[:-1], True]
        place = place[last]
        return Rows(place % width, entries[last] & (1 << BITS) - 1, np.bincount(place // width, minlength=len(sizes)))


class Index:
    """Some documents, the posting lists of their terms, and the blocks of the lists in use."""

    def __init__(self, doc_ids: np.ndarray, documents: Rows, terms: int):
        self.doc_ids, self.documents, self.blocks = doc_ids, documents, {}
        row = np.repeat(np.arange(len(doc_ids)), documents.lengths)
        order = np.argsort(documents.columns, kind="stable")
        self.postings = row[order]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(documents.columns, minlength=terms))])
        self.highest = np.zeros(terms, np.int64)
        np.maximum.at(self.highest, documents.columns, documents.values)
        directions = np.random.default_rng(5).normal(size=(SKETCH, terms))
        sketches = np.stack([np.bincount(row, documents.values * d[documents.columns]) for d in directions], axis=1)
        self.sketches = sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)

    def blocks_of(self, term: int) -> tuple[np.ndarray, np.ndarray, Rows]:
        """The documents of a term's list, block by block, the blocks' sizes, and their summaries.

        Each document joins the most similar of some documents of the list."""
        if term not in self.blocks:
            listed = self.postings[self.ends[term]:self.ends[term + 1]]
            nearest = (self.sketches[listed] @ self.sketches[listed[::BLOCK_DOCUMENTS]].T).argmax(axis=1)
            listed, sizes = listed[np.argsort(nearest, kind="stable")], np.bincount(nearest)
            sizes = sizes[sizes > 0]
            self.blocks[term] = listed, sizes, self.documents.take(listed).highest(sizes)
        return self.blocks[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` of the documents that score ``least`` or more.

        ``terms`` are the query's, weightiest first; ``weights`` is 0 for all others. Documents that
        hold an earlier term were met in its list, so bounds count only the present term and later ones."""
        left, found, scores = weights.copy(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for term in terms:
            if left[terms] @ self.highest[terms] < least:
                break
            if self.highest[term]:
                listed, sizes, summaries = self.blocks_of(term)
                fresh = np.setdiff1d(listed[np.repeat(summaries.dot(left) >= least, sizes)], found)
                if len(fresh):
                    found, scores = np.append(found, fresh), np.append(scores, self.documents.take(fresh).dot(weights))
                    if len(scores) >= k:
                        least = max(least, np.partition(scores, -k)[-k])
            left[term] = 0
        best = np.lexsort([self.doc_ids[found], -scores])[:k]
        best = best[scores[best] >= least]
        return self.doc_ids[found[best]], scores[best]


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id``, ``text``) that score highest for each row of
    ``items`` (``item_id``, ``text``).

    Terms are runs of ASCII letters, digits and all other non-ASCII characters, with A-Z lowered. A
    term weighs more the fewer documents hold it, and counts for more the more often a document
    holds it and the shorter the document is. Scores are integers and equal ones rank by ascending
    ``doc_id``, null first.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` where the score is above 0.
    Null and empty texts are never found and find nothing. Repeated rows of either table count as
    rows of their own; further columns are ignored. Queries are taken ``QUERIES`` at a time, each
    time over all documents."""
    asked = items.where("text is not null").select("item_id", "text").toLocalIterator()
    found = [_search_block(docs, [*block], k) for block in batched(asked, QUERIES)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    item_ids = pa.array([r.item_id for r in items], pa.int64())
    asked = [sorted({*terms_of(r.text)}) for r in items]
    terms = {t: n for n, t in enumerate(sorted(set().union(*asked)))}
    index = materialize(counted_terms(docs, terms))
    documents, tokens = index.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    weight = np.zeros(len(terms), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    queries = [np.array([terms[t] for t in own], np.int64) for own in asked]
    queries = [own[np.argsort(-weight[own], kind="stable")] for own in queries]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(queries), np.int64)
        for rows in batches:
            held = np.diff(rows.column("terms").offsets)
            part = np.cumsum(held) // ENTRIES
            for at in np.flatnonzero(np.diff(part, prepend=-1)):
                some = rows.slice(at, np.searchsorted(part, part[at], "right") - at)
                yield from best_of(index_of(some, documents, tokens, len(terms)), least)

    def best_of(index: Index, least: np.ndarray) -> Iterator[pa.RecordBatch]:
        for n, own in enumerate(queries):
            weights = np.zeros(len(terms), np.int64)
            weights[own] = weight[own]
            doc_ids, scores = index.search(own, weights, k, least[n])
            if len(scores):
                if len(scores) == k:
                    least[n] = scores[-1]
                number = np.full(len(scores), n, np.int32)
                yield pa.record_batch([pa.array(number), item_ids.take(pa.array(number)), pa.array(doc_ids), pa.array(scores)],
                                      ["item", "item_id", "doc_id", "score"])

    holding = index.where("size(terms) > 0").select(filled_id(), "length", "terms", "times")
    holding = holding.repartition(documents // TASK_DOCUMENTS + 1)
    best = with_null_ids(holding.mapInArrow(searched, "item int, item_id long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def index_of(rows: pa.RecordBatch, documents: int, tokens: int, terms: int) -> Index:
    """The index of some rows, each term valued by its frequency and the document's length."""
    times, held = rows.column("times").flatten().to_numpy(), np.diff(rows.column("terms").offsets)
    length = 50 + 50 * documents * rows.column("length").to_numpy() // tokens
    values = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(length, held))
    return Index(rows.column("doc_id").to_numpy(), Rows(rows.column("terms").flatten().to_numpy(), values, held), terms)
