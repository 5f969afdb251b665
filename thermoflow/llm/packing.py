"""Packing tokenized texts into training sequences of a fixed length by minimum bin slack.

A sequence is filled with the largest length still open plus the combination of other open
lengths that leaves the least slack, found by subset sums on a bitset. Only how many pieces
have each length matters for that, so the plan is made from a histogram with at most one entry
per length, and Spark deals the pieces out to it.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermoflow.llm.ids import filled_id, with_null_ids
from thermoflow.session import materialize

END = b"\0\0\0\0"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    The tokenizer never joins text across white space, so a text's ids are its words' ids in a
    row. Words of lower-case letters go straight to the vocabulary's merges; others take the
    tokenizer's full path. The cache is emptied when it holds ``limit`` words."""

    #: How byte-level vocabularies write bytes: printable Latin-1 as itself, the rest from U+0100 on.
    PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]

    def __init__(self, tokenizer: Tokenizer, limit: int = 1_000_000):
        self.tokenizer, self.model, self.limit = tokenizer, tokenizer.model, limit
        hidden = [b for b in range(256) if b not in self.PRINTED]
        self.letters = {b: 256 + n for n, b in enumerate(hidden)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        core = word.rstrip(b".,")
        if core != word and core[-1:].isalnum():
            ids = self[core] + self[word[len(core):]]
        else:
            text = word.lower().decode()
            if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
                found = [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(self.letters))]
            else:
                found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        self[word] = ids
        return ids


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int) -> DataFrame:
    """Each text's ids, then id 0, cut into pieces of ``max_tokens`` (the last may be shorter).

    ``task`` and ``nth`` number the pieces of one length within the task that made them."""
    vocabulary = Path(tokenizer_file).read_text()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, task = WordIds(Tokenizer.from_str(vocabulary)), TaskContext.get().partitionId()
        seen = np.zeros(max_tokens + 1, np.int64)
        for rows in batches:
            out = []
            for doc_id, text in zip(rows.doc_id, rows.text):
                ids = b"".join([*map(known.__getitem__, (text or "").encode().split()), END])
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    length = len(part) // 4
                    out.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return docs.select(filled_id(), "text").mapInPandas(cut, PIECES)


def fullest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, with repeats up to ``counts``, whose sum comes nearest to ``room`` from below.

    Bit s of the bitset says that some combination sums to s; the bitsets after each step are
    kept to read the combination back."""
    full, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        open_, many = min(counts[length], room // length), 1
        while open_ and not reach >> room:
            take = min(many, open_)
            steps.append((reach, length, take))
            reach |= reach << (length * take) & full
            open_, many = open_ - take, many * 2
        if reach >> room:
            break
    at, fill = reach.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> at & 1:
            at -= length * take
            fill[length] = fill.get(length, 0) + take
    return fill


def packing_plan(counts: dict[int, int], max_tokens: int) -> pd.DataFrame:
    """Which pieces of each length go where, from how many there are.

    A row says: pieces ``first`` onwards of this ``length``, ``each`` to a sequence, go to the
    sequences from ``sequence`` on, starting at ``offset``. A fill is used as often as its
    lengths last, which uses up at least one length, so the plan stays small at any input size."""
    left, used, sequence, plan = {k: v for k, v in counts.items() if v}, dict.fromkeys(counts, 0), 0, []
    while left:
        largest = max(left)
        others = {k: v - (k == largest) for k, v in left.items() if v > (k == largest)}
        fill = fullest_fill(others, max_tokens - largest)
        fill[largest] = fill.get(largest, 0) + 1
        times, offset = min(left[k] // n for k, n in fill.items()), 0
        for length, each in sorted(fill.items(), reverse=True):
            plan.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            offset += each * length
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    plan = pd.DataFrame(plan, columns=["length", "first", "each", "sequence", "offset"], dtype=np.int64)
    return plan.sort_values(["length", "first"], ignore_index=True)


def pack_sequences(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048) -> DataFrame:
    """Place every row's text in sequences of at most ``max_tokens`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start`` and ``length`` in the text's ids,
    ``ids_crc32``, and its place: ``sequence_id`` and ``offset``. Null and empty texts are one
    piece of a single id 0. Rows with equal ids are packed one by one."""
    pieces = materialize(tokenized_pieces(docs, tokenizer_file, max_tokens))
    per_task = pieces.groupBy("length", "task").agg(F.max("nth").alias("most"))
    number = F.col("most") + 1
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = materialize(per_task.select("length", "task", number.alias("number"), F.coalesce(F.sum(number).over(earlier), F.lit(0)).alias("base")))
    counts = {r.length: r.number for r in bases.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    plan = packing_plan(counts, max_tokens)
    columns = {c: plan[c].to_numpy() for c in plan}

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = columns["length"].astype(float) * 2.0**40 + columns["first"]
        for rows in batches:
            length, nth = rows.length.to_numpy(), rows.nth.to_numpy() + rows.base.to_numpy()
            row = np.searchsorted(starts, length * 2.0**40 + nth, side="right") - 1
            turn, within = np.divmod(nth - columns["first"][row], columns["each"][row])
            rows["sequence_id"] = columns["sequence"][row] + turn
            rows["offset"] = columns["offset"][row] + within * length
            yield rows.drop(columns=["task", "nth", "base"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    numbered = pieces.join(bases.drop("number"), ["length", "task"])
    columns_read = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", "base"]
    return with_null_ids(numbered.select(columns_read).mapInPandas(placed, schema))
