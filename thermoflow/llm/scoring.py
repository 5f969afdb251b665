"""Log-probabilities of texts under a smoothed n-gram model held as a weighted backoff automaton.

The automaton's root has an arc for every word of the corpus, weighted by its smoothed frequency.
Every word also has a state of its own, with an arc for each word ever seen after it and a failure
arc to the root, weighted so that the probabilities of a state sum to one. A text is read once from
left to right: the state follows from the last word, and each step takes the probability of its
arc, or of the failure arc and the root's.

The corpus is encoded once into blocks of texts whose words are numbered per block. Arcs are counted
by the word they leave, under 64-bit hashes: each block sends its arcs as packed arrays and gets
their counts back in the same order. As every word is followed by another one or by the end, these
also tell how often a word occurs. Arcs of very common words are dealt by both words. No task holds
the whole vocabulary or automaton.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.ids import filled_id, with_null_ids
from thermoflow.session import materialize

BLOCK = "block long, doc_ids binary, training binary, lengths binary, codes binary, hashes binary"
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
ARCS = "part int, block long, states binary, sizes binary, words binary, own binary"
COUNTS = "block long, part int, counts binary, known binary, leaving binary, shared binary, tokens long, kinds long"
BLOCK_BYTES = 6_000_000
#: The most parts into which arcs are dealt; there are about two for each block.
PARTS = 1 << 15
#: Words with a larger share of all tokens than this have their arcs dealt over all parts.
COMMON = 1 / 2000
DISCOUNT = 0.75


def encoded_blocks(docs: DataFrame, training: Column) -> DataFrame:
    """Blocks of texts as numbers; word 0 of a block is the end that follows every text.

    Words are runs without ASCII white space, with A-Z lowered. ``hashes`` are those of the block's
    words; ``training`` tells which texts the column of that name selects."""

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for rows in batches:
            size = np.cumsum([len(t or "") for t in rows.text]) // BLOCK_BYTES
            for _, part in rows.groupby(size):
                known = defaultdict()
                known.default_factory = known.__len__
                known[b""] = 0
                texts = [
                    np.fromiter(map(known.__getitem__, [*(t or "").encode("utf-8", "surrogatepass").lower().split(), b""]), np.int32)
                    for t in part.text
                ]
                codes, lengths = np.concatenate(texts), np.array([*map(len, texts)], np.int64)
                train = part.training.to_numpy(bool)
                hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in known), np.uint64, len(known))
                yield pd.DataFrame({
                    "block": [block], "doc_ids": [part.doc_id.to_numpy(np.int64).tobytes()], "training": [train.tobytes()],
                    "lengths": [lengths.tobytes()], "codes": [split_bytes(codes)], "hashes": [hashes.tobytes()],
                })
                block += 1

    return docs.select(filled_id(), "text", F.coalesce(training, F.lit(False)).alias("training")).mapInPandas(encoded, BLOCK)


def arcs_of(codes: np.ndarray, lengths: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct arcs a block uses, as the words they leave and read, each step's arc, and how
    often training texts use each. The end before a text is the state it starts in."""
    steps = np.concatenate([[0], codes[:-1]]).astype(np.int64) << 32 | codes
    arcs, which = np.unique(steps, return_inverse=True)
    return (arcs >> 32).astype(np.int32), arcs.astype(np.int32), which, np.bincount(which[np.repeat(training, lengths)], minlength=len(arcs))


def split_bytes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their lowest bytes first, then the next ones: small numbers compress well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def join_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4")[:, 0]


def arrays_of(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return join_bytes(row.codes), np.frombuffer(row.lengths, np.int64), np.frombuffer(row.training, bool)


def dealt(left: np.ndarray, right: np.ndarray, hashes: np.ndarray, common: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that counts each arc, and the arcs' order by part. Arcs of a word stay together."""
    spread = hashes[left] + np.where(np.isin(hashes, common)[left], hashes[right], 0).astype(np.uint64)
    part = ((spread >> np.uint64(20)) % np.uint64(parts)).astype(np.uint16)
    return part, np.argsort(part, kind="stable")


def runs_of(left: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Where a run of arcs that leave one word starts within a part."""
    return np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (part[1:] != part[:-1])])


def joined(packed: pd.Series) -> np.ndarray:
    return np.concatenate([join_bytes(p) for p in packed])


def packed_arcs(blocks: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """A row for every block and part: the words left, how many arcs leave each, six bytes of the
    hash of the word that each arc reads, and how often the block's training texts use it."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                hashes = np.frombuffer(row.hashes, np.uint64)
                left, right, _, own = arcs_of(*arrays_of(row))
                part, order = dealt(left, right, hashes, common, parts)
                part, left, right, own = part[order], left[order], right[order], own[order]
                first = runs_of(left, part)
                found, at = np.unique(part, return_index=True)
                runs = np.searchsorted(first, at)
                sizes, states = np.diff(first, append=len(left)), hashes[left[first]]
                cut = lambda x, where: [p.tobytes() for p in np.split(x, where[1:])]
                yield pd.DataFrame({
                    "part": found.astype(np.int32), "block": row.block, "states": cut(states, runs), "sizes": cut(sizes.astype(np.int32), runs),
                    "words": cut(hashes[right].view(np.uint8).reshape(-1, 8)[:, :6], at), "own": [split_bytes(p) for p in np.split(own, at[1:])],
                })

    return blocks.select("block", "training", "lengths", "codes", "hashes").mapInPandas(packed, ARCS)


def counted_part(rows: pd.DataFrame) -> pd.DataFrame:
    """How often the corpus uses the arcs of one part, and how often the words they leave occur and how
    many different arcs leave each, for every block in the order it sent them.

    The first row has the sums of the part: tokens, different words, and the words themselves with
    their two numbers, as ``shared``, from which those of common words are added up."""
    own = [join_bytes(o) for o in rows.own]
    sizes = [np.frombuffer(s, np.int32) for s in rows.sizes]
    run = np.frombuffer(b"".join(rows.states), np.uint64)
    state = np.repeat(run, np.concatenate(sizes))
    word = np.zeros((len(state), 8), np.uint8)
    word[:, :6] = np.frombuffer(b"".join(rows.words), np.uint8).reshape(-1, 6)
    arc = state * np.uint64(0x9E3779B97F4A7C15) ^ word.view("<u8")[:, 0] * np.uint64(0xC2B2AE3D27D4EB4F)
    _, at, which = np.unique(arc, return_index=True, return_inverse=True)
    total = np.bincount(which, np.concatenate(own)).astype(np.int64)
    states, place = np.unique(run, return_inverse=True)
    of_arc = np.searchsorted(states, state[at])
    known, leaving = np.bincount(of_arc, total).astype(np.int64), np.bincount(of_arc, total > 0).astype(np.int64)
    by_block = lambda x, lengths: [split_bytes(part) for part in np.split(x, np.cumsum(lengths)[:-1])]
    none = [None] * (len(rows) - 1)
    return pd.DataFrame({
        "block": rows.block, "part": rows.part, "counts": by_block(total[which], [*map(len, own)]),
        "known": by_block(known[place], [*map(len, sizes)]), "leaving": by_block(leaving[place], [*map(len, sizes)]),
        "shared": [np.stack([states.view(np.int64), known, leaving]).tobytes(), *none],
        "tokens": [known.sum(), *none], "kinds": [np.count_nonzero(known), *none],
    })


def common_words(blocks: DataFrame, share: float) -> np.ndarray:
    """Hashes of all words that make up more than ``share`` of the corpus, and of at most twice as
    many others as there can be such words.

    A block only names words with half that share of its own tokens: the blocks where a common word
    is rarer hold less than half of its occurrences."""

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                codes = join_bytes(row.codes)
                count = np.bincount(codes)
                found = np.flatnonzero(count > len(codes) * share / 2)
                yield pd.DataFrame({"word": [0, *np.frombuffer(row.hashes, np.int64)[found]], "n": [0, *count[found]], "tokens": [len(codes), *[0] * len(found)]})

    sums = blocks.select("codes", "hashes").mapInPandas(named, "word long, n long, tokens long")
    tokens = sums.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    frequent = sums.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") > tokens * share / 2)
    return np.array([r.word for r in frequent.collect()], np.int64).view(np.uint64)


def common_sums(arcs: DataFrame, common: np.ndarray) -> pd.DataFrame:
    """How often each common word occurs and how many arcs leave it, added up over all parts."""

    def picked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for shared in rows.shared:
                word, known, leaving = np.frombuffer(shared, np.int64).reshape(3, -1)
                own = np.isin(word, common.view(np.int64))
                yield pd.DataFrame({"word": word[own], "known": known[own], "leaving": leaving[own]})

    rows = arcs.where("shared is not null").select("shared").mapInPandas(picked, "word long, known long, leaving long")
    return rows.groupBy("word").agg(F.sum("known").alias("known"), F.sum("leaving").alias("leaving"), F.count_if(F.col("known") > 0).alias("parts")).toPandas()


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row's whole ``text`` with a model of the rows that ``training`` selects.

    ``n_tokens`` counts words and the end, ``n_known`` those seen in training, ``train_tokens`` all
    training tokens; ``base_score`` is the log10 probability by word frequencies alone and
    ``score`` that of the automaton. Null and empty texts consist of the end."""
    blocks = materialize(encoded_blocks(docs, training))
    parts = min(2 * blocks.count() + 1, PARTS)
    common = common_words(blocks, COMMON)
    arcs = materialize(packed_arcs(blocks, common, parts).groupBy("part").applyInPandas(counted_part, COUNTS))
    tokens, kinds = arcs.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    sums = common_sums(arcs, common).sort_values("word")
    # a common word was counted once in every part that has arcs of it
    kinds -= int((sums.parts - 1).clip(lower=0).sum())

    def scored(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        row, counts = block.iloc[0], counts.sort_values("part")
        codes, lengths, train = arrays_of(row)
        left, right, which, uses = arcs_of(codes, lengths, train)
        hashes = np.frombuffer(row.hashes, np.uint64)
        part, order = dealt(left, right, hashes, common, parts)
        uses[order] = joined(counts.counts)
        state = left[order][runs_of(left[order], part[order])]
        known, leaving = np.zeros((2, len(hashes)), np.int64)
        known[state], leaving[state] = joined(counts.known), joined(counts.leaving)
        at = np.flatnonzero(np.isin(hashes.view(np.int64), sums.word))
        found = np.searchsorted(sums.word, hashes.view(np.int64)[at])
        known[at], leaving[at] = sums.known.to_numpy()[found], sums.leaving.to_numpy()[found]
        root = (known + 0.5) / (tokens + 0.5 * (kinds + 1))
        failure = np.where(known > 0, DISCOUNT * leaving / np.maximum(known, 1), 1)
        step = np.log10(np.maximum(uses - DISCOUNT, 0) / np.maximum(known, 1)[left] + failure[left] * root[right])
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame({
            "doc_id": np.frombuffer(row.doc_ids, np.int64), "n_tokens": lengths,
            "n_known": np.add.reduceat((known > 0)[codes], starts, dtype=np.int64), "train_tokens": tokens,
            "base_score": np.add.reduceat(np.log10(root)[codes], starts), "score": np.add.reduceat(step[which], starts),
        })

    texts = blocks.select("block", "doc_ids", "training", "lengths", "codes", "hashes")
    counts = arcs.select("block", "part", "counts", "known", "leaving")
    return with_null_ids(texts.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(scored, SCORES))
