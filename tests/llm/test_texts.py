"""Packing, near duplicates, mixing, sharding, scoring and token counts on small invented texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermoflow.llm import language, mixing, packing, scoring, sharding, simhash, token_counts, toxicity
from thermoflow.llm.graph import connected_components


def words(text):
    return (text or "").encode().lower().split()


def test_packing_holds_every_token_once(docs, texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = packing.pack_sequences(docs, tokenizer_file, 128).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for doc_id, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 128)):
            row = pieces.pop((doc_id, piece))
            assert (row.start, row.length) == (start, len(ids[start:start + 128]))
            assert row.ids_crc32 == zlib.crc32(ids[start:start + 128].tobytes())
    assert not pieces
    rows.sort(key=lambda r: (r.sequence_id, r.offset))
    for _, group in groupby(rows, key=lambda r: r.sequence_id):
        end = 0
        for row in group:
            assert row.offset == end
            end += row.length
        assert end <= 128


@pytest.mark.parametrize("seed", range(5))
def test_fill_leaves_the_least_slack(seed):
    draw = np.random.default_rng(seed)
    counts = {int(k): int(n) for k, n in zip(draw.choice(np.arange(5, 40), 6, replace=False), draw.integers(1, 4, 6))}
    sums = {0}
    for length, number in counts.items():
        sums = {s + length * k for s in sums for k in range(number + 1)}
    fill = packing.fullest_fill(counts, 71)
    assert all(n <= counts[k] for k, n in fill.items())
    assert sum(k * n for k, n in fill.items()) == max(s for s in sums if s <= 71)


def plain_fingerprint(text):
    w = words(text)
    shingles = [b" ".join(w[k:k + 4]) for k in range(max(len(w) - 3, min(len(w), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs, texts):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {n: plain_fingerprint(t) for n, t in enumerate(texts)}
    assert {n: r.fingerprint % 2**64 for n, r in rows.items()} == prints
    label = {n: n for n in prints}
    for _ in prints:
        label = {a: min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    assert {n: r.component_id for n, r in rows.items()} == label


def test_spanning_links_connect_a_tight_group():
    prints = np.array([1 << a | 1 << b for a in range(30) for b in range(a)], np.uint64)
    links = simhash.spanning_links(prints.view(np.int64), np.arange(len(prints)), 4)
    assert len(links["a"]) == len(prints) - 1


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.unionByName(spark.createDataFrame([(900, 950), (950, 950)], "a long, b long")))
    assert {(r.node, r.component) for r in found.collect()} == {(n, 1) for n in range(1, 201)} | {(900, 900), (950, 900)}


def test_mix_comes_near_its_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    sizes, targets, taken, largest = Counter(), {}, Counter(), Counter()
    for r in rows:
        assert r.size == len(words(texts[r.doc_id])) and 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
        targets[r.source] = r.target
    weight = dict(zip(sorted(s for s in sizes if s), (1, 2, 3))) | {None: 1}
    want, open_ = {}, set(sizes)
    while open_:
        level = (sum(sizes.values()) - sum(want.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        want |= {s: 3.0 * sizes[s] for s in over} or {s: level * weight[s] for s in open_}
        open_ = open_ - over if over else set()
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= largest[s] / 2 + 1 for s in sizes)


def test_shards_are_even_and_keep_copies_together(docs, texts):
    rows = sharding.assign_shards(docs, shards=5).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        n: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for n, t in enumerate(texts)
    }
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(5)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    shard = {r.doc_id: r.shard for r in rows}
    groups = [[n for n, t in enumerate(texts) if t == text] for text in set(texts) if text]
    copied = [g for g in groups if len(g) == 2]
    assert sum(shard[a] == shard[b] for a, b in copied) >= 0.8 * len(copied)


def test_groups_that_fit_a_shard_stay_whole(spark):
    copies = {"a": 230, "b": 90, "c": 60}
    lines = [text for text, n in copies.items() for _ in range(n)] + [f"single {n}" for n in range(20)]
    rows = sharding.assign_shards(spark.createDataFrame([*enumerate(lines)], "doc_id long, text string"), shards=4).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [100] * 4
    assert {t: len({r.shard for r in rows if lines[r.doc_id] == t}) for t in copies} == {"a": 3, "b": 1, "c": 1}


def test_scores_are_probabilities_over_the_training_words(docs, texts):
    rows = scoring.score_texts(docs, F.col("doc_id") % 4 != 0).collect()
    count = Counter(w for n, t in enumerate(texts) if n % 4 for w in [*words(t), None])
    total, kinds = sum(count.values()), len(count)
    for r in rows:
        read = [*words(texts[r.doc_id]), None]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in read)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(read), sum(w in count for w in read), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    assert len(rows) == len(texts)


def test_every_pair_of_words_has_an_arc(spark, monkeypatch):
    """Against a plain model of all pairs, over several blocks; most words are far too rare to stand out."""
    monkeypatch.setattr(scoring, "COMMON", 0.02)
    draw = random.Random(6)
    lines = [" ".join(["the"] * 60 + [f"w{int(draw.paretovariate(0.6)) % 900}" for _ in range(40)]) for _ in range(80)]
    lines += ["seldom pair"] * 2 + ["once met", None, "never seldom trained pair"]
    docs = spark.createDataFrame([*enumerate(lines)], "doc_id long, text string").repartition(5, "doc_id")
    held = {n for n in range(80) if n % 4 == 0} | {len(lines) - 1}
    count, pairs = Counter(), Counter()
    for n, line in enumerate(lines):
        if n not in held:
            count.update([*words(line), b""])
            pairs.update(zip([b"", *words(line)], [*words(line), b""]))
    total, kinds, arcs = sum(count.values()), len(count), Counter(a for a, _ in pairs)

    def probability(a, b):
        root = (count[b] + 0.5) / (total + 0.5 * (kinds + 1))
        return max(pairs[a, b] - 0.75, 0) / count[a] + 0.75 * arcs[a] / count[a] * root if count[a] else root

    assert all(sum(probability(a, b) for b in [*count, b"unseen"]) == pytest.approx(1) for a in [*count, b"unseen"])
    found = {r.doc_id: r.score for r in scoring.score_texts(docs, ~F.col("doc_id").isin(*held)).collect()}
    assert found == pytest.approx({
        n: sum(math.log10(probability(a, b)) for a, b in zip([b"", *words(t)], [*words(t), b""])) for n, t in enumerate(lines)
    })


def test_token_counts_equal_the_tokenizer(spark, texts, tokenizer_file):
    """Large ids stay exact beside a null one."""
    tokenizer, first = Tokenizer.from_file(tokenizer_file), 2**60 + 1
    rows = [(None if n == 3 else first + n, t, "en", "s") for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.tokens for r in token_counts.count_tokens(docs, tokenizer_file, "v1").collect()}
    assert found == {r[0]: len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in rows}


def test_totals_follow_signed_changes_and_repeated_commits(spark, docs, tokenizer_file, tmp_path):
    counts = token_counts.count_tokens(docs, tokenizer_file, "v1").cache()
    store, gone, kept = str(tmp_path), counts.where("doc_id < 30"), counts.where("doc_id >= 30")
    for _ in range(2):
        token_counts.commit(token_counts.inserted(counts), store, "1")
        token_counts.commit(token_counts.deleted(gone), store, "2")
        token_counts.commit(token_counts.revised(kept, kept.withColumn("tokenizer", F.lit("v2"))), store, "3")
    want = kept.groupBy("source", "lang").agg(F.count("*"), F.sum("tokens")).collect()
    found = token_counts.totals(spark, store)
    assert {tuple(r) for r in found.drop("tokenizer").collect()} == {tuple(r) for r in want}
    assert [r.tokenizer for r in found.select("tokenizer").distinct().collect()] == ["v2"]


def test_operators_take_empty_tables(docs, tokenizer_file):
    none = docs.where("doc_id < 0")
    results = [
        packing.pack_sequences(none, tokenizer_file), simhash.near_duplicates(none), mixing.mix_sources(none),
        sharding.assign_shards(none), scoring.score_texts(none, F.lit(True)), token_counts.count_tokens(none, tokenizer_file, "v"),
        language.identify_languages(none, language.train_language_model(none)), toxicity.score_toxicity(none, None),
    ]
    assert [r.count() for r in results] == [0] * len(results)
