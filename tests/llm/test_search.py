"""Ranked search, vector clusters and address rules against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from thermoflow.llm import bitplanes, queries, search, url_rules

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(url_rules.UPPER, url_rules.LOWER)


def plain_search(docs, items, k):
    """Every document scored for every item; both are lists of (id, text)."""
    held = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in docs]
    held = [(d, c, c.total()) for d, c in held if c]
    count, total = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) for t in {*TERM.findall((text or "").translate(LOWER))}}
        scores = []
        for d, c, n in held:
            m = 50 + 50 * n * count // total
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if t in c)
            if score > 0:
                scores.append((-score, -(2**63) if d is None else d))
        out += [(item, r + 1, None if d == -(2**63) else d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])]
    return out


def test_search_equals_scoring_all_documents(spark, docs, texts, monkeypatch):
    """Few postings and documents to a part and a block, so that blocks are skipped and carried over."""
    monkeypatch.setattr(search, "QUERIES", 3)
    rows = [*enumerate(texts), (None, "river lamp"), (7, texts[9]), (300, "x-ray 漢字 ünï"), (301, texts[6] + " silver")]
    items = [(1, "river STONE lamp"), (1, "Ünï 漢字"), (None, "one river river"), (3, None), (4, " !? "), (5, texts[12]), (6, "unheard of")]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, rank int").repartition(3)
    asked = spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, doc_id int")
    found = Counter(map(tuple, search.search_documents(docs, asked, k=7).collect()))
    assert found == Counter(plain_search(rows, items, 7))


def test_skipped_blocks_hold_no_result():
    draw = np.random.default_rng(1)
    lengths = draw.integers(1, 12, 3000)
    columns = np.concatenate([np.sort(draw.choice(40, n, replace=False, p=np.arange(40, 0, -1) / 820)) for n in lengths])
    rows = search.Rows(columns, draw.integers(1, 900, len(columns)), lengths)
    index = search.Index(np.arange(3000) * 7 % 3001, rows, 40)
    for _ in range(60):
        terms = draw.choice(40, 5, replace=False)
        weights = np.zeros(40, np.int64)
        weights[terms] = draw.integers(1, 50, 5)
        scores = rows.dot(weights)
        best = np.lexsort([index.doc_ids, -scores])[:10]
        found, values = index.search(terms[np.argsort(-weights[terms])], weights, 10, 1)
        assert found.tolist() == index.doc_ids[best].tolist() and values.tolist() == scores[best].tolist()


def test_search_of_a_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = {n: [tuple(r) for r in queries.table(spark, folder, n).select(i, "text").collect()] for n, i in (("documents", "doc_id"), ("benchmark", "item_id"))}
    assert sorted(map(tuple, queries.benchmark_matches(spark, folder).collect())) == sorted(plain_search(rows["documents"], rows["benchmark"], 50))


def test_search_in_nothing(spark, docs):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert search.search_documents(docs.where("doc_id < 0"), items).count() == 0
    assert search.search_documents(docs, items.where("item_id < 0")).count() == 0


def plain_clusters(vectors: dict[int, list[int]], clusters, rounds):
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"1:{v}".encode()).hexdigest())
    centroids = [vectors[v] for v in order[:clusters]]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda: {v: min((squared(x, c), n) for n, c in enumerate(centroids)) for v, x in vectors.items()}
    for _ in range(rounds):
        placed = place()
        for n in range(len(centroids)):
            own = [vectors[v] for v, (_, c) in placed.items() if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    placed = place()
    inertia = Counter()
    for d, c in placed.values():
        inertia[c] += d
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return [(v, c, d, inertia[c], inertia.total(), digest(c)) for v, (d, c) in sorted(placed.items())]


@pytest.mark.parametrize("spread", [0.3, 1.0, 5000.0])
def test_clusters_equal_plain_k_means(spark, spread):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(250, 64)) * spread
    x[200:] = x[:50]
    odd = [None, [], [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [*[0.5] * 63, None], [1e300] * 64]
    rows = [(n, [*map(float, v)], "x") for n, v in enumerate(x)] + [(900 + n, v, None) for n, v in enumerate(odd)] + [(800, [0.0] * 64, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(3)
    exact = {n: [math.floor(64 * c) for c in v] for n, v, _ in rows if n < 900}
    assert sorted(map(tuple, bitplanes.cluster_vectors(table).collect())) == plain_clusters(exact, 16, 3)


def test_few_vectors_and_null_ids_have_clusters(spark):
    rows = [(1, [0.5] * 64), (None, [0.25] * 64), (None, [0.25] * 64)]
    found = bitplanes.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert Counter(r.vec_id for r in found) == {1: 1, None: 2} and {r.distance for r in found} == {0}
    assert bitplanes.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
#: Made-up pages: address, markup, expected rule and verdict.
PAGES = [
    ("http://a.example.com/en/1", "", "example.com/en/", "block"),
    ("https://WWW.example.com/en/1?x=1#y", "", "www.example.com/en/", "allow"),
    ("http://example.com/fr/", "", "com/", "allow"),
    ("http://example.com", "", None, "allow"),
    ("http://notexample.com/en/", "", "com/", "allow"),
    (None, "<link rel=canonical href='http://a.example.com/en/1'>", None, "allow"),
    ("", "", None, "allow"),
    ("mailto:someone", "", None, "allow"),
    # aliases of a blocked page, over two steps, by redirect and by canonical address
    ("http://mirror.org/p?a=1&b=2", '<META http-equiv="Refresh" content="0; URL=//x.net/es/9">', None, "block"),
    ("http://far.org/dir/page", '<link href="http://mirror.org/p?a=1&amp;b=2" rel="canonical">', None, "block"),
    ("http://far.org/dir/other", "<link rel='canonical' href=page>", None, "block"),
    ("http://far.org/dir/other#part", "", None, "block"),
    ("http://far.org/dir/third", "<!-- <link rel='canonical' href=page> --><script>'<link rel=canonical href=page>'</script>", None, "allow"),
    # one alias is allowed by a rule, so the others are not blocked, but the rule for the page itself holds
    ("http://two.org/", '<link rel="canonical" href="http://shop.com/">', None, "allow"),
    ("http://b.net/es/", '<link rel="canonical" href="http://shop.com/">', "net/es/", "block"),
]


def test_rules_and_aliases(spark):
    rows = [(n, u, h, "x") for n, (u, h, _, _) in enumerate(PAGES)] + [(0, *PAGES[0][:2], "x"), (None, *PAGES[8][:2], "x"), (99, PAGES[1][0], None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_rules.judge_urls(pages, rules, url_rules.page_links(pages)).collect()
    expected = [(n, r, v) for n, (_, _, r, v) in enumerate(PAGES)] + [(0, *PAGES[0][2:]), (None, *PAGES[8][2:]), (99, *PAGES[1][2:])]
    assert Counter((r.page_id, r.rule, r.verdict) for r in found) == Counter(expected)
    assert {(r.host, r.path) for r in found if r.page_id == 1} == {("www.example.com", "/en/1")}
    none = url_rules.judge_urls(pages, rules.where("false"), url_rules.page_links(pages))
    assert {r.verdict for r in none.collect()} == {"allow"} and none.count() == len(rows)
    assert url_rules.judge_urls(pages.where("false"), rules, url_rules.page_links(pages.where("false"))).count() == 0


def test_site_rules_on_a_crawl(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    found = {r.page_id: r for r in queries.page_verdicts(spark, folder).collect()}
    rows = queries.table(spark, folder, "pages").select("page_id", "url").collect()
    assert len(found) == len(rows)
    for page_id, url in rows:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        fits = [r for r in rules if f".{host.lower()}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        assert tuple(found[page_id]) == (page_id, host.lower(), path, rule, rules.get(rule, "allow"))
