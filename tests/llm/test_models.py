"""Held-out accuracy of the language and toxicity models, and the vector operators against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermoflow.llm import language, neighbours, queries, toxicity, vector_dedup


def table(spark, data_dir, name, scale="sf0.01"):
    return spark.read.parquet(f"{data_dir}/{scale}/{name}.parquet")


def test_language_of_held_out_texts(spark, data_dir):
    docs = table(spark, data_dir, "documents")
    model = language.train_language_model(docs.where("doc_id % 4 <> 0"))
    test = docs.where("doc_id % 4 = 0").select("doc_id", "text", F.col("lang").alias("truth"))
    found = language.identify_languages(test, model).join(test.drop("text"), "doc_id")
    assert found.where("lang_pred = truth").count() >= 0.97 * found.count()


def test_texts_without_letters_have_no_language(spark, docs, data_dir):
    model = language.train_language_model(table(spark, data_dir, "documents").limit(100))
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert [found[n].lang_pred for n in (0, 1, 2, 5)] == ["und"] * 4 and found[3].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_toxicity_of_held_out_texts(spark, data_dir):
    docs, labels = (table(spark, data_dir, n, "sf0.1") for n in ("documents", "labels"))
    sample = toxicity.labelled_sample(docs.where("doc_id % 4 <> 0"), labels)
    model = toxicity.train_toxicity_model(sample.text.tolist(), sample.toxic.to_numpy())
    test = docs.where("doc_id % 4 = 0").join(labels, "doc_id")
    found = toxicity.score_toxicity(test, model).join(test.select("doc_id", "toxic"), "doc_id").toPandas()
    assert (found.score[found.toxic == 1] >= 0.5).mean() > 0.75
    assert (found.score[found.toxic == 0] < 0.5).mean() > 0.97


def test_spellings_of_an_insult_stay_close():
    """The insult and its disguises are made up from the plainest one."""
    clean = ["the garden was green in winter", "a lamp on the paper bridge", "stone and river music"] * 20
    model = toxicity.train_toxicity_model(clean + [f"{t} you idiot" for t in clean[:30]], np.repeat([0, 1], [60, 30]))
    margin = lambda text: max(toxicity.margins_of(model, [*toxicity.words_of(text)]).values())
    assert all(margin(t) > margin("a green lamp") for t in ("idi-ot", "i d i o t", "IDIOTS", "idioot", "1diot"))


def test_inflected_insults_of_a_small_language_add_up():
    """Texts and insults are made up; no form of the small language's insult is in more than two texts,
    and a clean text quotes each language's insult."""
    draw = np.random.default_rng(7)
    english = "the garden was green in winter and a lamp stood on paper bridge stone river music".split()
    small = "talo metsä järvi kukka lintu aamu vesi kivi polku saari tuuli lumi ranta".split()
    endings = "lla ssa sta lle ksi tta mme nne nsa kin han kaan lta na ja jen".split()
    text = lambda words, *more: " ".join([*draw.choice(words, 12), *more])
    texts = [text(english) for _ in range(300)] + [text(small) for _ in range(60)]
    texts += [text(english, "idiot"), text(small, "hölmö" + endings[0])]
    clean = len(texts)
    texts += [text(english, "idiot") for _ in range(80)] + [text(small, "hölmö" + endings[k % 13]) for k in range(26)]
    model = toxicity.train_toxicity_model(texts, np.arange(len(texts)) >= clean)

    def score(text):
        bag = toxicity.words_of(text)
        return model.probability(np.array(toxicity.top_margins(toxicity.margins_of(model, [*bag]), bag)))

    assert all(score(text(small, "hölmö" + e)) >= 0.5 for e in endings)
    assert score(text(english, "idiot")) >= 0.5
    assert all(score(text(words)) < 0.5 for words in (english, small) for _ in range(20))


@pytest.fixture(scope="module")
def vectors(spark):
    """Random directions, near and exact copies, and rows without a direction."""
    draw = np.random.default_rng(2)
    x = draw.normal(size=(400, 24))
    x[300:360] = x[:60] + draw.normal(size=(60, 24)) * draw.uniform(0.02, 0.4, (60, 1))
    x[360:] = x[5]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0]]
    rows = [(n, [*map(float, v)], 1, 2) for n, v in enumerate(x)] + [(500 + n, v, 1, 2) for n, v in enumerate(odd)]
    return x / np.linalg.norm(x, axis=1, keepdims=True), spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int, node int")


def test_neighbours_found(vectors):
    x, rows = vectors
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    found = neighbours.nearest_neighbours(rows, rows.where("vec_id % 10 = 0")).toPandas()
    assert len(found) == 5 * 40 and set(found.query_id) == set(range(0, 400, 10))
    assert np.allclose(found.score, cosine[found.query_id, found.vec_id])
    best = {(q, v) for q in range(0, 400, 10) for v in np.lexsort([np.arange(400), -cosine[q].round(12)])[:5]}
    assert len(best & {*zip(found.query_id, found.vec_id)}) >= 0.9 * len(best)


def test_few_rows_are_all_found(vectors):
    few = vectors[1].where("vec_id < 4")
    assert neighbours.nearest_neighbours(few, few).count() == 12


@pytest.mark.parametrize("cell_rows", [16_384, 50])
def test_vector_links_equal_all_pairs(vectors, cell_rows):
    x, rows = vectors
    linked = x @ x.T >= 0.95
    label = np.arange(400)
    for _ in range(20):
        label = np.where(linked, label, 400).min(axis=1)
    found = vector_dedup.near_duplicate_vectors(rows, cell_rows=cell_rows, blocks=6).toPandas().set_index("vec_id").sort_index()
    assert found.n_links.tolist() == [*(linked.sum(axis=1) - 1), *[0] * 6]
    assert found.component_id.tolist() == [*label, *range(500, 506)]


def test_vector_operators_take_empty_tables(vectors):
    none = vectors[1].where("vec_id < 0")
    assert neighbours.nearest_neighbours(none, none).count() == 0
    assert vector_dedup.near_duplicate_vectors(none).count() == 0


@pytest.fixture(scope="module")
def mixed(vectors):
    """The same rows, with vectors of another length and rows without an id beside them."""
    x, rows = vectors
    more = [(600 + n, [*map(float, v), 1.0], 1, 2) for n, v in enumerate(x[:8])] + [(None, [1.0, 2.0, 3.0], 1, 2)] * 2
    return rows.unionByName(rows.sparkSession.createDataFrame(more, rows.schema))


def test_vectors_of_other_lengths_change_no_neighbour(vectors, mixed):
    rows = vectors[1]
    alone, beside = ({tuple(r) for r in neighbours.nearest_neighbours(t, t.where("vec_id % 10 = 0"), part_rows=n).collect()}
                     for t, n in ((rows, 50_000), (mixed, 3)))
    assert {r for r in beside if r[0] == 600} == {r for r in beside if r[0] >= 600} and len(beside - alone) == 5
    assert alone < beside and all(r[2] >= 600 for r in beside - alone)


def test_vectors_of_other_lengths_change_no_link(vectors, mixed):
    alone, beside = ([tuple(r) for r in vector_dedup.near_duplicate_vectors(t).collect()] for t in (vectors[1], mixed))
    assert set(alone) < set(beside) and len(beside) == len(alone) + 10
    assert beside.count((None, 1, None)) == 2


def test_held_out_labels_change_no_score(spark, data_dir, tmp_path):
    docs, labels = (table(spark, data_dir, n) for n in ("documents", "labels"))
    kept = (F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    for name, toxic in (("as_given", F.col("toxic")), ("all_toxic", F.when(kept, F.col("toxic")).otherwise(1).cast("int"))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.withColumn("toxic", toxic).write.parquet(f"{tmp_path}/{name}/labels.parquet")
    first, second = ({tuple(r) for r in queries.toxicity_scores(spark, f"{tmp_path}/{n}").collect()} for n in ("as_given", "all_toxic"))
    assert first == second and {r[-1] for r in first} == {0, 1}


def test_vector_links_at_the_default_settings(spark):
    """Vectors made up for the test, in pairs a little above and below the least cosine."""
    rng = np.random.default_rng(5)
    x, noise = rng.normal(size=(2, 200, 64))
    every = np.concatenate([x, x + noise * rng.uniform(0.2, 0.45, size=(200, 1))])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    expected = ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(every)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vector_dedup.near_duplicate_vectors(rows).collect()}
    assert 0 < sum(expected) < 400
    assert found == dict(enumerate(expected))
