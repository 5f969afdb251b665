"""The corpus operators applied to a folder of tables: ``documents``, ``labels``, ``embeddings``,
``pages`` and ``benchmark``.

Each function takes a SparkSession and the folder and returns the operator's result with
production parameters. Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import (
    bitplanes, language, mixing, neighbours, packing, scoring, search, sharding, simhash, token_counts, toxicity, url_rules, vector_dedup,
)
from thermoflow.session import job_path

FOLDS = 5

#: Which sites to take pages from: host and start of the path.
SITE_RULES = """
    values ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block') as rules(host, path, verdict)
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold() -> Column:
    """The fold of a document, 0 to 4, by which rows are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS


def held_out(scores: DataFrame, of: int = 0) -> DataFrame:
    return scores.withColumn("held_out", fold() == of)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_sequences(table(spark, folder, "documents"), tokenizer, 2048)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out fold."""
    docs = table(spark, folder, "documents")
    sample = toxicity.labelled_sample(docs.where(fold() != 0), table(spark, folder, "labels").where(fold() != 0))
    scores = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(sample.text.tolist(), sample.toxic.to_numpy()))
    return held_out(scores).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from ``lang`` outside the held-out fold."""
    docs = table(spark, folder, "documents")
    return held_out(language.identify_languages(docs, language.train_language_model(docs.where(fold() != 0))))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, at most three epochs of a source."""
    mix = mixing.mix_sources(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all."""
    rows = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 50 = 0"), k=5)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and group at a cosine of 0.95 or more."""
    found = vector_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"), least_cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of equally many documents."""
    placed = sharding.assign_shards(table(spark, folder, "documents"), shards=40)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability, with one fold held out from the model."""
    return held_out(scoring.score_texts(table(spark, folder, "documents"), fold() != 1), of=1)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, after loading all documents as one
    batch. Running it again commits the same batch and leaves the totals as they are."""
    store = job_path(spark, "token_totals", folder)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer, "word_bpe_49k")
    token_counts.commit(token_counts.inserted(counts), store, "documents")
    return token_counts.totals(spark, store)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked by the site rules, its aliases taken from the pages' own links."""
    pages = table(spark, folder, "pages")
    return url_rules.judge_urls(pages, spark.sql(f"select * from {SITE_RULES}"), url_rules.page_links(pages))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=50)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among 16, after three rounds."""
    return bitplanes.cluster_vectors(table(spark, folder, "embeddings"), clusters=16, rounds=3, scale=64, seed=1)
