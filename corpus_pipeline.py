"""From raw documents to packed training sequences, in five stages.

Documents in no recognisable language and toxic ones go, one document of each group of near
duplicates stays, sources are mixed to target weights, and the mix is packed into sequences.
``run`` applies the stages to the ``documents`` of a folder; each stage's result is written as a
Parquet table before the next one reads it. Rows that share an id, null included, are judged
together: the filters keep them all if they would keep one of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import language, mixing, packing, simhash, toxicity
from thermoflow.llm.queries import table
from thermoflow.session import materialize


#: A document goes when the network is surer than this that it is in no known language.
LEAST_SURE = 0.6


def keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among those of ``chosen``."""
    return docs.join(chosen, docs.doc_id.eqNullSafe(chosen.doc_id), "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter (null and empty texts too) and those in no language of the corpus.

    Where no document names its language, all with a letter stay."""
    model = language.train_language_model(docs, unknown=True)
    if model is None:
        return keep(docs, docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id"))
    found = language.identify_languages(docs, model)
    return keep(docs, found.where((F.col("lang_pred") != language.UNKNOWN) | F.col("score").between(0.01, LEAST_SURE)))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the labelled ones show to be toxic."""
    sample = toxicity.labelled_sample(docs, table(spark, sf_dir, "labels"))
    model = toxicity.train_toxicity_model(sample.text.tolist(), sample.toxic.to_numpy())
    return keep(docs, toxicity.score_toxicity(docs, model).where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once if it is repeated."""
    found = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    return keep(docs, found.where("doc_id <=> component_id")).dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    Rows that share an id are repeated alike."""
    copies = mixing.mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("times"))
    each = copies.select("doc_id", F.explode(F.sequence(F.lit(1), "times")))
    return docs.join(each, docs.doc_id.eqNullSafe(each.doc_id)).select(docs["*"])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all texts in training sequences of 2048 tokens."""
    return packing.pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences made from the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
