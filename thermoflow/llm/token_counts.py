"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Inserts, deletes and revised counts become rows that add to or subtract from a total. A batch of
changes is stored as its own folder of sums, written over when the batch is committed again, so a
repeated commit changes nothing. Totals are the sums over all batches; no document is read twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermoflow.llm.ids import filled_id, with_null_ids
from thermoflow.llm.packing import WordIds

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (the version) and ``tokens`` of every row's
    whole ``text``. Null and empty texts have no tokens."""
    vocabulary = Path(tokenizer_file).read_text()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordIds(Tokenizer.from_str(vocabulary))
        for rows in batches:
            tokens = [sum(map(len, map(known.__getitem__, (t or "").encode().split()))) // 4 for t in rows.text]
            yield rows.drop(columns="text").assign(tokens=tokens)

    counts = docs.select(filled_id(), "source", "lang", "text").mapInPandas(counted, "doc_id long, source string, lang string, tokens long")
    return with_null_ids(counts).withColumn("tokenizer", F.lit(version))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add counted documents."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), F.col("tokens").cast("long"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take counted documents away again."""
    return inserted(counts).withColumns({c: -F.col(c) for c in ("documents", "tokens")})


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace counts, also where a document changes its source, language or version."""
    return deleted(before).unionByName(inserted(after))


def commit(changes: DataFrame, store: str, batch: str) -> None:
    """Store a batch of changes under its id; the same id again replaces it."""
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.mode("overwrite").parquet(f"{store}/batch={batch}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` over all batches; keys
    without documents are left out."""
    batches = spark.read.schema(TOTALS).option("basePath", store).parquet(f"{store}/batch=*")
    sums = batches.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 or tokens <> 0")
