"""Idempotent table writers over plain parquet folders.

``append_new`` appends only rows whose key the table does not hold yet, so a rerun or a
restart adds nothing (exactly-once output for keyed rows). ``upsert_latest`` appends only
rows newer than the table's row for their key; the table is read back as the latest row
per key, like a compacted log.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None


def _without_keys(df: DataFrame, have: DataFrame, keys: Sequence[str], extra=None) -> DataFrame:
    """Rows of ``df`` with no null-safe key match in ``have`` (whose key columns are
    prefixed ``_h_``), optionally restricted by ``extra(df, have)``."""
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(have[f"_h_{k}"]) for k in keys])
    if extra is not None:
        cond = cond & extra(df, have)
    return df.join(have, cond, "left_anti")


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows of ``df`` whose key (null-safe) is not in the table at ``path``;
    return the whole table read back."""
    spark = df.sparkSession
    existing = read_if_exists(spark, path, df.schema)
    new = df
    if existing is not None:
        have = existing.select(*[F.col(k).alias(f"_h_{k}") for k in keys])
        new = _without_keys(df, have, keys)
    new.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def upsert_latest(df: DataFrame, path: str, keys: Sequence[str], order: str) -> DataFrame:
    """Append the rows of ``df`` that are newer (larger ``order``) than the table's latest
    row for their key; return the latest row per key. An older row arriving later never
    replaces a newer one."""
    spark = df.sparkSession
    existing = read_if_exists(spark, path, df.schema)
    new = df
    if existing is not None:
        have = existing.groupBy(*[F.col(k).alias(f"_h_{k}") for k in keys]).agg(F.max(order).alias("_h_order"))
        new = _without_keys(df, have, keys, lambda d, h: d[order] <= h["_h_order"])
    new.write.mode("append").parquet(path)
    return latest_per_key(spark.read.schema(df.schema).parquet(path), keys, order)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    cols = [c for c in df.columns]
    latest = F.max_by(F.struct(*cols), F.col(order))
    return df.groupBy(*keys).agg(latest.alias("_l")).select(*[F.col(f"_l.{c}").alias(c) for c in cols])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<path>/batch=<id>`` exactly once.

    A micro-batch replayed after a failure carries the same id and rows and writes its folder
    again, whether the first attempt left it whole, half-written or not at all. Its plan always
    runs, as keyed state is only committed by running it."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def committed_batches(spark: SparkSession, path: str) -> int:
    """How many batches are complete under ``path``, counting from batch 0."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/_SUCCESS")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder)
    return len(found or [])


def next_batch(spark: SparkSession, path: str) -> int:
    """One more than the largest batch id under ``path``, finished or not; 0 without any."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder)
    return 1 + max((int(f.getPath().getName().removeprefix("batch=")) for f in found or []), default=-1)


def read_batches(spark: SparkSession, path: str, schema: T.StructType, batch_id: int | str = "*") -> DataFrame:
    """All rows written by :func:`write_batch` under ``path``, or those of one batch (the batch
    folder is not a column); empty when there is none yet."""
    try:
        df = spark.read.schema(schema).parquet(f"{path}/batch={batch_id}")
        df.schema
        return df
    except AnalysisException:
        return spark.createDataFrame([], schema)
