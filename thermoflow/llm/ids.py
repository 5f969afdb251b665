"""Document ids on their way through pandas, where a single null would turn a batch's ids into floats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a null id inside tasks.
NO_ID = -(2**63)


def filled_id() -> Column:
    return F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id")


def with_null_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
