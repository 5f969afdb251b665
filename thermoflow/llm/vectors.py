"""Embedding rows as fixed-size byte strings that numpy reads without copying."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Stands for a null id inside tasks, where pandas would turn the ids beside it into floats.
NO_ID = -(2**63)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that have a direction, null ids as ``NO_ID``.

    Null, empty and zero vectors and those with null or non-finite components are left out."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    good = rows.where(finite & F.exists(x, lambda v: v != 0))
    return good.select(F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id"), x.cast("array<double>").alias("embedding"))


def by_length(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Each batch's rows and vectors, those of one length at a time."""
    for rows in batches:
        for _, part in rows.groupby(rows.embedding.map(len)):
            yield part, np.array(part.embedding.tolist(), np.float64)


def to_bytes(vectors: np.ndarray) -> list[bytes]:
    return [v.tobytes() for v in np.ascontiguousarray(vectors, np.float64)]


def from_bytes(column: pd.Series) -> np.ndarray:
    """The vectors of a column that has at least one, all of the same length."""
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled by the largest component first, so that squares stay finite."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))
