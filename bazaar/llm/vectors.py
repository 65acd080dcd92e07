"""Vectors of embedding tables as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(embedding: str = "embedding"):
    """True for vectors with components that are all finite numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(embedding) > 0), F.lit(False))


def same_length(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The usable vectors that are as long as the one with the smallest id, and that length."""
    good = vectors.where(usable())
    first = good.orderBy(F.col("vec_id").asc_nulls_last(), F.size("embedding")).select(F.size("embedding")).first()
    length = first[0] if first else 0
    return good.where(F.size("embedding") == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """Lists of ``length`` numbers each as rows of doubles."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
