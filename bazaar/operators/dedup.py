"""Removing repeated deliveries.

Both operators aggregate, so Spark combines copies on the map side before the
shuffle: a row delivered a million times costs one shuffled row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by(df: DataFrame, keys) -> DataFrame:
    """One row per key, for tables where rows with equal keys are copies."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)


def first_copy(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value.

    Rows that tie on ``(key, order)`` must be copies of each other, so which
    one survives does not matter.  Implemented as a ``min_by`` aggregate, which
    is combined map-side before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    # One aggregate for each column: without text among them, Spark needs no sort.
    first = [F.min_by(c, order).alias(c) for c in others if c != order]
    return df.groupBy(key).agg(F.min(order).alias(order), *first).select(*df.columns)


def replicate(df: DataFrame, count_col: str, block: int = 4096) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with counts <= 0 vanish).

    Large counts are expanded in two steps (blocks, then rows within a block)
    so that no single array grows with the count.
    """
    n = F.col(count_col)
    blocks = (df.where(n > 0)
              .withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                        F.floor((n - 1) / block).cast("bigint")))))
    size = F.least(F.lit(block).cast("bigint"), n - F.col("_blk") * block)
    rows = blocks.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
    return rows.drop("_blk", "_i")


def surplus_copies(df: DataFrame) -> DataFrame:
    """Every row as many times as it occurs beyond its first occurrence.

    Rows compare on all columns, nulls equal to nulls.  Removing the result
    from the input as a multiset leaves one copy of each distinct row.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    extra = counted.withColumn("_n", F.col("_n") - 1)
    return replicate(extra, "_n").drop("_n").select(*df.columns)
