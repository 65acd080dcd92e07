"""Array expressions for embedding vectors, evaluated with higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_of_squares(c) -> Column:
    """Sum of squared elements in double; null if any element is null, 0 if empty."""
    return F.aggregate(_col(c), F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_norm(c) -> Column:
    return F.sqrt(sum_of_squares(c))


def dot(a, b) -> Column:
    """Sum of element products of two arrays of equal length, in double."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def is_clean_vector(c, length: int | None = None) -> Column:
    """Non-null, no null or NaN element, and (optionally) of a given length."""
    arr = _col(c)
    ok = arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull() | F.isnan(x))
    if length is not None:
        ok = ok & (F.size(arr) == length)
    return ok
