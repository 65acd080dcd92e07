"""Approximate aggregates with stated error bounds.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
small sets are kept exactly (list and set modes), larger ones estimated with
a relative standard error of about 1.04 / sqrt(2^lg_k).  Sketches are merged
map-side and are independent of how the input is partitioned.  Quantiles use
``percentile_approx``, whose answer is always a value from the input and whose
rank error is at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# lg_k = 14: relative standard error about 0.8 %, 16 KiB per sketch at most.
DISTINCT_LG_K = 14
# rank error at most n / 10000, i.e. 0.01 % of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c, lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-null values, as bigint."""
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint")


def approx_quantiles(c, quantiles: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles (values from the input)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, quantiles, accuracy)
