"""A filter of fixed size for the ids of a table of any size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 8 MB, whatever the number of ids.  Far more ids than bits make the filter
#: useless but not wrong: what passes still has to be joined.
BITS = 1 << 26
_PART = 32_768  # bits of one bitmap of Spark's bitmap functions


def id_filter(ids: DataFrame) -> Broadcast:
    """Bits of the values in the one column of ``ids``, for ``maybe_among``."""
    place = F.pmod(F.xxhash64(F.col(ids.columns[0])), F.lit(BITS)) + 1
    parts = (ids.select(place.alias("place"))
             .groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bits = np.zeros(BITS // 8, np.uint8)
    for row in parts.collect():  # at most BITS / _PART rows
        at = (row["part"] - 1) * _PART // 8
        bits[at:at + _PART // 8] = np.frombuffer(row["bits"], np.uint8)
    return ids.sparkSession.sparkContext.broadcast(bits)


def maybe_among(known: Broadcast) -> Callable[[Column], Column]:
    """True for every id of the filter, and for few others."""
    @F.arrow_udf("boolean")
    def maybe(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((known.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return lambda column: maybe(F.coalesce(F.pmod(F.xxhash64(column), F.lit(BITS)), F.lit(0)))
