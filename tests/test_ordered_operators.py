"""The chunked per-key scans must equal the plain single-window answer.

Inputs are built here: one hot key holding most rows, ties on the ordering
time, a null key, and keys whose rows fall in many chunks.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.operators.ordered import carry_last, neighbours, running_sums, session_numbers


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    data = []
    for i in range(3000):
        key = 1 if i % 3 else rnd.choice([2, 3, 4, None])
        # Coarse times force many ties and sessions spanning several hours.
        ts = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5, 7))
        val = rnd.choice([None, rnd.randint(-50, 50)])
        data.append((i, key, ts, val))
    df = spark.createDataFrame(data, "id long, k long, ts timestamp, v int")
    return df.repartition(5)


def _hour():
    return F.date_trunc("hour", F.col("ts"))


def _collect(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_running_sums_match_window(rows):
    got = running_sums(rows, "k", ["ts", "id"], _hour(),
                       {"n": F.lit(1).cast("bigint"), "s": F.coalesce("v", F.lit(0))})
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.select("id", F.count(F.lit(1)).over(w).alias("n"),
                       F.sum(F.coalesce("v", F.lit(0))).over(w).alias("s"))
    assert _collect(got, ["id", "n", "s"]) == _collect(want, ["id", "n", "s"])


def test_neighbours_match_lag_and_lead(rows):
    got = neighbours(rows, "k", ["ts", "id"], _hour(),
                     lags={"p1": (F.col("id"), 1), "p3": (F.col("v"), 3)},
                     leads={"n1": (F.col("id"), 1), "n2": (F.col("ts"), 2)})
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = rows.select("id", F.lag("id", 1).over(w).alias("p1"), F.lag("v", 3).over(w).alias("p3"),
                       F.lead("id", 1).over(w).alias("n1"), F.lead("ts", 2).over(w).alias("n2"))
    cols = ["id", "p1", "p3", "n1", "n2"]
    assert _collect(got, cols) == _collect(want, cols)


def test_carry_last_matches_last_ignore_nulls(rows):
    got = carry_last(rows, "k", ["ts", "id"], _hour(), F.col("v"), "c")
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.select("id", F.last("v", ignorenulls=True).over(w).alias("c"))
    assert _collect(got, ["id", "c"]) == _collect(want, ["id", "c"])


def test_session_numbers_match_gap_rule(rows):
    got = session_numbers(rows, "k", "ts", 30 * 60)
    w = Window.partitionBy("k").orderBy("ts", "id")
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))
    flagged = rows.withColumn("st", F.when(F.lag("ts").over(w).isNull() | (gap >= 1800 * 10**6), 1)
                              .otherwise(0))
    want = flagged.select("id", F.sum("st").over(w.rowsBetween(Window.unboundedPreceding, 0))
                          .cast("int").alias("session_index"))
    assert _collect(got, ["id", "session_index"]) == _collect(want, ["id", "session_index"])


def test_max_before_per_key_and_global(rows):
    from bazaar.operators.ordered import max_before

    local = [(r.id, r.k, r.ts, r.v) for r in rows.collect()]
    got = max_before(rows, "ts", "v", _hour(), "m", keys="k")
    want = {i: max((v2 for _, k2, t2, v2 in local if k2 == k and t2 < t and v2 is not None),
                   default=None) for i, k, t, _ in local}
    assert {r.id: r.m for r in got.select("id", "m").collect()} == want
    got_all = max_before(rows, "ts", "v", _hour(), "m")
    want_all = {i: max((v2 for _, _, t2, v2 in local if t2 < t and v2 is not None), default=None)
                for i, _, t, _ in local}
    assert {r.id: r.m for r in got_all.select("id", "m").collect()} == want_all


def test_neighbours_distance_one_match_lag_and_lead(rows):
    got = neighbours(rows, "k", ["ts", "id"], _hour(),
                     lags={"p": (F.col("v"), 1), "pid": (F.col("id"), 1)},
                     leads={"n": (F.col("v"), 1)})
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = rows.select("id", F.lag("v").over(w).alias("p"), F.lag("id").over(w).alias("pid"),
                       F.lead("v").over(w).alias("n"))
    assert _collect(got, ["id", "p", "pid", "n"]) == _collect(want, ["id", "p", "pid", "n"])
