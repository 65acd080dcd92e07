"""Property tests: on random small inputs (made up here) the chunked scans
equal a plain-Python scan of each key's rows in order."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaar.operators.ordered import neighbours, running_sums, session_numbers

BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, None]),            # key, null included
              st.integers(min_value=0, max_value=600),  # minute: ties and many hour chunks
              st.one_of(st.none(), st.integers(-9, 9))),
    min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(i, k, BASE + dt.timedelta(minutes=m), v) for i, (k, m, v) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, k long, ts timestamp, v int").repartition(3), data


def _by_key(data):
    groups = {}
    for r in sorted(data, key=lambda r: (r[2], r[0])):
        groups.setdefault(r[1], []).append(r)
    return groups


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy)
def test_running_sums_property(spark, rows):
    df, data = _frame(spark, rows)
    got = {r.id: (r.n, r.s) for r in running_sums(
        df, "k", ["ts", "id"], F.date_trunc("hour", "ts"),
        {"n": F.lit(1).cast("bigint"), "s": F.coalesce("v", F.lit(0))}).collect()}
    want = {}
    for group in _by_key(data).values():
        total = 0
        for n, r in enumerate(group, 1):
            total += r[3] or 0
            want[r[0]] = (n, total)
    assert got == want


@SETTINGS
@given(rows=rows_strategy)
def test_neighbours_property(spark, rows):
    df, data = _frame(spark, rows)
    got = {r.id: (r.p2, r.n1) for r in neighbours(
        df, "k", ["ts", "id"], F.date_trunc("hour", "ts"),
        lags={"p2": (F.col("id"), 2)}, leads={"n1": (F.col("id"), 1)}).collect()}
    want = {}
    for group in _by_key(data).values():
        ids = [r[0] for r in group]
        for i, rid in enumerate(ids):
            want[rid] = (ids[i - 2] if i >= 2 else None, ids[i + 1] if i + 1 < len(ids) else None)
    assert got == want


@SETTINGS
@given(rows=rows_strategy)
def test_sessions_property(spark, rows):
    df, data = _frame(spark, rows)
    got = {r.id: r.s for r in session_numbers(df, "k", "ts", 45 * 60, "s").collect()}
    want = {}
    for group in _by_key(data).values():
        sid, prev = 0, None
        for r in group:
            if prev is None or (r[2] - prev).total_seconds() >= 45 * 60:
                sid += 1
            want[r[0]] = sid
            prev = r[2]
    assert got == want
