"""Approximate reports stay within their stated bounds of the exact answer."""

from __future__ import annotations

import math

from bazaar.plans.activity import (approx_daily_active_accounts, approx_median_value_by_event_type,
                                   approx_users_by_event_type)
from bazaar.plans.commerce import approx_purchase_quantiles_by_market
from tests.oracle import duck


def _within(approx, exact):
    if exact < 100:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


def test_distinct_accounts_per_type(spark, sf001, odd):
    for d in (sf001, odd):
        got = {r.event_type: (r.n_rows, r.approx_accounts)
               for r in approx_users_by_event_type(spark, d).collect()}
        want = dict((t, (n, a)) for t, n, a in duck(d).execute(
            "SELECT lower(trim(event_type, E' \\t\\n\\r')), COUNT(*), COUNT(DISTINCT account_id) "
            "FROM activity GROUP BY 1").fetchall())
        assert set(got) == set(want)
        for t, (n, a) in want.items():
            assert got[t][0] == n and _within(got[t][1], a), (t, got[t], (n, a))


def test_distinct_accounts_per_day(spark, sf001):
    got = {r.day: (r.n_rows, r.approx_accounts)
           for r in approx_daily_active_accounts(spark, sf001).collect()}
    want = {d: (n, a) for d, n, a in duck(sf001).execute(
        "SELECT CAST(timezone('UTC', event_ts) AS DATE), COUNT(*), COUNT(DISTINCT account_id) "
        "FROM activity WHERE event_ts IS NOT NULL GROUP BY 1").fetchall()}
    assert set(got) == set(want)
    for d, (n, a) in want.items():
        assert got[d][0] == n and _within(got[d][1], a)


def _rank_ok(values, answer, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return ranks and min(abs(r - target) for r in ranks) <= slack


def test_value_quantiles_per_type(spark, odd):
    got = approx_median_value_by_event_type(spark, odd).collect()
    rows = duck(odd).execute(
        "SELECT lower(trim(event_type, E' \\t\\n\\r')), value FROM "
        "(SELECT DISTINCT ON (event_id) * FROM activity WHERE value IS NOT NULL)").fetchall()
    groups = {}
    for t, v in rows:
        groups.setdefault(t, []).append(v)
    assert {r.event_type for r in got} == set(groups)
    for r in got:
        vals = groups[r.event_type]
        assert r.n_values == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_purchase_quantiles_per_market(spark, odd):
    got = approx_purchase_quantiles_by_market(spark, odd).collect()
    rows = duck(odd).execute(
        "SELECT market_id, total_amount::DOUBLE FROM (SELECT DISTINCT * FROM purchases)").fetchall()
    groups = {}
    for m, v in rows:
        groups.setdefault(m, []).append(v)
    assert {r.market_id for r in got} == set(groups)
    for r in got:
        vals = groups[r.market_id]
        assert r.n_purchases == len(vals)
        for q, a in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, a, q), (r.market_id, q, a)
