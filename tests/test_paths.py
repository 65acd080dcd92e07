"""Paths to purchase against a plain version that looks through the steps of every purchase."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from bazaar.plans.behaviour import STEP_TYPES, paths_to_purchase
from bazaar.sources.tables import read_table
from tests.test_made_rows import T0, write


def follows(path, steps) -> bool:
    """Whether the steps, in time order, hold the path: each type at its first chance."""
    last = None
    for kind in path:
        last = next((at for at, k in steps if k == kind and (last is None or at > last)), None)
        if last is None:
            return False
    return True


def by_looking_through_all(spark, folder, min_share):
    rows = read_table(spark, folder, "activity").select("event_id", "received_ts", "event_ts", "account_id", "event_type").collect()
    first = {}
    for r in sorted(rows, key=lambda r: r.received_ts):
        first.setdefault(r.event_id, r)
    accounts = defaultdict(list)
    for r in first.values():
        if r.event_ts is not None and r.account_id is not None:
            accounts[r.account_id].append((r.event_ts, r.event_type.strip().lower()))
    bought = [(account, [e for e in sorted(events) if at - dt.timedelta(days=7) <= e[0] < at])
              for account, events in accounts.items() for at, kind in events if kind == "purchase"]
    buyers = len({account for account, _ in bought})
    found, level = set(), [()]
    while level:
        longer = []
        for path in [p + (kind,) for p in level for kind in STEP_TYPES]:
            following = [account for account, steps in bought if follows(path, steps)]
            if following and len(set(following)) / buyers >= min_share:
                longer.append(path)
                found.add((" > ".join(path), len(path), len(set(following)), len(following), len(set(following)) / buyers))
        level = longer
    return found


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_paths_equal_looking_through_all_steps(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = [tuple(r) for r in paths_to_purchase(spark, folder).collect()]
    assert len(found) == len(set(found)) > 20
    assert set(found) == by_looking_through_all(spark, folder, 0.05)


def test_limits_of_the_days_and_equal_times(spark, tmp_path):
    """Made-up events: a step exactly seven days before, one a moment earlier, two steps
    and a purchase at one instant, a redelivery, an account without steps."""
    week, moment = dt.timedelta(days=7), dt.timedelta(microseconds=1)
    events = [(1, T0, 1, " Purchase"), (2, T0 - week, 1, "VIEW\t"), (3, T0 - week - moment, 1, "search"),
              (4, T0 - moment, 1, "click"), (5, T0 - moment, 1, "add_to_cart"), (6, T0, 1, "view"),
              (7, T0, 2, "purchase"), (8, None, 2, "view"), (9, T0 - moment, None, "view"), (10, T0, 1, "purchase")]
    write(spark, tmp_path, "activity", [
        {"event_id": i, "event_ts": at, "received_ts": T0 + late, "account_id": account, "event_type": kind}
        for i, at, account, kind in events for late in (dt.timedelta(0), dt.timedelta(hours=1))])
    found = {tuple(r) for r in paths_to_purchase(spark, str(tmp_path)).collect()}
    paths = ["view", "click", "add_to_cart", "view > click", "view > add_to_cart"]
    assert found == {(p, len(p.split(" > ")), 1, 2, 0.5) for p in paths}
    assert found == by_looking_through_all(spark, str(tmp_path), 0.05)


def test_no_events_no_paths(spark, tmp_path):
    write(spark, tmp_path, "activity", [])
    assert paths_to_purchase(spark, str(tmp_path)).collect() == []
