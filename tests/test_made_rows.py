"""Reports on rows that the shipped tables lack, made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from bazaar.plans import behaviour, commerce, customers
from bazaar.sources.schemas import ddl_of
from tests.oracle import assert_same

T0 = dt.datetime(2026, 1, 5, 12, 0, tzinfo=dt.timezone.utc)


def write(spark, folder, name, rows):
    """One file, as the shipped tables are."""
    columns = [c.split()[0] for c in ddl_of(name).split(", ")]
    full = [tuple(row.get(c) for c in columns) for row in rows]
    pq.write_table(spark.createDataFrame(full, ddl_of(name)).toArrow(), f"{folder}/{name}.parquet")


def purchase(number, account, currency, amount, coupon=None):
    return {"purchase_id": number, "account_id": account, "currency": currency, "total_amount": Decimal(amount),
            "placed_ts": T0, "status": "paid", "coupon_code": coupon}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    write(spark, folder, "accounts", [{"account_id": i, "signup_ts": T0} for i in (1, 2)])
    write(spark, folder, "purchases", [
        purchase(1, 1, "EUR", "10.00"), purchase(2, 1, "USD", "5.00", "SPRING"), purchase(3, 2, "EUR", "1.50", "\t"),
        purchase(3, 2, "EUR", "1.50", "\t")])
    write(spark, folder, "purchase_lines", [
        {"purchase_id": 1, "line_no": 1, "quantity": 1, "unit_price": Decimal("10.00"), "tax": Decimal("0.00")}])
    return folder


def test_purchases_without_lines(spark, shop):
    found = commerce.purchases_without_lines(spark, shop)
    assert sorted(r.purchase_id for r in found.collect()) == [2, 3]
    assert_same(found, shop, commerce.PURCHASES_WITHOUT_LINES_SQL)


def test_amounts_of_different_currencies_are_never_added(spark, shop):
    found = customers.cohort_lifetime_value(spark, shop)
    assert sorted((r.currency, r.revenue) for r in found.collect()) == [
        ("EUR", Decimal("11.50")), ("USD", Decimal("5.00"))]
    assert_same(found, shop, customers.COHORT_LIFETIME_VALUE_SQL)
    uplift = customers.coupon_uplift(spark, shop)
    assert sorted((r.currency, r.with_coupon, r.revenue) for r in uplift.collect()) == [
        ("EUR", False, Decimal("11.50")), ("USD", True, Decimal("5.00"))]
    assert_same(uplift, shop, customers.COUPON_UPLIFT_SQL)


OBJECTS = ['{"a":1}', '\t{"a":1}', '\n {} \r\n', '{"a":{"b":[1,2]},"c":null}', '{"é":"\\u00e9"}']
NO_OBJECTS = ['{"a":1} junk', '{"a":1}}', '{"a":1},5', "{}],[{}", '{"a":1', '{"a":1,"a":2}', "[1]", "1", "null", "", " ", "{a:1}"]


def test_accounts_linked_through_others_and_public_devices(spark, tmp_path):
    """Accounts 1 to 4 are a chain over e-mail addresses and a device, 20 to 30 share one public device."""
    emails = {1: "A@x.test ", 2: "a@x.test", 3: "b@x.test\t", 4: "B@X.test", 5: "", 6: " ", 7: None, 8: None}
    accounts = list(emails) + list(range(20, 31))
    write(spark, tmp_path, "accounts", [{"account_id": i, "signup_ts": T0, "email": emails.get(i)} for i in accounts])
    used = [(2, 100), (3, 100), (99, 100), (98, 101), (5, 101), (None, 100)] + [(i, 200) for i in range(20, 31)]
    write(spark, tmp_path, "activity", [
        {"event_id": n, "account_id": a, "received_ts": T0, "event_type": "view"} for n, (a, _) in enumerate(used)] * 2)
    write(spark, tmp_path, "activity_devices", [{"event_id": n, "device_id": d} for n, (_, d) in enumerate(used)])
    found = customers.account_identity_groups(spark, str(tmp_path))
    assert sorted(tuple(r) for r in found.collect()) == [(i, 1, 4) for i in (1, 2, 3, 4)]
    assert_same(found, str(tmp_path), customers.ACCOUNT_IDENTITY_GROUPS_SQL)


def test_touching_sessions_do_not_overlap(spark, tmp_path):
    """Devices 1 and 2 take turns to the minute; 3 and 4 are in use while 1 is."""
    used = [(1, 0), (1, 10), (2, 40), (2, 65), (3, 95), (1, 100), (4, 110), (3, 130)]
    write(spark, tmp_path, "activity", [
        {"event_id": n, "account_id": 7, "received_ts": T0, "event_type": "view", "event_ts": T0 + dt.timedelta(minutes=m)}
        for n, (_, m) in enumerate(used)])
    for last, peak, start in ((4, 1, 0), (5, 1, 0), (6, 2, 100), (8, 3, 110)):
        write(spark, tmp_path, "activity_devices", [{"event_id": n, "device_id": d} for n, (d, _) in enumerate(used[:last])])
        found = behaviour.concurrent_devices_per_account(spark, str(tmp_path)).collect()
        assert [(r.n_devices, r.peak_devices) for r in found] == [(len({d for d, _ in used[:last]}), peak)]
        assert found[0].peak_start.replace(tzinfo=None) == (T0 + dt.timedelta(minutes=start)).replace(tzinfo=None)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]
