"""The event table under failures and compaction, and the sales that follow it.

The events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaar.sources.schemas import ddl_of
from bazaar.streaming import event_table, market_sales
from tests.test_made_rows import write

T0 = dt.datetime(2026, 1, 5, 12, 0, tzinfo=dt.timezone.utc)


def event(number, hour, received, account=1, kind="purchase", value=1.5):
    at = None if hour is None else T0 + dt.timedelta(hours=hour)
    return (number, at, T0 + dt.timedelta(hours=received), account, kind, None, value, None, "web", "1")


#: Three deliveries with a repeat, a redelivery, an event of an earlier day, and one without a time.
DELIVERIES = [
    [event(1, 0, 0), event(2, 1, 1, account=2), event(3, 2, 2, kind="view"), event(2, 1, 1, account=2)],
    [event(2, 1, 30, account=2), event(4, 30, 30, kind=" PURCHASE\t", value=None), event(5, None, 31)],
    [event(6, 3, 60, value=2.25), event(7, 31, 60, account=3), event(8, 60, 60, account=99), event(9, 60, 60, account=None)]]


def land(spark, landing, rows):
    spark.createDataFrame(rows, ddl_of("activity")).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture
def folders(spark, tmp_path):
    write(spark, tmp_path, "accounts", [{"account_id": i, "signup_ts": T0, "market_id": m} for i, m in ((1, 1), (2, 1), (3, None))])
    write(spark, tmp_path, "markets", [{"market_id": 1, "currency": "EUR"}])
    return lambda name: str(tmp_path / name)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


SALES = [(dt.date(2026, 1, 5), 1, "EUR", 3, 2, 5.25), (dt.date(2026, 1, 6), 1, "EUR", 1, 1, 0.0)]


@pytest.mark.parametrize("per_batch", [None, 1])
def test_sales_follow_late_events_and_restarts(spark, folders, per_batch):
    for delivery in DELIVERIES:
        land(spark, folders("landing"), delivery)
        event_table.ingest_events(spark, folders("landing"), folders("table"), folders("c1"), files_per_batch=per_batch)
        market_sales.follow_sales(spark, folders("table"), folders(""), folders("sales"), folders("c2"), files_per_batch=per_batch)
    assert rows(market_sales.read_sales(spark, folders("sales"))) == SALES


def test_both_jobs_run_at_the_same_time(spark, folders):
    land(spark, folders("landing"), DELIVERIES[0])
    follower = market_sales.follow_sales(spark, folders("table"), folders(""), folders("sales"), folders("c2"), every="0 seconds")
    first = event_table.ingest_events(spark, folders("landing"), folders("table"), folders("c1"), every="0 seconds")
    for delivery in DELIVERIES[1:]:
        land(spark, folders("landing"), delivery)
        first.processAllAvailable()
    follower.processAllAvailable()
    first.stop()
    follower.stop()
    assert rows(market_sales.read_sales(spark, folders("sales"))) == SALES


def test_repeated_batches_count_once(spark, folders):
    events = spark.createDataFrame(DELIVERIES[0][:3], ddl_of("activity"))
    for _ in range(2):
        event_table.publish(events, folders("table"), 0)
    table = event_table.read_event_table(spark, folders("table"))
    assert table.count() == 3
    for _ in range(2):
        market_sales.add_batch(table, market_sales.Tables(spark, folders("")), folders("sales"), 5)
    assert rows(market_sales.read_sales(spark, folders("sales"))) == [(dt.date(2026, 1, 5), 1, "EUR", 2, 2, 3.0)]


def test_compaction_between_batches(spark, folders, monkeypatch):
    table = folders("table")

    def ingest(delivery):
        land(spark, folders("landing"), delivery)
        event_table.ingest_events(spark, folders("landing"), table, folders("c1"))

    ingest(DELIVERIES[0])
    ingest(DELIVERIES[1])
    before = rows(event_table.read_event_table(spark, table))
    # One that breaks off before it takes over changes nothing.
    with monkeypatch.context() as broken:
        broken.setattr(event_table, "_name", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            event_table.compact(spark, table)
    assert rows(event_table.read_event_table(spark, table)) == before
    event_table.compact(spark, table)
    assert rows(event_table.read_event_table(spark, table)) == before
    assert {r.n_files for r in event_table.files_per_date(event_table.read_event_table(spark, table)).collect()} == {1}
    current = event_table.current_folders(spark, table)
    event_table.compact(spark, table)
    assert event_table.current_folders(spark, table) == current and len(current) == 1
    assert len(event_table.replaced_folders(spark, table)) == 2
    ingest(DELIVERIES[2])
    assert sorted(r.event_id for r in event_table.read_event_table(spark, table).collect()) == list(range(1, 10))
    report = event_table.compaction_report(spark, table, file_rows=2).collect()
    files = {r.event_date: (r.n_rows, r.n_files_after) for r in report}
    assert sum(r.n_files_before for r in report) >= 6
    assert set(files) == {None, *(dt.date(2026, 1, d) for d in (5, 6, 8))}
    assert sum(n for n, _ in files.values()) == 9 and all(f <= -(-n // 2) for n, f in files.values())


def test_a_batch_writes_one_small_file_per_date(spark, folders):
    """However many partitions the state has."""
    land(spark, folders("landing"), [event(i, i % 48, i) for i in range(200)])
    event_table.ingest_events(spark, folders("landing"), folders("table"), folders("c1"))
    files = event_table.files_per_date(event_table.read_event_table(spark, folders("table"))).collect()
    assert len(files) == 3 and {r.n_files for r in files} == {1} and sum(r.n_rows for r in files) == 200


def test_empty_table(spark, folders):
    event_table.open_table(spark, folders("table"))
    event_table.compact(spark, folders("table"))
    assert event_table.read_event_table(spark, folders("table")).where(F.lit(True)).collect() == []
    assert market_sales.read_sales(spark, folders("sales")).collect() == []
