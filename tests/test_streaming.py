"""Streaming jobs on a small hand-made feed: repeats, redeliveries, a late row,
a null event time, and a restart from the checkpoint between deliveries.

The events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaar.sources.schemas import ddl_of
from bazaar.streaming import jobs, windows
from bazaar.streaming.source import read_written

T0 = dt.datetime(2026, 1, 5, 12, 0, tzinfo=dt.timezone.utc)


def _ev(eid, minute, recv_minute, acct, typ, value=None):
    ts = None if minute is None else T0 + dt.timedelta(minutes=minute)
    return (eid, ts, T0 + dt.timedelta(minutes=recv_minute), acct, typ, None, value, None, "web", "1")


# Two deliveries: the second holds a redelivery of event 2, an exact repeat of
# event 5, a row 30 minutes behind the newest event time (late) and a row
# without event time.
FIRST = [_ev(1, 0, 1, 7, "view"), _ev(2, 3, 4, 7, " Purchase ", 10.0), _ev(3, 12, 13, 8, "click")]
SECOND = [_ev(2, 3, 20, 7, " Purchase ", 10.0), _ev(5, 40, 41, 7, "view"), _ev(5, 40, 41, 7, "view"),
          _ev(6, 2, 45, 8, "view"), _ev(7, None, 46, 9, "error"), _ev(8, 44, 47, 7, "PURCHASE", 5.0)]


def _land(spark, landing, rows):
    spark.createDataFrame(rows, ddl_of("activity")).coalesce(1).write.mode("append").parquet(landing)


def _dirs():
    root = tempfile.mkdtemp(prefix="stream-test-")
    return [os.path.join(root, n) for n in ("landing", "out", "ckpt")]


def test_dedup_keeps_first_copy_across_restart(spark):
    landing, out, ckpt = _dirs()
    _land(spark, landing, FIRST)
    jobs.dedup_events(spark, landing, out, ckpt)
    _land(spark, landing, SECOND)
    jobs.dedup_events(spark, landing, out, ckpt)
    jobs.dedup_events(spark, landing, out, ckpt)
    got = jobs.read_events(spark, out).select("event_id", "received_ts").collect()
    ids = sorted(r.event_id for r in got)
    assert ids == [1, 2, 3, 5, 6, 7, 8]
    first_two = [r.received_ts for r in got if r.event_id == 2][0]
    assert first_two.replace(tzinfo=None) == (T0 + dt.timedelta(minutes=4)).replace(tzinfo=None)


def test_only_ids_of_events_stay_in_the_state(spark):
    landing, out, ckpt = _dirs()
    _land(spark, landing, FIRST + SECOND)
    jobs.dedup_events(spark, landing, out, ckpt)
    state = spark.read.format("statestore").load(ckpt)
    assert state.select("key.*").columns == ["event_id"]
    assert not {"row", "props"} & set(state.select("value.*").columns)
    assert sorted(r.event_id for r in state.select("key.*").collect()) == [1, 2, 3, 5, 6, 7, 8]


def test_tumbling_counts_split_late_rows(spark):
    landing, out, ckpt = _dirs()
    _land(spark, landing, FIRST)
    windows.tumbling_counts(spark, landing, out, ckpt)
    _land(spark, landing, SECOND)
    windows.tumbling_counts(spark, landing, out, ckpt)
    late = windows.read_late(spark, out).select("event_id").collect()
    assert [r.event_id for r in late] == [6]
    got = {(r.window_start.minute, r.event_type): r.n_rows
           for r in windows.tumbling_result(spark, out).collect()}
    assert got == {(0, "view"): 1, (0, "purchase"): 2, (10, "click"): 1,
                   (40, "view"): 2, (40, "purchase"): 1}


def test_running_purchases_follow_received_order(spark):
    landing, out, ckpt = _dirs()
    _land(spark, landing, FIRST)
    jobs.running_purchases(spark, landing, out, ckpt)
    _land(spark, landing, SECOND)
    jobs.running_purchases(spark, landing, out, ckpt)
    got = sorted((r.event_id, r.running_count, r.running_value)
                 for r in jobs.read_running(spark, out).collect())
    assert got == [(2, 1, 10.0), (8, 2, 15.0)]


def test_running_count_goes_on_over_restarts(spark):
    landing, out, ckpt = _dirs()
    for i in range(6):
        _land(spark, landing, [_ev(i, i, i, 7, "purchase", 1.5), _ev(0, 0, i, 7, "purchase", 1.5)])
        jobs.running_purchases(spark, landing, out, ckpt)
    got = sorted((r.event_id, r.running_count, r.running_value) for r in jobs.read_running(spark, out).collect())
    assert got == [(i, i + 1, 1.5 * (i + 1)) for i in range(6)]


RESULTS = {
    "first copies": (jobs.dedup_events, jobs.read_events),
    "running purchases": (jobs.running_purchases, jobs.read_running),
    "revenue": (windows.deduped_revenue_windows, windows.revenue_result),
    "tumbling": (windows.tumbling_counts, windows.tumbling_result),
    "sliding": (windows.sliding_counts, windows.sliding_result),
    "sessions": (windows.session_windows, windows.session_result),
}


@pytest.mark.parametrize("name", RESULTS)
def test_a_repeated_batch_changes_nothing(spark, name):
    job, result = RESULTS[name]
    landing, out, ckpt = _dirs()
    for rows in (FIRST, SECOND):
        _land(spark, landing, rows)
        job(spark, landing, out, ckpt)
    before = sorted(map(str, result(spark, out).collect()))
    assert before
    # As after a failure between writing the results and recording the batch as done.
    for file in ("1", ".1.crc"):
        os.remove(os.path.join(ckpt, "commits", file))
    job(spark, landing, out, ckpt)
    assert os.path.exists(os.path.join(ckpt, "commits", "1"))
    assert sorted(map(str, result(spark, out).collect())) == before


@pytest.mark.parametrize("name", RESULTS)
def test_files_per_batch_do_not_change_the_result(spark, name):
    job, result = RESULTS[name]
    found = []
    for files in (None, 1):
        landing, out, ckpt = _dirs()
        for rows in (FIRST, SECOND):
            _land(spark, landing, rows)
        job(spark, landing, out, ckpt, files_per_batch=files)
        found.append(sorted(map(str, result(spark, out).collect())))
    assert found[0] == found[1]


def test_only_a_missing_folder_reads_as_empty(spark):
    root, _, _ = _dirs()
    assert read_written(spark, root, "a bigint").collect() == []
    os.makedirs(root)
    with open(os.path.join(root, "part-0.parquet"), "w") as broken:
        broken.write("not a table")
    with pytest.raises(Exception, match="part-0"):
        read_written(spark, root, "a bigint").collect()


def test_session_fragments_merge_across_batches(spark):
    landing, out, ckpt = _dirs()
    _land(spark, landing, FIRST)
    windows.session_windows(spark, landing, out, ckpt)
    _land(spark, landing, SECOND)
    windows.session_windows(spark, landing, out, ckpt)
    got = sorted((r.account_id, r.session_start.minute, r.n_rows)
                 for r in windows.session_result(spark, out).where(F.col("account_id") == 7).collect())
    # Account 7: 0, 3, 3 (redelivery counted) then 40, 40, 44 (37 minutes later).
    assert got == [(7, 0, 3), (7, 40, 3)]


def test_feed_without_purchases_or_late_rows(spark):
    landing, out, ckpt = _dirs()
    _land(spark, landing, [_ev(1, 0, 1, 7, "view"), _ev(2, 5, 6, 8, "click")])
    windows.deduped_revenue_windows(spark, landing, out, ckpt)
    result = windows.revenue_result(spark, out)
    assert result.columns == ["window_start", "n_purchases", "revenue", "n_buyers"]
    assert result.count() == 0
    assert windows.read_late(spark, out).count() == 0
    assert jobs.read_running(spark, out + "-nothing").count() == 0


def test_ingest_runs_continuously(spark):
    landing, out, ckpt = _dirs()
    _land(spark, landing, FIRST)
    queries = jobs.ingest_stream(spark, landing, out + "/clean", out + "/quarantine", ckpt,
                                 every="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        _land(spark, landing, SECOND)
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    clean = jobs.read_clean(spark, out + "/clean")
    assert sorted(r.event_id for r in clean.collect()) == [1, 2, 3, 5, 6, 8]
    rejected = spark.read.parquet(out + "/quarantine").select("event_id", "reason").collect()
    assert [(r.event_id, r.reason) for r in rejected] == [(7, "missing_event_ts")]
