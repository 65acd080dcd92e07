"""The command-line runner lists the reports and runs one."""

from __future__ import annotations

import os
import tempfile

from bazaar.__main__ import _reports, main


def test_lists_every_plan_report():
    names = dict(_reports())
    assert "commerce.revenue_by_market" in names and "star.revenue_by_region" in names
    assert all(not n.split(".")[1].startswith("_") for n in names)


def test_runs_a_report_to_parquet(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "regions")
    main(["star.revenue_by_region", tiny, "--out", out])
    assert spark.read.parquet(out).count() == 5


def test_stream_mode_runs_a_job(spark):
    from bazaar.__main__ import _stream_jobs
    from bazaar.streaming import jobs
    from bazaar.sources.schemas import ddl_of
    import datetime as dt

    assert {"jobs.dedup_events", "event_table.ingest_events", "market_sales.follow_sales"} <= set(dict(_stream_jobs()))
    root = tempfile.mkdtemp(prefix="cli-stream-")
    landing, out, ckpt = (os.path.join(root, n) for n in ("landing", "out", "ckpt"))
    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    # two made-up deliveries of one event
    rows = [(1, t0, t0, 7, "view", None, None, None, "web", "1"),
            (1, t0, t0 + dt.timedelta(minutes=5), 7, "view", None, None, None, "web", "1")]
    spark.createDataFrame(rows, ddl_of("activity")).write.parquet(landing)
    main(["stream", "jobs.dedup_events", landing, out, ckpt])
    assert jobs.read_events(spark, out).count() == 1
