"""Exports and the batch ingest replace their output when run again."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from bazaar.plans import exchange
from bazaar.sources.tables import read_table


def test_parquet_export_rerun_replaces(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "purchases")
    first = exchange.purchases_parquet_roundtrip(spark, odd, out).count()
    again = exchange.purchases_parquet_roundtrip(spark, odd, out)
    assert again.count() == first == read_table(spark, odd, "purchases").count()
    mismatched = again.where(F.col("status_key") != F.lower(F.btrim("status", F.lit(" \t\n\r\f\u000b"))))
    assert mismatched.count() == 0


def test_ingest_rerun_gives_same_tables(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "events")
    clean1 = {tuple(r) for r in exchange.activity_ingest(spark, odd, out).collect()}
    quarantine1 = exchange.read_quarantine(spark, out).count()
    clean2 = exchange.activity_ingest(spark, odd, out).collect()
    assert len(clean2) == len(clean1) and {tuple(r) for r in clean2} == clean1
    assert exchange.read_quarantine(spark, out).count() == quarantine1 > 0
    reasons = {r.reason for r in exchange.read_quarantine(spark, out).select("reason").distinct().collect()}
    assert reasons <= {"missing_event_id", "missing_event_ts", "missing_received_ts",
                       "unknown_event_type", "invalid_props"}
