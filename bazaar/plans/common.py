"""Clean views of the raw tables shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.functions.text import norm_code
from bazaar.operators.dedup import distinct_by, first_copy
from bazaar.sources.tables import Tables

# Purchase states that do not count as revenue.
NON_REVENUE_STATES = ["cancelled", "returned"]

# Event types a client may send.
EVENT_TYPES = ["view", "click", "search", "add_to_cart", "purchase", "app_open", "error", "signup"]


def tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def purchases_once(t) -> DataFrame:
    """Purchases with identical repeated deliveries counted once.

    Accepts the table set or an already filtered purchases frame.  Rows
    sharing a purchase_id are copies, so deduplicating on the key alone is
    exact and cheaper than comparing whole rows.
    """
    purchases = t if isinstance(t, DataFrame) else t.purchases
    return distinct_by(purchases, "purchase_id")


def lines_once(t: Tables) -> DataFrame:
    """Purchase lines with identical repeated rows counted once (whole-row compare)."""
    return t.purchase_lines.dropDuplicates()


def events_once(t: Tables, *columns: str) -> DataFrame:
    """One row per event_id: the copy received first, with a normalized type.

    A redelivery carries the same event under a later received_ts; copies
    received at the same instant are identical.  Name the ``columns`` a
    report needs (event_id and received_ts are always kept): the first copy is
    chosen over those columns only, so the scan reads nothing else.
    """
    raw = t.activity
    if columns:
        keep = ["event_id", "received_ts"] + [c for c in columns if c not in ("event_id", "received_ts")]
        raw = raw.select(*keep)
    ev = first_copy(raw, "event_id", "received_ts")
    if "event_type" in ev.columns:
        ev = ev.withColumn("event_type", norm_code("event_type"))
    return ev
