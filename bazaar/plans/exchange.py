"""File exchange jobs: exports that must import back unchanged, and the
validated load of the raw event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.jsonprops import is_json_object
from bazaar.functions.text import norm_code
from bazaar.functions.timefmt import utc_date
from bazaar.operators.dedup import first_copy
from bazaar.plans.common import EVENT_TYPES, tables
from bazaar.session import work_dir
from bazaar.sources.files import (read_csv, read_json_lines, read_parquet, write_csv,
                                  write_json_lines, write_parquet)
from bazaar.sources.schemas import ddl_of

CLEAN_EVENT_DDL = ddl_of("activity") + ", event_date date"
QUARANTINE_DDL = ddl_of("activity") + ", reason string"


def export_purchases_by_status(purchases: DataFrame, out_dir: str) -> None:
    """Write purchases as Parquet partitioned by status_key (status trimmed and
    lower-cased); the raw status column is kept as delivered."""
    write_parquet(purchases.withColumn("status_key", norm_code("status")), out_dir, ["status_key"])


def purchases_parquet_roundtrip(spark: SparkSession, base_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Export purchases partitioned by normalized status and import them back."""
    out_dir = out_dir or work_dir(spark, "purchases-by-status")
    export_purchases_by_status(tables(spark, base_dir).purchases, out_dir)
    return read_parquet(spark, out_dir, ddl_of("purchases") + ", status_key string")


def purchase_lines_csv_roundtrip(spark: SparkSession, base_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Export purchase lines to CSV with a header and import them with the declared schema."""
    out_dir = out_dir or work_dir(spark, "purchase-lines-csv")
    write_csv(tables(spark, base_dir).purchase_lines, out_dir)
    return read_csv(spark, out_dir, ddl_of("purchase_lines"))


def activity_json_roundtrip(spark: SparkSession, base_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Export raw events as JSON lines and import them with the declared schema."""
    out_dir = out_dir or work_dir(spark, "activity-jsonl")
    write_json_lines(tables(spark, base_dir).activity, out_dir)
    return read_json_lines(spark, out_dir, ddl_of("activity"))


def rejection_reason():
    """Why an event row is rejected: the first failing check, or null if valid."""
    return (F.when(F.col("event_id").isNull(), "missing_event_id")
            .when(F.col("event_ts").isNull(), "missing_event_ts")
            .when(F.col("received_ts").isNull(), "missing_received_ts")
            .when(~F.coalesce(norm_code("event_type").isin(EVENT_TYPES), F.lit(False)),
                  "unknown_event_type")
            .when(F.col("props").isNotNull() & ~is_json_object("props"), "invalid_props"))


def validate_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw events into (valid rows with normalized type, rejected rows with reason)."""
    checked = raw.withColumn("reason", rejection_reason())
    valid = checked.where(F.col("reason").isNull()).drop("reason").withColumn(
        "event_type", norm_code("event_type"))
    rejected = checked.where(F.col("reason").isNotNull())
    return valid, rejected


def clean_events(valid: DataFrame) -> DataFrame:
    """First-received valid copy per event, with the UTC event date."""
    return first_copy(valid, "event_id", "received_ts").withColumn("event_date", utc_date("event_ts"))


def ingest_events(raw: DataFrame, clean_dir: str, quarantine_dir: str) -> None:
    """Validate a batch of raw events, write rejects to the quarantine and the
    clean table partitioned by event date.  Both folders are overwritten, so a
    rerun over the same input gives the same result."""
    valid, rejected = validate_events(raw)
    write_parquet(rejected, quarantine_dir)
    write_parquet(clean_events(valid), clean_dir, ["event_date"])


def activity_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw event table with its declared schema, validate, quarantine,
    deduplicate and write the clean table; returns the clean table as stored."""
    out_dir = out_dir or work_dir(spark, "activity-ingest")
    ingest_events(tables(spark, base_dir).activity, f"{out_dir}/clean", f"{out_dir}/quarantine")
    return read_parquet(spark, f"{out_dir}/clean", CLEAN_EVENT_DDL)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_parquet(spark, f"{out_dir}/quarantine", QUARANTINE_DDL)


PURCHASES_PARQUET_ROUNDTRIP_SQL = """
SELECT *, lower(trim(status, E' \\t\\n\\r')) AS status_key FROM purchases
"""

PURCHASE_LINES_CSV_ROUNDTRIP_SQL = """
SELECT * FROM purchase_lines
"""

ACTIVITY_JSON_ROUNDTRIP_SQL = """
SELECT * FROM activity
"""

ACTIVITY_INGEST_SQL = """
WITH v AS (
  SELECT * EXCLUDE (event_type), lower(trim(event_type, E' \\t\\n\\r')) AS event_type FROM activity
  WHERE event_id IS NOT NULL AND event_ts IS NOT NULL AND received_ts IS NOT NULL
    AND lower(trim(event_type, E' \\t\\n\\r')) IN
        ('view', 'click', 'search', 'add_to_cart', 'purchase', 'app_open', 'error', 'signup')
    AND (props IS NULL OR CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END))
SELECT event_id, event_ts, received_ts, account_id, event_type, product_id, value, props, platform,
       app_version, CAST(timezone('UTC', event_ts) AS DATE) AS event_date
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM v) WHERE rn = 1
"""
