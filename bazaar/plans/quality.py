"""Data-quality monitoring of raw deliveries: counts of known defects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.jsonprops import is_json_object
from bazaar.functions.text import norm_code
from bazaar.plans.common import tables


def _check_rows(table: str, agg: DataFrame) -> DataFrame:
    """Turn a one-row aggregate of named counts into (table, check, n) rows."""
    names = agg.columns
    pairs = ", ".join(f"'{c}', `{c}`" for c in names)
    return agg.selectExpr(f"stack({len(names)}, {pairs}) AS (check_name, n)").select(
        F.lit(table).alias("table_name"), "check_name", F.col("n").cast("bigint").alias("n"))


def _n(df: DataFrame):
    """Row count of ``df`` as a scalar subquery column."""
    return df.agg(F.count(F.lit(1))).scalar()


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of known defects per table, one row per (table, check).

    Each count is one aggregation over a table (or its distinct rows, or an
    anti/semi join on keys), combined map-side; counts that compare two
    aggregations take the second as a scalar subquery.
    """
    t = tables(spark, base_dir)
    act, pur, lin, acc = t.activity, t.purchases, t.purchase_lines, t.accounts

    # Copies of an event received at the same instant are identical, as are
    # purchases with one id, so the keys tell repeated rows.
    act_distinct = _n(act.select("event_id", "received_ts").distinct())
    act_ids = _n(act.select("event_id").distinct())
    act_agg = act.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_ts").isNull()).alias("null_event_ts"),
        F.count_if(F.col("props").isNotNull() & ~is_json_object("props")).alias("bad_props"),
        F.count_if(F.col("event_type") != norm_code("event_type")).alias("odd_event_type")).select(
        "rows", (F.col("rows") - act_distinct).alias("repeated_rows"),
        (act_distinct - act_ids).alias("extra_deliveries"),
        "null_event_ts", "bad_props", "odd_event_type")

    pur_distinct = pur.select("purchase_id", "account_id").dropDuplicates(["purchase_id"])
    unknown = pur_distinct.join(acc.select("account_id"), "account_id", "left_anti")
    pur_agg = pur.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", (F.col("rows") - _n(pur_distinct)).alias("repeated_rows"),
        _n(unknown).alias("unknown_account"))

    lin_distinct = lin.dropDuplicates()
    orphan = lin.join(pur.select("purchase_id"), "purchase_id", "left_anti")
    heads = pur.dropDuplicates(["purchase_id"]).select("purchase_id", "placed_ts")
    early = lin_distinct.where(F.col("ship_ts").isNotNull()).join(heads, "purchase_id").where(
        F.col("ship_ts") < F.col("placed_ts"))
    lin_agg = lin.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", (F.col("rows") - _n(lin_distinct)).alias("repeated_rows"),
        _n(orphan).alias("orphan"), _n(early).alias("ship_before_placed"))

    acc_agg = acc.agg(F.count_if(F.col("email").isNull()).alias("null_email"))
    rev_agg = t.reviews.agg(F.count_if(F.col("body").isNull() | (F.col("body") == ""))
                            .alias("null_or_empty_body"))
    parts = [_check_rows("activity", act_agg), _check_rows("purchases", pur_agg),
             _check_rows("purchase_lines", lin_agg), _check_rows("accounts", acc_agg),
             _check_rows("reviews", rev_agg)]
    return reduce(DataFrame.unionByName, parts)


DATA_QUALITY_REPORT_SQL = """
SELECT 'activity' AS table_name, 'rows' AS check_name, (SELECT COUNT(*) FROM activity)::BIGINT AS n
UNION ALL SELECT 'activity', 'repeated_rows',
  (SELECT COUNT(*) FROM activity) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM activity))
UNION ALL SELECT 'activity', 'extra_deliveries',
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM activity)) - (SELECT COUNT(DISTINCT event_id) FROM activity)
UNION ALL SELECT 'activity', 'null_event_ts', (SELECT COUNT(*) FROM activity WHERE event_ts IS NULL)
UNION ALL SELECT 'activity', 'bad_props', (SELECT COUNT(*) FROM activity WHERE props IS NOT NULL
  AND NOT (CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END))
UNION ALL SELECT 'activity', 'odd_event_type', (SELECT COUNT(*) FROM activity
  WHERE event_type <> lower(trim(event_type, E' \\t\\n\\r')))
UNION ALL SELECT 'purchases', 'rows', (SELECT COUNT(*) FROM purchases)
UNION ALL SELECT 'purchases', 'repeated_rows',
  (SELECT COUNT(*) FROM purchases) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchases))
UNION ALL SELECT 'purchases', 'unknown_account', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchases) p
  WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id))
UNION ALL SELECT 'purchase_lines', 'rows', (SELECT COUNT(*) FROM purchase_lines)
UNION ALL SELECT 'purchase_lines', 'repeated_rows',
  (SELECT COUNT(*) FROM purchase_lines) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_lines))
UNION ALL SELECT 'purchase_lines', 'orphan', (SELECT COUNT(*) FROM purchase_lines l
  WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.purchase_id = l.purchase_id))
UNION ALL SELECT 'purchase_lines', 'ship_before_placed', (SELECT COUNT(*) FROM
  (SELECT DISTINCT * FROM purchase_lines) l JOIN (SELECT DISTINCT purchase_id, placed_ts FROM purchases) p
  ON l.purchase_id = p.purchase_id WHERE l.ship_ts < p.placed_ts)
UNION ALL SELECT 'accounts', 'null_email', (SELECT COUNT(*) FROM accounts WHERE email IS NULL)
UNION ALL SELECT 'reviews', 'null_or_empty_body', (SELECT COUNT(*) FROM reviews WHERE body IS NULL OR body = '')
"""
