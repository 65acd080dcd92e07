"""Reports over the order/line star schema (region, nation, customer, orders, lineitem)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.tables import Tables


def revenue_by_region(spark: SparkSession, base_dir: str,
                      start: str = "1996-01-01", end: str = "1997-01-01") -> DataFrame:
    """Discounted revenue and line count of the orders placed in [start, end), by
    customer region.

    The date filter is pushed into the orders scan; the small filtered order
    side is resolved to its region first (customer -> nation -> region), so
    the big lineitem table takes part in a single join on the order key.
    region and nation are fixed-size dimensions and broadcast; whether the
    order side is broadcast is left to adaptive execution, which measures it.
    Prices and discounts are rounded to exact 2-place decimals, summed exactly
    and the total returned as a double.
    """
    t = Tables(spark, base_dir)
    orders = t.orders.where(
        (F.col("o_orderdate") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("o_orderdate") < F.lit(end).cast("timestamp_ntz"))
    ).select("o_orderkey", "o_custkey")
    geo = (t.nation.select("n_nationkey", "n_regionkey")
           .join(F.broadcast(t.region.select("r_regionkey", "r_name")),
                 F.col("n_regionkey") == F.col("r_regionkey"))
           .select("n_nationkey", "r_name"))
    cust = t.customer.select("c_custkey", "c_nationkey").join(
        F.broadcast(geo), F.col("c_nationkey") == F.col("n_nationkey")).select("c_custkey", "r_name")
    order_region = orders.join(cust, F.col("o_custkey") == F.col("c_custkey")).select(
        "o_orderkey", "r_name")
    lines = t.lineitem.select("l_orderkey", "l_extendedprice", "l_discount")
    joined = lines.join(order_region, F.col("l_orderkey") == F.col("o_orderkey"))
    price = F.col("l_extendedprice").cast("decimal(12,2)")
    disc = F.col("l_discount").cast("decimal(12,2)")
    return joined.groupBy(F.col("r_name").alias("region")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.round(F.sum(price * (F.lit(1) - disc)), 2).cast("double").alias("revenue"))


REVENUE_BY_REGION_SQL = """
SELECT r_name AS region, COUNT(*)::BIGINT AS n_lines,
       CAST(ROUND(SUM(CAST(l_extendedprice AS DECIMAL(12,2))
                      * (1 - CAST(l_discount AS DECIMAL(12,2)))), 2) AS DOUBLE) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE o_orderdate >= TIMESTAMP '1996-01-01' AND o_orderdate < TIMESTAMP '1997-01-01'
GROUP BY r_name
"""
