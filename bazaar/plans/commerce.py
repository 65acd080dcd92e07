"""Purchase reports: revenue, buyers, line amounts, reconciliation, subtotals.

Every report reads purchases with repeated deliveries counted once
(``purchases_once``) unless it says otherwise.  Money stays decimal and sums
are exact; rounding to cents happens once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.money import MONEY, exact_sum, line_gross, line_net, to_money
from bazaar.functions.text import norm_code
from bazaar.functions.timefmt import month_start, seconds_between, utc_date
from bazaar.operators.dedup import surplus_copies
from bazaar.operators.ordered import neighbours, running_sums
from bazaar.operators.ranking import top_k, top_k_per_group
from bazaar.plans.common import NON_REVENUE_STATES, lines_once, purchases_once, tables

# Ordered per-account scans are chunked by the hour of placed_ts, so a very
# busy account is processed by many tasks.
def _hour():
    return F.date_trunc("hour", F.col("placed_ts"))


def revenue_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase count and revenue per (market, currency); cancelled and returned
    purchases excluded, currencies never added together."""
    p = purchases_once(tables(spark, base_dir))
    kept = p.where(~norm_code("status").isin(NON_REVENUE_STATES))
    return kept.groupBy("market_id", "currency").agg(
        F.count(F.lit(1)).alias("n_purchases"), exact_sum("total_amount").alias("revenue"))


REVENUE_BY_MARKET_SQL = """
SELECT market_id, currency, COUNT(*)::BIGINT AS n_purchases,
       SUM(total_amount)::DECIMAL(18,2) AS revenue
FROM (SELECT DISTINCT * FROM purchases)
WHERE lower(trim(status, E' \\t\\n\\r')) NOT IN ('cancelled', 'returned')
GROUP BY market_id, currency
"""


def buyers_by_market_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct buyers and purchases per market region (null region for
    purchases whose market is missing or unknown)."""
    t = tables(spark, base_dir)
    p = purchases_once(t)
    # markets is a fixed dimension of a few dozen rows.
    m = F.broadcast(t.markets.select("market_id", "region_name"))
    joined = p.join(m, "market_id", "left")
    return joined.groupBy("region_name").agg(
        F.count_distinct("account_id").alias("n_buyers"),
        F.count_distinct("purchase_id").alias("n_purchases"))


BUYERS_BY_MARKET_REGION_SQL = """
SELECT m.region_name, COUNT(DISTINCT p.account_id)::BIGINT AS n_buyers,
       COUNT(DISTINCT p.purchase_id)::BIGINT AS n_purchases
FROM (SELECT DISTINCT * FROM purchases) p LEFT JOIN markets m ON p.market_id = m.market_id
GROUP BY m.region_name
"""


def purchases_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, buyers and amount per UTC calendar month."""
    p = purchases_once(tables(spark, base_dir))
    return p.groupBy(month_start("placed_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("account_id").alias("n_buyers"),
        exact_sum("total_amount").alias("amount"))


PURCHASES_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', placed_ts)) AS DATE) AS month,
       COUNT(*)::BIGINT AS n_purchases, COUNT(DISTINCT account_id)::BIGINT AS n_buyers,
       SUM(total_amount)::DECIMAL(18,2) AS amount
FROM (SELECT DISTINCT * FROM purchases)
GROUP BY 1
"""


def accounts_with_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that placed at least one purchase (a semi join: each account once)."""
    t = tables(spark, base_dir)
    return t.accounts.join(t.purchases.select("account_id"), "account_id", "left_semi")


ACCOUNTS_WITH_PURCHASES_SQL = """
SELECT * FROM accounts a
WHERE EXISTS (SELECT 1 FROM purchases p WHERE p.account_id = a.account_id)
"""


def purchases_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases that have no line at all (an anti join)."""
    t = tables(spark, base_dir)
    return purchases_once(t).join(t.purchase_lines.select("purchase_id"), "purchase_id", "left_anti")


PURCHASES_WITHOUT_LINES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM purchases) p
WHERE NOT EXISTS (SELECT 1 FROM purchase_lines l WHERE l.purchase_id = p.purchase_id)
"""


def orphan_purchase_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose purchase header is missing, repeats kept."""
    t = tables(spark, base_dir)
    return t.purchase_lines.join(t.purchases.select("purchase_id"), "purchase_id", "left_anti")


ORPHAN_PURCHASE_LINES_SQL = """
SELECT * FROM purchase_lines l
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.purchase_id = l.purchase_id)
"""


def days_to_first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from signup to first purchase (negative when the purchase predates
    the recorded signup)."""
    t = tables(spark, base_dir)
    first = t.purchases.groupBy("account_id").agg(F.min("placed_ts").alias("first_purchase_ts"))
    joined = t.accounts.select("account_id", "signup_ts").join(first, "account_id")
    return joined.select(
        "account_id", "signup_ts", "first_purchase_ts",
        F.datediff(utc_date("first_purchase_ts"), utc_date("signup_ts")).alias("days"))


DAYS_TO_FIRST_PURCHASE_SQL = """
SELECT a.account_id, a.signup_ts, f.first_purchase_ts,
       (CAST(timezone('UTC', f.first_purchase_ts) AS DATE)
        - CAST(timezone('UTC', a.signup_ts) AS DATE))::INTEGER AS days
FROM accounts a
JOIN (SELECT account_id, MIN(placed_ts) AS first_purchase_ts FROM purchases GROUP BY 1) f
  ON a.account_id = f.account_id
"""


def purchase_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases with account segment and market names; unknown accounts and
    markets are kept with nulls."""
    t = tables(spark, base_dir)
    p = purchases_once(t)
    acc = t.accounts.select("account_id", norm_code("segment").alias("segment"),
                            F.lit(True).alias("account_known"))
    m = F.broadcast(t.markets.select("market_id", "market_name", "region_name"))
    out = p.join(acc, "account_id", "left").join(m, "market_id", "left")
    return out.select(
        "purchase_id", "account_id", "market_id", "placed_ts",
        norm_code("status").alias("status"), "total_amount", "segment",
        F.coalesce("account_known", F.lit(False)).alias("account_known"),
        "market_name", "region_name")


PURCHASE_ENRICHED_SQL = """
SELECT p.purchase_id, p.account_id, p.market_id, p.placed_ts,
       lower(trim(p.status, E' \\t\\n\\r')) AS status, p.total_amount,
       lower(trim(a.segment, E' \\t\\n\\r')) AS segment,
       a.account_id IS NOT NULL AS account_known, m.market_name, m.region_name
FROM (SELECT DISTINCT * FROM purchases) p
LEFT JOIN accounts a ON p.account_id = a.account_id
LEFT JOIN markets m ON p.market_id = m.market_id
"""


def line_net_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discounted lines with exact gross, net and total amounts (repeats kept)."""
    lines = tables(spark, base_dir).purchase_lines
    kept = lines.where(F.col("discount") > 0)
    net = line_net()
    return kept.select(
        "purchase_id", "line_no", "product_id", "quantity", "discount",
        to_money(line_gross()).alias("gross_amount"),
        to_money(net).alias("net_amount"),
        to_money(net + F.col("tax")).alias("line_total"))


LINE_NET_AMOUNTS_SQL = """
SELECT purchase_id, line_no, product_id, quantity, discount,
       ROUND(quantity * unit_price, 2)::DECIMAL(18,2) AS gross_amount,
       ROUND(quantity * unit_price * (1 - discount), 2)::DECIMAL(18,2) AS net_amount,
       ROUND(quantity * unit_price * (1 - discount) + tax, 2)::DECIMAL(18,2) AS line_total
FROM purchase_lines WHERE discount > 0
"""


def purchase_line_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header totals against the exact sum of their lines: match, mismatch,
    no_lines (header only) or no_header (lines only)."""
    t = tables(spark, base_dir)
    headers = purchases_once(t).select("purchase_id", F.col("total_amount").alias("header_total"))
    lines = lines_once(t).groupBy("purchase_id").agg(
        to_money(F.sum(line_net() + F.col("tax"))).alias("lines_total"),
        F.count(F.lit(1)).alias("n_lines"))
    both = headers.join(lines, "purchase_id", "full")
    diff = (F.col("header_total") - F.col("lines_total")).cast(MONEY)
    return both.select(
        "purchase_id", "header_total", "lines_total",
        F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines"),
        diff.alias("diff"),
        F.when(F.col("lines_total").isNull(), "no_lines")
         .when(F.col("header_total").isNull(), "no_header")
         .when(diff == 0, "match").otherwise("mismatch").alias("state"))


PURCHASE_LINE_RECONCILIATION_SQL = """
WITH h AS (SELECT DISTINCT purchase_id, total_amount FROM purchases),
l AS (SELECT purchase_id,
             ROUND(SUM(quantity * unit_price * (1 - COALESCE(discount, 0)) + tax), 2)::DECIMAL(18,2) AS lines_total,
             COUNT(*)::BIGINT AS n_lines
      FROM (SELECT DISTINCT * FROM purchase_lines) GROUP BY purchase_id)
SELECT COALESCE(h.purchase_id, l.purchase_id) AS purchase_id, h.total_amount AS header_total,
       l.lines_total, COALESCE(l.n_lines, 0)::BIGINT AS n_lines,
       (h.total_amount - l.lines_total)::DECIMAL(18,2) AS diff,
       CASE WHEN l.lines_total IS NULL THEN 'no_lines'
            WHEN h.total_amount IS NULL THEN 'no_header'
            WHEN h.total_amount = l.lines_total THEN 'match' ELSE 'mismatch' END AS state
FROM h FULL OUTER JOIN l ON h.purchase_id = l.purchase_id
"""


def weighted_discount_per_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross-weighted mean discount of each purchase's lines (headers not needed)."""
    lines = lines_once(tables(spark, base_dir))
    gross = line_gross()
    agg = lines.groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.coalesce("discount", F.lit(0)) * gross).alias("_num"),
        F.sum(gross).alias("_den"))
    return agg.select(
        "purchase_id", "n_lines",
        F.when(F.col("_den") != 0,
               F.col("_num").cast("double") / F.col("_den").cast("double")).alias("weighted_discount"))


WEIGHTED_DISCOUNT_PER_PURCHASE_SQL = """
SELECT purchase_id, COUNT(*)::BIGINT AS n_lines,
       CASE WHEN SUM(quantity * unit_price) <> 0
            THEN CAST(SUM(COALESCE(discount, 0) * quantity * unit_price) AS DOUBLE)
                 / CAST(SUM(quantity * unit_price) AS DOUBLE) END AS weighted_discount
FROM (SELECT DISTINCT * FROM purchase_lines) GROUP BY purchase_id
"""


def purchase_lines_extra_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The surplus copies of repeated lines: a row seen k times appears k - 1 times."""
    return surplus_copies(tables(spark, base_dir).purchase_lines)


PURCHASE_LINES_EXTRA_COPIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_id, line_no, product_id, quantity,
                                 unit_price, discount, tax, ship_ts) AS rn
  FROM purchase_lines) WHERE rn > 1
"""


def ten_largest_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest purchases by amount (ties broken by purchase_id)."""
    p = purchases_once(tables(spark, base_dir))
    top = top_k(p.select("purchase_id", "account_id", "total_amount"),
                [F.col("total_amount").desc(), F.col("purchase_id").asc()], 10)
    return top.select("rnk", "purchase_id", "account_id", "total_amount")


TEN_LARGEST_PURCHASES_SQL = """
SELECT (row_number() OVER (ORDER BY total_amount DESC, purchase_id))::INTEGER AS rnk,
       purchase_id, account_id, total_amount
FROM (SELECT DISTINCT * FROM purchases)
ORDER BY total_amount DESC, purchase_id LIMIT 10
"""


def three_largest_purchases_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's three largest purchases."""
    p = purchases_once(tables(spark, base_dir)).select(
        "account_id", "purchase_id", "total_amount", "placed_ts")
    top = top_k_per_group(p, "account_id",
                          [F.col("total_amount").desc(), F.col("purchase_id").asc()], 3,
                          name="rn", salt_cols=["purchase_id"])
    return top.select("account_id", "rn", "purchase_id", "total_amount", "placed_ts")


THREE_LARGEST_PURCHASES_PER_ACCOUNT_SQL = """
SELECT account_id, rn, purchase_id, total_amount, placed_ts FROM (
  SELECT *, (row_number() OVER (PARTITION BY account_id
                               ORDER BY total_amount DESC, purchase_id))::INTEGER AS rn
  FROM (SELECT DISTINCT * FROM purchases)) WHERE rn <= 3
"""


def _product_line_revenue(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        to_money(F.sum(line_net())).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"))


def top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products with the highest line revenue (known product or not)."""
    rev = _product_line_revenue(lines_once(tables(spark, base_dir)))
    top = top_k(rev, [F.col("revenue").desc(), F.col("product_id").asc()], 10)
    return top.select("rnk", "product_id", "revenue", "units")


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT (row_number() OVER (ORDER BY revenue DESC, product_id))::INTEGER AS rnk, * FROM (
  SELECT product_id,
         ROUND(SUM(quantity * unit_price * (1 - COALESCE(discount, 0))), 2)::DECIMAL(18,2) AS revenue,
         SUM(quantity)::BIGINT AS units
  FROM (SELECT DISTINCT * FROM purchase_lines) WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY revenue DESC, product_id LIMIT 10
"""


def product_revenue_rank_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank (with gaps) and dense rank of products by revenue within their category.

    rnk = 1 + products of the category with higher revenue, dense = 1 +
    distinct higher revenues.  Both are running counts over the distinct
    (category, revenue) values in descending order, chunked by revenue range,
    so a category holding most products is still ranked by many tasks.
    """
    t = tables(spark, base_dir)
    rev = _product_line_revenue(lines_once(t))
    prods = t.products.select("product_id", norm_code("category").alias("category"))
    joined = rev.join(prods, "product_id")
    # (category, revenue) as one struct: a null category matches itself in the
    # join back, which stays a plain equi-join.
    value_key = F.struct("category", "revenue")
    values = joined.groupBy("category", "revenue").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_vk", value_key)
    down = -F.col("revenue")
    ranked = running_sums(values.withColumn("_down", down), "category", ["_down"],
                          F.floor(F.col("_down") / 1000),
                          {"_higher_or_equal": F.col("_n"), "_distinct": F.lit(1)})
    ranks = ranked.select(
        "_vk", (F.col("_higher_or_equal") - F.col("_n") + 1).cast("int").alias("rnk"),
        F.col("_distinct").cast("int").alias("dense"))
    out = joined.withColumn("_vk", value_key).join(ranks, "_vk")
    return out.select("category", "product_id", "revenue", "rnk", "dense")


PRODUCT_REVENUE_RANK_BY_CATEGORY_SQL = """
WITH r AS (
  SELECT product_id,
         ROUND(SUM(quantity * unit_price * (1 - COALESCE(discount, 0))), 2)::DECIMAL(18,2) AS revenue
  FROM (SELECT DISTINCT * FROM purchase_lines) WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT lower(trim(p.category, E' \\t\\n\\r')) AS category, r.product_id, r.revenue,
       (rank() OVER (PARTITION BY lower(trim(p.category, E' \\t\\n\\r')) ORDER BY r.revenue DESC))::INTEGER AS rnk,
       (dense_rank() OVER (PARTITION BY lower(trim(p.category, E' \\t\\n\\r')) ORDER BY r.revenue DESC))::INTEGER AS dense
FROM r JOIN products p ON r.product_id = p.product_id
"""


def running_spend_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative purchase count and exact spend per account in placed order."""
    p = purchases_once(tables(spark, base_dir)).select(
        "purchase_id", "account_id", "placed_ts", "total_amount")
    out = running_sums(p, "account_id", ["placed_ts", "purchase_id"], _hour(),
                       {"running_count": F.lit(1).cast("bigint"),
                        "running_total": F.col("total_amount")})
    return out.select("purchase_id", "account_id", "placed_ts", "running_count",
                      F.col("running_total").cast(MONEY).alias("running_total"))


RUNNING_SPEND_PER_ACCOUNT_SQL = """
SELECT purchase_id, account_id, placed_ts,
       (row_number() OVER w)::BIGINT AS running_count,
       (SUM(total_amount) OVER w)::DECIMAL(18,2) AS running_total
FROM (SELECT DISTINCT * FROM purchases)
WINDOW w AS (PARTITION BY account_id ORDER BY placed_ts, purchase_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def purchase_gaps_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous and next purchase of the same account and seconds since the previous."""
    p = purchases_once(tables(spark, base_dir)).select("purchase_id", "account_id", "placed_ts")
    out = neighbours(p, "account_id", ["placed_ts", "purchase_id"], _hour(),
                     lags={"prev_purchase_id": (F.col("purchase_id"), 1),
                           "prev_placed_ts": (F.col("placed_ts"), 1)},
                     leads={"next_purchase_id": (F.col("purchase_id"), 1)})
    return out.select("purchase_id", "account_id", "placed_ts", "prev_purchase_id",
                      "prev_placed_ts",
                      seconds_between("prev_placed_ts", "placed_ts").alias("gap_seconds"),
                      "next_purchase_id")


PURCHASE_GAPS_PER_ACCOUNT_SQL = """
SELECT purchase_id, account_id, placed_ts,
       lag(purchase_id) OVER w AS prev_purchase_id,
       lag(placed_ts) OVER w AS prev_placed_ts,
       floor((epoch_us(placed_ts) - epoch_us(lag(placed_ts) OVER w)) / 1000000)::BIGINT AS gap_seconds,
       lead(purchase_id) OVER w AS next_purchase_id
FROM (SELECT DISTINCT * FROM purchases)
WINDOW w AS (PARTITION BY account_id ORDER BY placed_ts, purchase_id)
"""


def moving_avg_last3_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean purchase total over each purchase and up to two before it (same account)."""
    p = purchases_once(tables(spark, base_dir)).select(
        "purchase_id", "account_id", "placed_ts", "total_amount")
    out = neighbours(p, "account_id", ["placed_ts", "purchase_id"], _hour(),
                     lags={"_a1": (F.col("total_amount"), 1), "_a2": (F.col("total_amount"), 2)})
    n = 1 + F.col("_a1").isNotNull().cast("int") + F.col("_a2").isNotNull().cast("int")
    total = F.col("total_amount") + F.coalesce("_a1", F.lit(0)) + F.coalesce("_a2", F.lit(0))
    return out.select("purchase_id", "account_id", n.alias("n_in_window"),
                      (total.cast("double") / n).alias("moving_avg"))


MOVING_AVG_LAST3_PURCHASES_SQL = """
SELECT purchase_id, account_id, (COUNT(*) OVER w)::INTEGER AS n_in_window,
       CAST(SUM(total_amount) OVER w AS DOUBLE) / COUNT(*) OVER w AS moving_avg
FROM (SELECT DISTINCT * FROM purchases)
WINDOW w AS (PARTITION BY account_id ORDER BY placed_ts, purchase_id
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def rolling_7day_revenue_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue per market and the sum over that day and the six before it."""
    from pyspark.sql import Window

    p = purchases_once(tables(spark, base_dir))
    kept = p.where(~norm_code("status").isin(NON_REVENUE_STATES))
    daily = kept.groupBy("market_id", utc_date("placed_ts").alias("day")).agg(
        F.sum("total_amount").alias("day_revenue"))
    # One row per market and day: the window below runs over a table whose size
    # is bounded by markets x days, not by the number of purchases.
    w = (Window.partitionBy("market_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return daily.select("market_id", "day", F.col("day_revenue").cast(MONEY).alias("day_revenue"),
                        F.sum("day_revenue").over(w).cast(MONEY).alias("revenue_7d"))


ROLLING_7DAY_REVENUE_BY_MARKET_SQL = """
WITH d AS (
  SELECT market_id, CAST(timezone('UTC', placed_ts) AS DATE) AS day, SUM(total_amount) AS day_revenue
  FROM (SELECT DISTINCT * FROM purchases)
  WHERE lower(trim(status, E' \\t\\n\\r')) NOT IN ('cancelled', 'returned')
  GROUP BY 1, 2)
SELECT a.market_id, a.day, a.day_revenue::DECIMAL(18,2) AS day_revenue,
       SUM(b.day_revenue)::DECIMAL(18,2) AS revenue_7d
FROM d a JOIN d b ON a.market_id IS NOT DISTINCT FROM b.market_id
 AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.market_id, a.day, a.day_revenue
"""


def purchases_rollup_market_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and amounts by (market, status) with market subtotals and a grand total."""
    p = purchases_once(tables(spark, base_dir)).withColumn("status", norm_code("status"))
    return p.rollup("market_id", "status").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_purchases"),
        exact_sum("total_amount").alias("amount")).select(
        "market_id", "status", "level", "n_purchases", "amount")


PURCHASES_ROLLUP_MARKET_STATUS_SQL = """
SELECT market_id, status, (grouping(market_id) * 2 + grouping(status))::INTEGER AS level,
       COUNT(*)::BIGINT AS n_purchases, SUM(total_amount)::DECIMAL(18,2) AS amount
FROM (SELECT DISTINCT purchase_id, market_id, lower(trim(status, E' \\t\\n\\r')) AS status, total_amount
      FROM purchases)
GROUP BY ROLLUP (market_id, status)
"""


def purchases_cube_channel_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase and buyer counts for every combination of channel and status."""
    p = purchases_once(tables(spark, base_dir)).withColumn("status", norm_code("status"))
    return p.cube("channel", "status").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("account_id").alias("n_buyers")).select(
        "channel", "status", "level", "n_purchases", "n_buyers")


PURCHASES_CUBE_CHANNEL_STATUS_SQL = """
SELECT channel, status, (grouping(channel) * 2 + grouping(status))::INTEGER AS level,
       COUNT(*)::BIGINT AS n_purchases, COUNT(DISTINCT account_id)::BIGINT AS n_buyers
FROM (SELECT DISTINCT purchase_id, account_id, channel, lower(trim(status, E' \\t\\n\\r')) AS status
      FROM purchases)
GROUP BY CUBE (channel, status)
"""


def purchases_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures for the grouping sets (market, channel), (market) and (channel)."""
    p = purchases_once(tables(spark, base_dir))
    return p.groupingSets(
        [["market_id", "channel"], ["market_id"], ["channel"]], "market_id", "channel").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("account_id").alias("n_buyers"),
        exact_sum("total_amount").alias("amount")).select(
        "market_id", "channel", "level", "n_purchases", "n_buyers", "amount")


PURCHASES_GROUPING_SETS_SQL = """
SELECT market_id, channel, (grouping(market_id) * 2 + grouping(channel))::INTEGER AS level,
       COUNT(*)::BIGINT AS n_purchases, COUNT(DISTINCT account_id)::BIGINT AS n_buyers,
       SUM(total_amount)::DECIMAL(18,2) AS amount
FROM (SELECT DISTINCT * FROM purchases)
GROUP BY GROUPING SETS ((market_id, channel), (market_id), (channel))
"""


def _purchases_between(t, month_a: str, month_b: str) -> DataFrame:
    """Purchases from the earlier month's start to the later one's end; the range
    reaches the Parquet scan."""
    lo = F.lit(f"{min(month_a, month_b)}-01 00:00:00").cast("timestamp")
    hi = F.add_months(F.lit(f"{max(month_a, month_b)}-01").cast("date"), 1).cast("timestamp")
    return purchases_once(t.purchases.where((F.col("placed_ts") >= lo) & (F.col("placed_ts") < hi)))


def _month_flags(spark: SparkSession, base_dir: str, month_a: str, month_b: str) -> DataFrame:
    """Per account: did it buy in month A, in month B.  One aggregation replaces
    the intersect / except pair and shuffles each purchase once."""
    p = _purchases_between(tables(spark, base_dir), month_a, month_b)
    month = F.date_format("placed_ts", "yyyy-MM")
    return (p.where(month.isin(month_a, month_b))
            .groupBy("account_id")
            .agg(F.bool_or(month == month_a).alias("in_a"),
                 F.bool_or(month == month_b).alias("in_b")))


def buyers_in_both_months(spark: SparkSession, base_dir: str,
                          month_a: str = "2026-01", month_b: str = "2026-02") -> DataFrame:
    """Accounts that bought in both months."""
    f = _month_flags(spark, base_dir, month_a, month_b)
    return f.where("in_a AND in_b").select("account_id")


BUYERS_IN_BOTH_MONTHS_SQL = """
SELECT account_id FROM purchases WHERE strftime(timezone('UTC', placed_ts), '%Y-%m') = '2026-01'
INTERSECT
SELECT account_id FROM purchases WHERE strftime(timezone('UTC', placed_ts), '%Y-%m') = '2026-02'
"""


def buyers_lost_next_month(spark: SparkSession, base_dir: str,
                           month_a: str = "2026-01", month_b: str = "2026-02") -> DataFrame:
    """Accounts that bought in month A and not in month B."""
    f = _month_flags(spark, base_dir, month_a, month_b)
    return f.where("in_a AND NOT in_b").select("account_id")


BUYERS_LOST_NEXT_MONTH_SQL = """
SELECT account_id FROM purchases WHERE strftime(timezone('UTC', placed_ts), '%Y-%m') = '2026-01'
EXCEPT
SELECT account_id FROM purchases WHERE strftime(timezone('UTC', placed_ts), '%Y-%m') = '2026-02'
"""


def buyers_either_month(spark: SparkSession, base_dir: str,
                        month_a: str = "2026-01", month_b: str = "2026-02") -> DataFrame:
    """Accounts that bought in either month, flagged per month."""
    return _month_flags(spark, base_dir, month_a, month_b).select("account_id", "in_a", "in_b")


BUYERS_EITHER_MONTH_SQL = """
SELECT account_id,
       bool_or(strftime(timezone('UTC', placed_ts), '%Y-%m') = '2026-01') AS in_a,
       bool_or(strftime(timezone('UTC', placed_ts), '%Y-%m') = '2026-02') AS in_b
FROM purchases
WHERE strftime(timezone('UTC', placed_ts), '%Y-%m') IN ('2026-01', '2026-02')
GROUP BY account_id
"""


def repeat_product_multiset(spark: SparkSession, base_dir: str,
                            month_a: str = "2026-01", month_b: str = "2026-02") -> DataFrame:
    """(account, product) pairs bought in both months, with multiplicity: the
    smaller of the two monthly line counts (a multiset intersection)."""
    t = tables(spark, base_dir)
    heads = _purchases_between(t, month_a, month_b).select(
        "purchase_id", "account_id", F.date_format("placed_ts", "yyyy-MM").alias("month"))
    lines = lines_once(t).where(F.col("product_id").isNotNull()).select("purchase_id", "product_id")
    occ = lines.join(heads.where(F.col("month").isin(month_a, month_b)), "purchase_id")
    counts = occ.groupBy("account_id", "product_id").agg(
        F.count_if(F.col("month") == month_a).alias("_a"),
        F.count_if(F.col("month") == month_b).alias("_b"))
    return counts.where("_a > 0 AND _b > 0").select(
        "account_id", "product_id", F.least("_a", "_b").cast("bigint").alias("n_common"))


REPEAT_PRODUCT_MULTISET_SQL = """
WITH occ AS (
  SELECT p.account_id, l.product_id, strftime(timezone('UTC', p.placed_ts), '%Y-%m') AS month
  FROM (SELECT DISTINCT * FROM purchase_lines) l
  JOIN (SELECT DISTINCT * FROM purchases) p ON l.purchase_id = p.purchase_id
  WHERE l.product_id IS NOT NULL)
SELECT account_id, product_id, COUNT(*)::BIGINT AS n_common FROM (
  SELECT account_id, product_id FROM occ WHERE month = '2026-01'
  INTERSECT ALL
  SELECT account_id, product_id FROM occ WHERE month = '2026-02')
GROUP BY account_id, product_id
"""


def balance_histogram(spark: SparkSession, base_dir: str, width: int = 100) -> DataFrame:
    """Accounts per balance bucket [lo, lo + width), lo a multiple of width."""
    acc = tables(spark, base_dir).accounts.where(F.col("balance").isNotNull())
    lo = (F.floor(F.col("balance") / width) * width).cast("decimal(14,2)")
    return acc.groupBy(lo.alias("bucket_lo")).agg(F.count(F.lit(1)).alias("n_accounts")).select(
        "bucket_lo", (F.col("bucket_lo") + width).cast("decimal(14,2)").alias("bucket_hi"),
        "n_accounts")


BALANCE_HISTOGRAM_SQL = """
SELECT (floor(balance / 100) * 100)::DECIMAL(14,2) AS bucket_lo,
       (floor(balance / 100) * 100 + 100)::DECIMAL(14,2) AS bucket_hi,
       COUNT(*)::BIGINT AS n_accounts
FROM accounts WHERE balance IS NOT NULL GROUP BY 1, 2
"""


def approx_purchase_quantiles_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of purchase totals per market
    (null market a group of its own); each answer is a total from the group."""
    from bazaar.operators.sketches import approx_quantiles

    p = purchases_once(tables(spark, base_dir))
    q = approx_quantiles(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99])
    return p.groupBy("market_id").agg(F.count(F.lit(1)).alias("n_purchases"), q.alias("_q")).select(
        "market_id", "n_purchases", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))
