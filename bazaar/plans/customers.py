"""Account-level reports: cohorts, daily market KPIs, RFM scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.money import MONEY
from bazaar.functions.text import norm_code, strip_edges
from bazaar.functions.timefmt import month_index, month_start, utc_date
from bazaar.operators.components import components
from bazaar.operators.ranking import count_strictly_below
from bazaar.plans.common import NON_REVENUE_STATES, purchases_once, tables

# RFM recency is measured up to this instant (UTC).
RFM_REFERENCE = "2026-04-05 00:00:00"
# Number of score classes.
RFM_CLASSES = 5
# A device with more accounts than this is public and says nothing about them.
MOST_ACCOUNTS_OF_A_DEVICE = 10


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each signup-month cohort buying in each month relative to signup
    (months_since may be negative when a purchase predates the signup)."""
    t = tables(spark, base_dir)
    acc = t.accounts.select("account_id", month_start("signup_ts").alias("cohort_month"),
                            month_index("signup_ts").alias("_m0"))
    sizes = acc.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    p = purchases_once(t).select("account_id", month_index("placed_ts").alias("_m"))
    active = p.join(acc, "account_id").groupBy(
        "cohort_month", (F.col("_m") - F.col("_m0")).cast("int").alias("months_since")).agg(
        F.count_distinct("account_id").alias("n_active"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"))


COHORT_RETENTION_SQL = """
WITH a AS (SELECT account_id, CAST(date_trunc('month', timezone('UTC', signup_ts)) AS DATE) AS cohort_month,
                  year(timezone('UTC', signup_ts)) * 12 + month(timezone('UTC', signup_ts)) AS m0
           FROM accounts),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM a GROUP BY 1),
p AS (SELECT DISTINCT account_id,
             year(timezone('UTC', placed_ts)) * 12 + month(timezone('UTC', placed_ts)) AS m
      FROM (SELECT DISTINCT * FROM purchases))
SELECT a.cohort_month, (p.m - a.m0)::INTEGER AS months_since, s.cohort_size::BIGINT AS cohort_size,
       COUNT(DISTINCT a.account_id)::BIGINT AS n_active,
       COUNT(DISTINCT a.account_id)::DOUBLE / s.cohort_size AS retention
FROM p JOIN a ON p.account_id = a.account_id JOIN s ON a.cohort_month = s.cohort_month
GROUP BY a.cohort_month, p.m - a.m0, s.cohort_size
"""


def daily_market_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and known market: purchases, buyers, revenue (cancelled and
    returned excluded) and accounts that signed up that day."""
    t = tables(spark, base_dir)
    # markets is a fixed dimension of a few dozen rows.
    markets = F.broadcast(t.markets.select("market_id", "market_name"))
    p = purchases_once(t).join(markets, "market_id")
    revenue = F.when(~norm_code("status").isin(NON_REVENUE_STATES), F.col("total_amount"))
    daily = p.groupBy(utc_date("placed_ts").alias("day"), "market_id", "market_name").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("account_id").alias("n_buyers"),
        F.coalesce(F.sum(revenue), F.lit(0)).cast(MONEY).alias("revenue"))
    signups = t.accounts.where(F.col("market_id").isNotNull()).groupBy(
        utc_date("signup_ts").alias("day"), "market_id").agg(F.count(F.lit(1)).alias("n_signups"))
    out = daily.join(signups, ["day", "market_id"], "left")
    return out.select("day", "market_id", "market_name", "n_purchases", "n_buyers", "revenue",
                      F.coalesce("n_signups", F.lit(0).cast("bigint")).alias("n_signups"))


DAILY_MARKET_KPIS_SQL = """
WITH p AS (SELECT CAST(timezone('UTC', placed_ts) AS DATE) AS day, market_id, account_id, total_amount,
                  lower(trim(status, E' \\t\\n\\r')) AS status
           FROM (SELECT DISTINCT * FROM purchases)),
d AS (SELECT p.day, p.market_id, m.market_name, COUNT(*)::BIGINT AS n_purchases,
             COUNT(DISTINCT p.account_id)::BIGINT AS n_buyers,
             COALESCE(SUM(p.total_amount) FILTER (WHERE p.status NOT IN ('cancelled', 'returned')), 0)::DECIMAL(18,2) AS revenue
      FROM p JOIN markets m ON p.market_id = m.market_id GROUP BY 1, 2, 3),
s AS (SELECT CAST(timezone('UTC', signup_ts) AS DATE) AS day, market_id, COUNT(*) AS n
      FROM accounts WHERE market_id IS NOT NULL GROUP BY 1, 2)
SELECT d.*, COALESCE(s.n, 0)::BIGINT AS n_signups
FROM d LEFT JOIN s ON d.day = s.day AND d.market_id = s.market_id
"""


def account_rfm(spark: SparkSession, base_dir: str, reference: str = RFM_REFERENCE) -> DataFrame:
    """Recency, frequency and monetary value per buying account with 1-5 scores.

    A score is 1 + floor(5 * W / N), W the number of accounts strictly worse on
    that measure and N the number of accounts.  W is computed from the
    distribution of distinct values (a running count over values), not by
    sorting all accounts in one task; N is a scalar subquery.
    """
    p = purchases_once(tables(spark, base_dir)).where(norm_code("status") != "cancelled")
    ref = F.lit(reference).cast("timestamp")
    per = p.groupBy("account_id").agg(
        F.max("placed_ts").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast(MONEY).alias("monetary"))
    per = per.withColumn("recency_days", F.floor(
        (F.unix_micros(ref) - F.unix_micros("_last")) / F.lit(86_400_000_000)).cast("int"))
    n = per.select(F.count(F.lit(1))).scalar()

    def score(w):
        return (F.floor(F.lit(RFM_CLASSES) * w / n) + 1).cast("int")

    # The three measures as rows, larger being better, so that one pass ranks all.
    measures = F.array(*[F.struct(F.lit(k).alias("measure"), F.col(c).cast(MONEY).alias("v"))
                         for k, c in enumerate(("recency_days", "frequency", "monetary"))])
    better = F.when(F.col("m.measure") == 0, -F.col("m.v")).otherwise(F.col("m.v")).cast(MONEY)
    rows = per.withColumn("m", F.explode(measures)).select(
        "account_id", "recency_days", "frequency", "monetary", "m.measure", better.alias("v"))
    worse = count_strictly_below(rows.select("measure", "v"), "v", F.floor(F.col("v") / 10), keys=["measure"])
    scored = rows.join(worse, ["measure", "v"]).withColumn("score", score(F.col("n_below")))
    return scored.groupBy("account_id", "recency_days", "frequency", "monetary").agg(
        *[F.max(F.when(F.col("measure") == k, F.col("score"))).alias(name)
          for k, name in enumerate(("r_score", "f_score", "m_score"))])


ACCOUNT_RFM_SQL = """
WITH a AS (
  SELECT account_id,
         floor((epoch_us(TIMESTAMPTZ '2026-04-05 00:00:00+00') - epoch_us(MAX(placed_ts))) / 86400000000)::INTEGER AS recency_days,
         COUNT(*)::BIGINT AS frequency, SUM(total_amount)::DECIMAL(18,2) AS monetary
  FROM (SELECT DISTINCT * FROM purchases)
  WHERE lower(trim(status, E' \\t\\n\\r')) <> 'cancelled' GROUP BY account_id),
n AS (SELECT COUNT(*) AS n FROM a)
SELECT account_id, recency_days, frequency, monetary,
       (1 + floor(5 * (SELECT COUNT(*) FROM a b WHERE b.recency_days > a.recency_days) / n.n))::INTEGER AS r_score,
       (1 + floor(5 * (SELECT COUNT(*) FROM a b WHERE b.frequency < a.frequency) / n.n))::INTEGER AS f_score,
       (1 + floor(5 * (SELECT COUNT(*) FROM a b WHERE b.monetary < a.monetary) / n.n))::INTEGER AS m_score
FROM a, n
"""


def shared_email_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email addresses used by two or more accounts once trimmed and
    lower-cased, for account-merge review: how many accounts, the smallest and
    largest account_id and how many markets they span."""
    acc = tables(spark, base_dir).accounts.where(F.col("email").isNotNull())
    groups = acc.groupBy(norm_code("email").alias("email_key")).agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.min("account_id").alias("first_account_id"),
        F.max("account_id").alias("last_account_id"),
        F.count_distinct("market_id").alias("n_markets"))
    return groups.where(F.col("n_accounts") >= 2)


SHARED_EMAIL_ACCOUNTS_SQL = """
SELECT lower(trim(email, E' \\t\\n\\r')) AS email_key, COUNT(*)::BIGINT AS n_accounts,
       MIN(account_id) AS first_account_id, MAX(account_id) AS last_account_id,
       COUNT(DISTINCT market_id)::BIGINT AS n_markets
FROM accounts WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""


def coupon_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases with and without a coupon per market, currency and UTC month:
    count, buyers, exact revenue and exact mean amount, so the effect of coupons
    on basket size can be read side by side.  Cancelled and returned purchases do
    not count; a blank coupon code counts as none."""
    p = purchases_once(tables(spark, base_dir)).where(~norm_code("status").isin(NON_REVENUE_STATES))
    has_coupon = F.coalesce(F.length(strip_edges("coupon_code")) > 0, F.lit(False))
    return p.groupBy("market_id", "currency", month_start("placed_ts").alias("month"),
                     has_coupon.alias("with_coupon")).agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("account_id").alias("n_buyers"),
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.round(F.sum("total_amount") / F.count(F.lit(1)), 2).cast(MONEY).alias("mean_amount"))


COUPON_UPLIFT_SQL = """
SELECT market_id, currency, CAST(date_trunc('month', timezone('UTC', placed_ts)) AS DATE) AS month,
       COALESCE(length(trim(coupon_code, E' \\t\\n\\r')) > 0, false) AS with_coupon,
       COUNT(*)::BIGINT AS n_purchases, COUNT(DISTINCT account_id)::BIGINT AS n_buyers,
       SUM(total_amount)::DECIMAL(18,2) AS revenue,
       -- SUM / COUNT rounded half up to cents, in exact integer arithmetic
       (sign(SUM(total_amount)) * ((2 * abs((SUM(total_amount) * 100)::HUGEINT) + COUNT(*))
        // (2 * COUNT(*))) / 100)::DECIMAL(18,2) AS mean_amount
FROM (SELECT DISTINCT * FROM purchases)
WHERE lower(trim(status, E' \\t\\n\\r')) NOT IN ('cancelled', 'returned')
GROUP BY 1, 2, 3, 4
"""


def cohort_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative revenue of each signup-month cohort by months since signup, per
    currency.

    Revenue is the exact sum of total_amount of the cohort's purchases
    (repeated deliveries once, cancelled and returned excluded) in each month
    relative to signup (negative when a purchase predates the recorded
    signup).  cumulative_revenue runs over the cohort's months in order and
    revenue_per_account divides it by the cohort size.  The running sum is a
    window over one row per cohort, currency and month, whatever the number of
    purchases.
    """
    from pyspark.sql import Window

    t = tables(spark, base_dir)
    acc = t.accounts.select("account_id", month_start("signup_ts").alias("cohort_month"),
                            month_index("signup_ts").alias("_m0"))
    sizes = acc.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    p = purchases_once(t).where(~norm_code("status").isin(NON_REVENUE_STATES)).select(
        "account_id", "currency", "total_amount", month_index("placed_ts").alias("_m"))
    monthly = p.join(acc, "account_id").groupBy(
        "cohort_month", "currency", (F.col("_m") - F.col("_m0")).cast("int").alias("months_since")).agg(
        F.sum("total_amount").alias("_rev"))
    w = Window.partitionBy("cohort_month", "currency").orderBy("months_since").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = monthly.join(sizes, "cohort_month").withColumn("_cum", F.sum("_rev").over(w))
    return out.select(
        "cohort_month", "currency", "months_since", "cohort_size",
        F.col("_rev").cast(MONEY).alias("revenue"),
        F.col("_cum").cast(MONEY).alias("cumulative_revenue"),
        F.round(F.col("_cum") / F.col("cohort_size"), 2).cast(MONEY).alias("revenue_per_account"))


COHORT_LIFETIME_VALUE_SQL = """
WITH a AS (SELECT account_id, CAST(date_trunc('month', timezone('UTC', signup_ts)) AS DATE) AS cohort_month,
                  year(timezone('UTC', signup_ts)) * 12 + month(timezone('UTC', signup_ts)) AS m0
           FROM accounts),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM a GROUP BY 1),
m AS (SELECT a.cohort_month, p.currency,
             (year(timezone('UTC', p.placed_ts)) * 12 + month(timezone('UTC', p.placed_ts)) - a.m0)::INTEGER AS months_since,
             SUM(p.total_amount) AS rev
      FROM (SELECT DISTINCT * FROM purchases) p JOIN a ON p.account_id = a.account_id
      WHERE lower(trim(p.status, E' \\t\\n\\r')) NOT IN ('cancelled', 'returned')
      GROUP BY 1, 2, 3),
c AS (SELECT m.cohort_month, m.currency, m.months_since, s.cohort_size, m.rev,
             SUM(m.rev) OVER (PARTITION BY m.cohort_month, m.currency ORDER BY m.months_since
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM m JOIN s ON m.cohort_month = s.cohort_month)
SELECT cohort_month, currency, months_since, cohort_size::BIGINT AS cohort_size,
       rev::DECIMAL(18,2) AS revenue, cum::DECIMAL(18,2) AS cumulative_revenue,
       -- cum / cohort_size rounded half up to cents, in exact integer arithmetic
       (sign(cum) * ((2 * abs((cum * 100)::HUGEINT) + cohort_size) // (2 * cohort_size))
        / 100)::DECIMAL(18,2) AS revenue_per_account
FROM c
"""


def account_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that probably belong to one person or household: linked by the same
    e-mail address or by a device that few accounts use, directly or through others.

    All accounts of an address or device are linked to the smallest of them, so
    links grow with the accounts and not with their pairs.
    """
    t = tables(spark, base_dir)
    accounts = t.accounts.select("account_id", norm_code("email").alias("email"))
    emails = accounts.where("email <> ''").select(F.col("email").alias("mark"), "account_id")
    used = (t.activity.where("account_id IS NOT NULL").select("event_id", "account_id").distinct()
            .join(t.activity_devices.select("event_id", "device_id").where("device_id IS NOT NULL"), "event_id")
            .select("device_id", "account_id").distinct().join(accounts.select("account_id"), "account_id", "left_semi"))

    def links(marks: DataFrame, mark: str, most: int | None = None) -> DataFrame:
        shared = marks.groupBy(mark).agg(F.min("account_id").alias("b"), F.count("*").alias("n")).where("n > 1")
        if most:
            shared = shared.where(F.col("n") <= most)
        return marks.join(shared, mark).select(F.col("account_id").alias("a"), "b")

    found = components(links(emails, "mark").unionAll(links(used, "device_id", MOST_ACCOUNTS_OF_A_DEVICE)))
    sizes = found.groupBy("component").agg((F.count("*") + 1).alias("n_accounts"))
    members = found.select("id", "component").unionAll(sizes.select("component", "component"))
    return members.join(sizes, "component").select(
        F.col("id").alias("account_id"), F.col("component").alias("group_id"), "n_accounts")


ACCOUNT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT account_id, lower(trim(email, E' \\t\\n\\r\\f\\v')) AS mark FROM accounts WHERE email IS NOT NULL),
d AS (SELECT DISTINCT v.device_id, a.account_id FROM activity a JOIN activity_devices v USING (event_id)
      WHERE v.device_id IS NOT NULL AND a.account_id IN (SELECT account_id FROM accounts)),
few AS (SELECT device_id FROM d GROUP BY 1 HAVING COUNT(*) <= 10),
l AS (SELECT x.account_id AS a, y.account_id AS b FROM e x JOIN e y USING (mark) WHERE mark <> ''
      UNION SELECT x.account_id, y.account_id FROM d x JOIN d y USING (device_id) JOIN few USING (device_id)),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
g AS (SELECT a AS account_id, MIN(b) AS group_id, COUNT(DISTINCT b)::BIGINT AS n_accounts FROM r GROUP BY 1)
SELECT * FROM g WHERE n_accounts > 1
"""
