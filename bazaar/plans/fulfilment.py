"""Reports over the status history of purchases: delivery, returns, backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.text import norm_code
from bazaar.functions.timefmt import utc_date
from bazaar.operators.ordered import neighbours, running_sums
from bazaar.plans.common import lines_once, purchases_once, tables

HOUR = 3_600_000_000  # microseconds
OPEN_STATES = ["placed", "paid", "shipped"]
FIRST_DAY, LAST_DAY = "2026-01-05", "2026-04-04"


def discrete_percentiles(df: DataFrame, keys: list[str], value: str, chunk: Column,
                         shares: dict[str, float]) -> DataFrame:
    """Per key the number ``n`` of values and, for each share, the smallest value that
    so large a part of them does not exceed.

    Runs over counts of distinct values, chunked by ``chunk``, which must not fall
    as ``value`` grows; so no task sorts or holds all values of a key.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy(F.struct(*keys).alias("_key")).agg(F.sum("_n").alias("n"))
    reached = running_sums(counts, keys, [value], chunk, {"_reached": F.col("_n")})
    joined = reached.withColumn("_key", F.struct(*keys)).drop(*keys).join(totals, "_key")
    return joined.groupBy("_key", "n").agg(
        *[F.min(F.when(F.col("_reached") >= F.lit(share) * F.col("n"), F.col(value))).alias(name)
          for name, share in shares.items()]).select("_key.*", "n", *shares)


def delivery_return_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long purchases take to arrive and to come back, per market and category.

    A purchase is delivered at its first such change since it was placed and
    returned at its first return since then.  It counts once in every category
    among its lines.  Lags are in hours; half or nine tenths of them are not
    longer than the p50 or p90.
    """
    t = tables(spark, base_dir)
    heads = purchases_once(t).select("purchase_id", "market_id", "placed_ts")
    changes = t.status_changes.select("purchase_id", norm_code("status").alias("status"), "changed_ts")
    delivered = (changes.where("status = 'delivered'").join(heads, "purchase_id").where("changed_ts >= placed_ts")
                 .groupBy("purchase_id", "market_id", "placed_ts").agg(F.min("changed_ts").alias("delivered_at")))
    returned = (changes.where("status = 'returned'").join(delivered, "purchase_id").where("changed_ts >= delivered_at")
                .groupBy("purchase_id").agg(F.min("changed_ts").alias("returned_at")))
    category = t.products.select("product_id", norm_code("category").alias("category"))
    lines = lines_once(t).select("purchase_id", "product_id").join(category, "product_id", "left").select(
        "purchase_id", "category").distinct()
    lags = F.explode(F.array(
        F.struct(F.lit("delivery").alias("kind"),
                 (F.unix_micros("delivered_at") - F.unix_micros("placed_ts")).alias("lag")),
        F.struct(F.lit("return").alias("kind"),
                 (F.unix_micros("returned_at") - F.unix_micros("delivered_at")).alias("lag")))).alias("_lag")
    rows = (delivered.join(returned, "purchase_id", "left").join(lines, "purchase_id", "left")
            .select("market_id", "category", lags).select("market_id", "category", "_lag.*").where("lag IS NOT NULL"))
    found = discrete_percentiles(rows, ["market_id", "category", "kind"], "lag", F.floor(F.col("lag") / HOUR),
                                 {"p50": 0.5, "p90": 0.9})

    def of(kind: str, column: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(column)))

    return found.groupBy("market_id", "category").agg(
        of("delivery", "n").alias("n_delivered"),
        (of("delivery", "p50") / HOUR).alias("delivery_hours_p50"),
        (of("delivery", "p90") / HOUR).alias("delivery_hours_p90"),
        F.coalesce(of("return", "n"), F.lit(0)).cast("bigint").alias("n_returned"),
        (of("return", "p50") / HOUR).alias("return_hours_p50"),
        (of("return", "p90") / HOUR).alias("return_hours_p90"))


DELIVERY_RETURN_LAGS_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, market_id, placed_ts FROM purchases),
c AS (SELECT purchase_id, lower(trim(status, E' \\t\\n\\r')) AS status, changed_ts FROM status_changes),
d AS (SELECT p.purchase_id, p.market_id, p.placed_ts, MIN(changed_ts) AS delivered_at
      FROM p JOIN c ON c.purchase_id = p.purchase_id AND status = 'delivered' AND changed_ts >= placed_ts GROUP BY 1, 2, 3),
r AS (SELECT d.purchase_id, MIN(changed_ts) AS returned_at
      FROM d JOIN c ON c.purchase_id = d.purchase_id AND status = 'returned' AND changed_ts >= delivered_at GROUP BY 1),
g AS (SELECT DISTINCT l.purchase_id, lower(trim(category, E' \\t\\n\\r')) AS category
      FROM purchase_lines l LEFT JOIN products USING (product_id)),
x AS (SELECT market_id, category, epoch_us(delivered_at) - epoch_us(placed_ts) AS dl,
             epoch_us(returned_at) - epoch_us(delivered_at) AS rl
      FROM d LEFT JOIN r USING (purchase_id) LEFT JOIN g USING (purchase_id))
SELECT market_id, category, COUNT(*)::BIGINT AS n_delivered,
       quantile_disc(dl, 0.5) / 3600000000 AS delivery_hours_p50, quantile_disc(dl, 0.9) / 3600000000 AS delivery_hours_p90,
       COUNT(rl)::BIGINT AS n_returned,
       quantile_disc(rl, 0.5) / 3600000000 AS return_hours_p50, quantile_disc(rl, 0.9) / 3600000000 AS return_hours_p90
FROM x GROUP BY 1, 2
"""


def purchase_backlog_daily(spark: SparkSession, base_dir: str, first_day: str = FIRST_DAY,
                           last_day: str = LAST_DAY) -> DataFrame:
    """Open purchases at the end of each UTC day per market and status, and since when
    the oldest of them has been in it.

    The last change of a day holds until the day of the purchase's next change.
    Purchases that enter and leave a status on the same days are counted together
    before their days are listed, so the list does not grow with the purchases.
    """
    t = tables(spark, base_dir)
    heads = purchases_once(t).select("purchase_id", "market_id")
    last = t.status_changes.groupBy("purchase_id", utc_date("changed_ts").alias("day")).agg(
        F.max(F.struct("changed_ts", "status_change_id", "status")).alias("last"))
    held = neighbours(last, "purchase_id", ["day"], F.trunc("day", "month"), leads={"next_day": (F.col("day"), 1)})
    start = F.greatest("day", F.lit(first_day).cast("date"))
    end = F.least(F.date_sub(F.coalesce("next_day", F.lit("9999-12-31").cast("date")), 1), F.lit(last_day).cast("date"))
    spans = (held.select("purchase_id", norm_code("last.status").alias("status"), "last.changed_ts",
                         start.alias("start"), end.alias("end"))
             .where(F.col("status").isin(OPEN_STATES) & (F.col("start") <= F.col("end"))).join(heads, "purchase_id")
             .groupBy("market_id", "status", "start", "end")
             .agg(F.count(F.lit(1)).alias("n"), F.min("changed_ts").alias("since")))
    return (spans.withColumn("day", F.explode(F.sequence("start", "end"))).groupBy("day", "market_id", "status")
            .agg(F.sum("n").alias("n_purchases"), F.min("since").alias("oldest_since")))


PURCHASE_BACKLOG_DAILY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-05', DATE '2026-04-05', INTERVAL 1 DAY) r(d)),
p AS (SELECT DISTINCT purchase_id, market_id FROM purchases),
s AS (SELECT day, c.purchase_id, arg_max(status, (changed_ts, status_change_id)) AS status, MAX(changed_ts) AS since
      FROM days JOIN status_changes c ON c.changed_ts < timezone('UTC', day + INTERVAL 1 DAY) GROUP BY 1, 2)
SELECT day, market_id, lower(trim(status, E' \\t\\n\\r')) AS status, COUNT(*)::BIGINT AS n_purchases, MIN(since) AS oldest_since
FROM s JOIN p USING (purchase_id)
WHERE lower(trim(status, E' \\t\\n\\r')) IN ('placed', 'paid', 'shipped') GROUP BY 1, 2, 3
"""
