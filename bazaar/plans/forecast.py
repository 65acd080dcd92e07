"""Forecasts of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.text import norm_code
from bazaar.functions.timefmt import utc_date
from bazaar.plans.common import lines_once, purchases_once, tables

FIRST_DAY = "2026-03-22"
DAYS = 14
#: Two-week periods to learn the chance of buying again from.
PERIODS = 3
#: Every group of buyers counts as if it had so many more with the average chance.
PRIOR_BUYERS = 20
#: Weeks before the first day that a forecast looks back on.
WEEKS = 10


def category_sales_forecast(spark: SparkSession, base_dir: str, first_day: str = FIRST_DAY) -> DataFrame:
    """Units sold per product category for the two weeks from ``first_day`` on: as
    forecast from the days before, as sold, and as sold on the same weekday of the last week.

    The forecast is the median of the same weekday of the ten weeks before, days
    without sales being zero, so single bulk orders do not carry over.
    """
    t = tables(spark, base_dir)
    first = F.lit(first_day).cast("date")
    products = t.products.select("product_id", norm_code("category").alias("category"))
    sold = (lines_once(t).select("purchase_id", "product_id", "quantity")
            .join(purchases_once(t).select("purchase_id", utc_date("placed_ts").alias("day")), "purchase_id")
            .join(products, "product_id").groupBy("category", "day").agg(F.sum("quantity").alias("units")))
    # From here on there is one row for each category and day.
    sold = sold.withColumn("key", F.struct("category"))
    weekday = F.weekday("day").alias("weekday")
    past = (sold.where((F.col("day") < first) & (F.col("day") >= F.date_sub(first, 7 * WEEKS))).groupBy("key", weekday)
            .agg(F.collect_list("units").alias("units"),
                 F.max(F.when(F.col("day") >= F.date_sub(first, 7), F.col("units"))).alias("last_week")))
    days = F.explode(F.sequence(first, F.date_add(first, DAYS - 1))).alias("day")
    wanted = sold.where(F.col("day") < first).select("key").distinct().select("key", days).withColumn("weekday", F.weekday("day"))

    none = F.lit(0).cast("bigint")
    known = F.coalesce("past_units", F.array().cast("array<bigint>"))
    weeks = F.array_sort(F.concat(known, F.array_repeat(none, F.lit(WEEKS) - F.size(known))))
    median = (F.element_at(weeks, (WEEKS + 1) // 2) + F.element_at(weeks, WEEKS // 2 + 1)) / 2
    return (wanted.join(past.withColumnRenamed("units", "past_units"), ["key", "weekday"], "left")
            .join(sold.select("key", "day", "units"), ["key", "day"], "left")
            .select("key.category", "day", median.cast("double").alias("units_forecast"),
                    F.coalesce("units", none).alias("units_actual"), F.coalesce("last_week", none).alias("units_last_week")))


CATEGORY_SALES_FORECAST_SQL = """
WITH s AS (
  SELECT COALESCE(lower(trim(p.category, E' \\t\\n\\r')), '(null)') AS c, CAST(timezone('UTC', h.placed_ts) AS DATE) AS day,
         SUM(l.quantity) AS units
  FROM (SELECT DISTINCT * FROM purchase_lines) l JOIN (SELECT DISTINCT purchase_id, placed_ts FROM purchases) h USING (purchase_id)
  JOIN products p USING (product_id) GROUP BY 1, 2),
w AS (SELECT c, DATE '2026-03-22' + i::INTEGER AS day FROM (SELECT DISTINCT c FROM s WHERE day < DATE '2026-03-22'), range(14) r(i)),
h AS (SELECT w.c, w.day, k, COALESCE(s.units, 0) AS units
      FROM w, range(1, 11) r(k) LEFT JOIN s ON s.c = w.c
       AND s.day = w.day - (7 * (k + (w.day - DATE '2026-03-22') // 7))::INTEGER)
SELECT NULLIF(h.c, '(null)') AS category, h.day, median(h.units)::DOUBLE AS units_forecast,
       COALESCE(ANY_VALUE(s.units), 0)::BIGINT AS units_actual, (MAX(h.units) FILTER (WHERE k = 1))::BIGINT AS units_last_week
FROM h LEFT JOIN s ON s.c = h.c AND s.day = h.day GROUP BY h.c, h.day
"""


def repeat_purchase_forecast(spark: SparkSession, base_dir: str, first_day: str = FIRST_DAY) -> DataFrame:
    """For everyone who bought before ``first_day``: the chance of buying again within
    two weeks from then on, and whether they did.

    Buyers who bought about as often so far are one group.  Its chance is how often such
    buyers bought again in the three two-week periods before ``first_day``, drawn
    towards the average of all.
    """
    placed = purchases_once(tables(spark, base_dir).purchases.select("purchase_id", "account_id", "placed_ts"))
    back = F.explode(F.sequence(F.lit(0), F.lit(PERIODS))).alias("back")
    start = F.date_sub(F.lit(first_day).cast("date"), F.col("back") * DAYS).cast("timestamp")
    days = (F.unix_micros("placed_ts") - F.unix_micros(start)) / F.lit(86_400_000_000)  # after the period's start
    known = (placed.select("account_id", "placed_ts", back).select("account_id", "back", days.alias("days"))
             .groupBy("account_id", "back").agg(
                 F.count_if(F.col("days") < 0).alias("n"),
                 F.coalesce(F.max((F.col("days") >= 0) & (F.col("days") < DAYS)), F.lit(False)).alias("bought"))
             .where("n > 0"))
    # The first purchase of all starts the time in which everybody's are counted.
    begin = F.unix_micros(placed.select(F.min("placed_ts")).scalar())
    observed = (F.unix_micros(start) - begin) / F.lit(86_400_000_000)
    # Two groups for each doubling of the purchases a day.
    known = known.select("account_id", "back", "bought", F.floor(2 * F.log2(F.col("n") / observed)).alias("often"))
    past = known.where("back > 0").groupBy("often").agg(F.count("*").alias("n"), F.count_if("bought").alias("again"))
    average = past.select(F.coalesce(F.sum("again") / F.sum("n"), F.lit(0.5))).scalar()
    chance = (F.coalesce("again", F.lit(0)) + F.lit(PRIOR_BUYERS) * average) / (F.coalesce("n", F.lit(0)) + F.lit(PRIOR_BUYERS))
    return known.where("back = 0").join(past, "often", "left").select("account_id", chance.alias("chance"), "bought")
