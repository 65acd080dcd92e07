"""Reports over the raw client event feed (``activity``).

Most reports first reduce the feed to one row per event (the copy received
first, ``events_once``) and normalize the event type.  Reports that describe
the delivery itself (row counts, lateness) read the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.jsonprops import parse_props, variant_field
from bazaar.functions.jsontext import object_pairs
from bazaar.functions.text import norm_code
from bazaar.functions.timefmt import utc_date
from bazaar.operators.ordered import carry_last, running_sums, session_buckets
from bazaar.operators.sketches import approx_distinct, approx_quantiles
from bazaar.plans.common import events_once, purchases_once, tables

SESSION_GAP_SECONDS = 30 * 60


def _hour(c: str):
    return F.date_trunc("hour", F.col(c))


# DuckDB form of events_once, shared by the reference queries below.
_EVENTS_ONCE_SQL = """
ev AS (
  SELECT * EXCLUDE (rn, event_type), lower(trim(event_type, E' \\t\\n\\r')) AS event_type FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM activity)
  WHERE rn = 1)"""


def event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct events and distinct accounts per normalized event type."""
    a = tables(spark, base_dir).activity
    return a.groupBy(norm_code("event_type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event_id").alias("n_events"),
        F.count_distinct("account_id").alias("n_accounts"))


EVENT_TYPE_COUNTS_SQL = """
SELECT lower(trim(event_type, E' \\t\\n\\r')) AS event_type, COUNT(*)::BIGINT AS n_rows,
       COUNT(DISTINCT event_id)::BIGINT AS n_events, COUNT(DISTINCT account_id)::BIGINT AS n_accounts
FROM activity GROUP BY 1
"""


def daily_active_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct accounts and events per UTC day of event time (late rows count on
    their event day)."""
    a = tables(spark, base_dir).activity.where(F.col("event_ts").isNotNull())
    return a.groupBy(utc_date("event_ts").alias("day")).agg(
        F.count_distinct("account_id").alias("n_accounts"),
        F.count_distinct("event_id").alias("n_events"))


DAILY_ACTIVE_ACCOUNTS_SQL = """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day,
       COUNT(DISTINCT account_id)::BIGINT AS n_accounts, COUNT(DISTINCT event_id)::BIGINT AS n_events
FROM activity WHERE event_ts IS NOT NULL GROUP BY 1
"""


def approx_daily_active_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and sketch-estimated distinct accounts per UTC day of event time.

    The per-day HLL sketches are small and mergeable, so the same plan serves
    the full event history.
    """
    a = tables(spark, base_dir).activity.where(F.col("event_ts").isNotNull())
    return a.groupBy(utc_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), approx_distinct("account_id").alias("approx_accounts"))


def approx_users_by_event_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and sketch-estimated distinct accounts per normalized event type."""
    a = tables(spark, base_dir).activity
    return a.groupBy(norm_code("event_type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("n_rows"), approx_distinct("account_id").alias("approx_accounts"))


def approx_median_value_by_event_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of money values per event type."""
    a = tables(spark, base_dir).activity
    ev = a.where(F.col("value").isNotNull()).dropDuplicates(["event_id"])
    q = approx_quantiles("value", [0.5, 0.9])
    return ev.groupBy(norm_code("event_type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("_q")).select(
        "event_type", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per arrival day and delay bucket (received minus event time)."""
    a = tables(spark, base_dir).activity
    delay = F.unix_micros("received_ts") - F.unix_micros("event_ts")
    minute = 60 * 1_000_000
    bucket = (F.when(F.col("event_ts").isNull(), "no_event_ts")
              .when(delay < 0, "ahead")
              .when(delay < minute, "lt_1m")
              .when(delay < 60 * minute, "lt_1h")
              .when(delay < 24 * 60 * minute, "lt_1d")
              .otherwise("ge_1d"))
    return a.groupBy(utc_date("received_ts").alias("day"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"))


LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(timezone('UTC', received_ts) AS DATE) AS day,
       CASE WHEN event_ts IS NULL THEN 'no_event_ts'
            WHEN epoch_us(received_ts) - epoch_us(event_ts) < 0 THEN 'ahead'
            WHEN epoch_us(received_ts) - epoch_us(event_ts) < 60000000 THEN 'lt_1m'
            WHEN epoch_us(received_ts) - epoch_us(event_ts) < 3600000000 THEN 'lt_1h'
            WHEN epoch_us(received_ts) - epoch_us(event_ts) < 86400000000 THEN 'lt_1d'
            ELSE 'ge_1d' END AS bucket,
       COUNT(*)::BIGINT AS n_rows
FROM activity GROUP BY 1, 2
"""


def funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily reach of view, add-to-cart and purchase, and view-to-purchase conversion.

    Two aggregation levels: (day, account) then day, both combined map-side, so
    an account with a huge share of events adds no skew.
    """
    ev = events_once(tables(spark, base_dir), "account_id", "event_ts", "event_type").where(
        F.col("account_id").isNotNull() & F.col("event_ts").isNotNull())
    t = F.col("event_type")
    per_acc = ev.groupBy(utc_date("event_ts").alias("day"), "account_id").agg(
        F.min(F.when(t == "view", F.col("event_ts"))).alias("_first_view"),
        F.max(F.when(t == "purchase", F.col("event_ts"))).alias("_last_buy"),
        F.bool_or(t == "add_to_cart").alias("_cart"))
    out = per_acc.groupBy("day").agg(
        F.count_if(F.col("_first_view").isNotNull()).alias("n_viewers"),
        F.count_if(F.col("_cart")).alias("n_carters"),
        F.count_if(F.col("_last_buy").isNotNull()).alias("n_buyers"),
        F.count_if(F.col("_first_view") <= F.col("_last_buy")).alias("n_converted"))
    return out.withColumn("conversion", F.when(
        F.col("n_viewers") > 0, F.col("n_converted") / F.col("n_viewers")))


FUNNEL_DAILY_SQL = f"""
WITH {_EVENTS_ONCE_SQL},
pa AS (
  SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, account_id,
         MIN(CASE WHEN event_type = 'view' THEN event_ts END) AS fv,
         MAX(CASE WHEN event_type = 'purchase' THEN event_ts END) AS lb,
         bool_or(event_type = 'add_to_cart') AS cart
  FROM ev WHERE account_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2)
SELECT day, COUNT(fv)::BIGINT AS n_viewers, COUNT(*) FILTER (WHERE cart)::BIGINT AS n_carters,
       COUNT(lb)::BIGINT AS n_buyers, COUNT(*) FILTER (WHERE fv <= lb)::BIGINT AS n_converted,
       CASE WHEN COUNT(fv) > 0 THEN (COUNT(*) FILTER (WHERE fv <= lb))::DOUBLE / COUNT(fv) END AS conversion
FROM pa GROUP BY day
"""


def _session_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = events_once(tables(spark, base_dir), "account_id", "event_ts", "event_type").where(
        F.col("account_id").isNotNull() & F.col("event_ts").isNotNull())
    return session_buckets(ev, "account_id", "event_ts", SESSION_GAP_SECONDS,
                           {"_buy": F.bool_or(F.col("event_type") == "purchase")})


def activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-account sessions: a new session after 30 idle minutes or more.

    Sessions come from gap-wide time buckets (see ``session_buckets``): only
    aggregates and a window over each account's buckets, so an account with a
    huge share of events is still summed map-side across many tasks.
    """
    per = _session_buckets(spark, base_dir)
    return per.groupBy("account_id", "session_index").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_n").cast("bigint").alias("n_events"))


_SESSIONS_SQL = """
s1 AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                  OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) >= 1800000000
                 THEN 1 ELSE 0 END AS st
  FROM ev WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY event_ts, event_id)),
s2 AS (
  SELECT *, SUM(st) OVER (PARTITION BY account_id ORDER BY event_ts, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index
  FROM s1)"""

ACTIVITY_SESSIONS_SQL = f"""
WITH {_EVENTS_ONCE_SQL}, {_SESSIONS_SQL}
SELECT account_id, session_index::INTEGER AS session_index, MIN(event_ts) AS session_start,
       MAX(event_ts) AS session_end, COUNT(*)::BIGINT AS n_events
FROM s2 GROUP BY account_id, session_index
"""


def session_stats_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily session count, accounts, mean events and seconds per session, and
    sessions holding a purchase; a session counts on the day it starts."""
    per = _session_buckets(spark, base_dir)
    sessions = per.groupBy("account_id", "session_index").agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end"),
        F.sum("_n").alias("_n"), F.bool_or("_buy").alias("_buy"))
    micros = F.unix_micros("_end") - F.unix_micros("_start")
    # Means from exact integer sums, so the result does not depend on the
    # order in which partial sums are combined.
    out = sessions.groupBy(utc_date("_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_distinct("account_id").alias("n_accounts"),
        F.sum("_n").alias("_events"),
        F.sum(micros).alias("_micros"),
        F.count_if("_buy").alias("n_with_purchase"))
    return out.select(
        "day", "n_sessions", "n_accounts",
        (F.col("_events") / F.col("n_sessions")).alias("avg_events"),
        (F.col("_micros") / F.col("n_sessions") / F.lit(1_000_000.0)).alias("avg_seconds"),
        "n_with_purchase")


SESSION_STATS_DAILY_SQL = f"""
WITH {_EVENTS_ONCE_SQL}, {_SESSIONS_SQL},
ss AS (SELECT account_id, session_index, MIN(event_ts) AS s, MAX(event_ts) AS e, COUNT(*) AS n,
              bool_or(event_type = 'purchase') AS buy FROM s2 GROUP BY 1, 2)
SELECT CAST(timezone('UTC', s) AS DATE) AS day, COUNT(*)::BIGINT AS n_sessions,
       COUNT(DISTINCT account_id)::BIGINT AS n_accounts, AVG(n)::DOUBLE AS avg_events,
       SUM(epoch_us(e) - epoch_us(s))::DOUBLE / COUNT(*) / 1000000.0 AS avg_seconds,
       COUNT(*) FILTER (WHERE buy)::BIGINT AS n_with_purchase
FROM ss GROUP BY 1
"""


def hourly_activity_local_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and accounts by ISO weekday and hour of the account's market local time."""
    t = tables(spark, base_dir)
    # Offsets are whole minutes, so an account's events of a minute stay together.
    # Counting them first keeps the join small however busy an account is.
    ev = (events_once(t, "account_id", "event_ts")
          .where(F.col("event_ts").isNotNull() & F.col("account_id").isNotNull())
          .groupBy("account_id", F.date_trunc("minute", "event_ts").alias("event_ts"))
          .agg(F.count(F.lit(1)).alias("_n")))
    acc = t.accounts.where(F.col("market_id").isNotNull()).select("account_id", "market_id")
    markets = F.broadcast(t.markets.select("market_id", "utc_offset_min"))
    joined = ev.join(acc, "account_id").join(markets, "market_id")
    local = F.timestamp_micros(F.unix_micros("event_ts")
                               + F.col("utc_offset_min").cast("bigint") * 60_000_000)
    iso_weekday = F.pmod(F.dayofweek(local) + 5, 7) + 1
    return joined.groupBy(iso_weekday.cast("int").alias("weekday"),
                          F.hour(local).cast("int").alias("hour")).agg(
        F.sum("_n").alias("n_events"), F.count_distinct("account_id").alias("n_accounts"))


HOURLY_ACTIVITY_LOCAL_TIME_SQL = f"""
WITH {_EVENTS_ONCE_SQL},
j AS (SELECT ev.account_id, timezone('UTC', ev.event_ts) + m.utc_offset_min * INTERVAL 1 MINUTE AS lt
      FROM ev JOIN accounts a ON ev.account_id = a.account_id
      JOIN markets m ON a.market_id = m.market_id WHERE ev.event_ts IS NOT NULL)
SELECT isodow(lt)::INTEGER AS weekday, hour(lt)::INTEGER AS hour, COUNT(*)::BIGINT AS n_events,
       COUNT(DISTINCT account_id)::BIGINT AS n_accounts
FROM j GROUP BY 1, 2
"""


def clicks_before_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each purchase event, the account's views and clicks in the hour before it.

    Counted without pairing purchases with events: each purchase contributes two
    probe rows (at its instant and one hour earlier) to the account's ordered
    stream of views and clicks.  A running count read at a probe is the number
    of views (clicks) strictly before that instant, so the count inside
    [t - 1h, t) is the difference of the two probes.  Probes sort before events
    at the same instant.
    """
    ev = events_once(tables(spark, base_dir), "account_id", "event_ts", "event_type").where(
        F.col("account_id").isNotNull() & F.col("event_ts").isNotNull())
    buys = ev.where(F.col("event_type") == "purchase").select("event_id", "account_id", "event_ts")
    data = ev.where(F.col("event_type").isin("view", "click")).select(
        "account_id", F.col("event_ts").alias("_t"), F.lit(1).alias("_kind"),
        F.col("event_id").alias("_id"), F.lit(0).alias("_side"),
        (F.col("event_type") == "view").cast("bigint").alias("_v"),
        (F.col("event_type") == "click").cast("bigint").alias("_c"))
    probe_cols = ["account_id", "_kind", "_id", "_side", "_v", "_c"]
    upper = buys.select(F.col("event_ts").alias("_t"), F.lit(0).alias("_kind"),
                        F.col("event_id").alias("_id"), F.lit(1).alias("_side"),
                        F.lit(0).cast("bigint").alias("_v"), F.lit(0).cast("bigint").alias("_c"),
                        "account_id")
    lower = upper.withColumn("_t", F.col("_t") - F.expr("INTERVAL 1 HOUR")).withColumn("_side", F.lit(-1))
    stream = data.unionByName(upper.select("_t", *probe_cols)).unionByName(lower.select("_t", *probe_cols))
    counted = running_sums(stream, "account_id", ["_t", "_kind", "_id", "_side"], _hour("_t"),
                           {"_views": F.col("_v"), "_clicks": F.col("_c")})
    probes = counted.where(F.col("_kind") == 0).groupBy(F.col("_id").alias("event_id")).agg(
        F.sum(F.col("_side") * F.col("_views")).alias("n_views"),
        F.sum(F.col("_side") * F.col("_clicks")).alias("n_clicks"))
    return buys.join(probes, "event_id").select(
        "event_id", "account_id", "event_ts",
        F.col("n_views").cast("bigint").alias("n_views"),
        F.col("n_clicks").cast("bigint").alias("n_clicks"))


CLICKS_BEFORE_PURCHASE_SQL = f"""
WITH {_EVENTS_ONCE_SQL},
e AS (SELECT * FROM ev WHERE account_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT p.event_id, p.account_id, p.event_ts,
       COUNT(v.event_id) FILTER (WHERE v.event_type = 'view')::BIGINT AS n_views,
       COUNT(v.event_id) FILTER (WHERE v.event_type = 'click')::BIGINT AS n_clicks
FROM e p LEFT JOIN e v ON v.account_id = p.account_id AND v.event_type IN ('view', 'click')
 AND v.event_ts >= p.event_ts - INTERVAL 1 HOUR AND v.event_ts < p.event_ts
WHERE p.event_type = 'purchase'
GROUP BY p.event_id, p.account_id, p.event_ts
"""


def latest_view_before_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each purchase event, the account's latest view at or before it (a
    backward as-of join).  Views sort before purchases at the same instant and
    by event_id among themselves, so the carried view is the latest one with
    the largest event_id."""
    ev = events_once(tables(spark, base_dir), "account_id", "event_ts", "event_type",
                     "product_id").where(F.col("account_id").isNotNull() & F.col("event_ts").isNotNull())
    views = ev.where(F.col("event_type") == "view").select(
        "account_id", F.col("event_ts").alias("_t"), F.lit(0).alias("_kind"),
        F.col("event_id").alias("_id"),
        F.struct(F.col("event_id").alias("view_event_id"), F.col("event_ts").alias("view_ts"),
                 F.col("product_id").alias("view_product_id")).alias("_view"))
    buys = ev.where(F.col("event_type") == "purchase").select(
        "account_id", F.col("event_ts").alias("_t"), F.lit(1).alias("_kind"),
        F.col("event_id").alias("_id"), F.lit(None).cast(views.schema["_view"].dataType).alias("_view"))
    carried = carry_last(views.unionByName(buys), "account_id", ["_t", "_kind", "_id"],
                         _hour("_t"), F.col("_view"), "_match")
    return carried.where(F.col("_kind") == 1).select(
        F.col("_id").alias("event_id"), "account_id", F.col("_t").alias("event_ts"),
        F.col("_match.view_event_id").alias("view_event_id"),
        F.col("_match.view_ts").alias("view_ts"),
        F.col("_match.view_product_id").alias("view_product_id"))


LATEST_VIEW_BEFORE_PURCHASE_SQL = f"""
WITH {_EVENTS_ONCE_SQL},
e AS (SELECT * FROM ev WHERE account_id IS NOT NULL AND event_ts IS NOT NULL),
m AS (
  SELECT p.event_id, p.account_id, p.event_ts, v.event_id AS view_event_id, v.event_ts AS view_ts,
         v.product_id AS view_product_id,
         row_number() OVER (PARTITION BY p.event_id ORDER BY v.event_ts DESC NULLS LAST,
                            v.event_id DESC NULLS LAST) AS rn
  FROM e p LEFT JOIN e v ON v.account_id = p.account_id AND v.event_type = 'view'
   AND v.event_ts <= p.event_ts
  WHERE p.event_type = 'purchase')
SELECT event_id, account_id, event_ts, view_event_id, view_ts, view_product_id FROM m WHERE rn = 1
"""


def account_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account seen in events: first/last event time, events, purchase events,
    distinct products, and its recorded purchases and their exact total."""
    t = tables(spark, base_dir)
    ev = events_once(t, "account_id", "event_ts", "event_type", "product_id").where(
        F.col("account_id").isNotNull())
    behaviour = ev.groupBy("account_id").agg(
        F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == "purchase").alias("n_purchase_events"),
        F.count_distinct("product_id").alias("n_products"))
    bought = purchases_once(t).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("total_amount").cast("decimal(18,2)").alias("purchases_amount"))
    out = behaviour.join(bought, "account_id", "left")
    return out.select("account_id", "first_seen", "last_seen", "n_events", "n_purchase_events",
                      "n_products", F.coalesce("n_purchases", F.lit(0).cast("bigint")).alias("n_purchases"),
                      "purchases_amount")


ACCOUNT_ACTIVITY_SUMMARY_SQL = f"""
WITH {_EVENTS_ONCE_SQL},
b AS (SELECT account_id, MIN(event_ts) AS first_seen, MAX(event_ts) AS last_seen,
             COUNT(*)::BIGINT AS n_events,
             COUNT(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS n_purchase_events,
             COUNT(DISTINCT product_id)::BIGINT AS n_products
      FROM ev WHERE account_id IS NOT NULL GROUP BY 1),
p AS (SELECT account_id, COUNT(*)::BIGINT AS n, SUM(total_amount)::DECIMAL(18,2) AS amt
      FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1)
SELECT b.*, COALESCE(p.n, 0)::BIGINT AS n_purchases, p.amt AS purchases_amount
FROM b LEFT JOIN p ON b.account_id = p.account_id
"""


def activity_props_keyvalues(spark: SparkSession, base_dir: str) -> DataFrame:
    """One (key, value) row per top-level key of each event's JSON properties.

    Strings give their unescaped content, JSON null gives null, numbers their
    text as written, objects and arrays their compact JSON text.  Properties
    that are not a valid JSON object give no rows.
    """
    ev = events_once(tables(spark, base_dir), "props").where(F.col("props").isNotNull())
    kv = ev.select("event_id", F.explode(object_pairs("props")).alias("_kv"))
    return kv.select("event_id", F.col("_kv.key").alias("key"), F.col("_kv.value").alias("value"))


def activity_props_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event properties as typed columns; props_valid flags JSON objects.

    A value that is absent, JSON null, or not of the column's type is null.
    """
    ev = events_once(tables(spark, base_dir), "event_type", "props").select(
        "event_id", "event_type", parse_props("props").alias("_v"))
    v = F.col("_v")

    def text(path):
        return F.when(F.schema_of_variant(F.variant_get(v, path, "variant")) == "STRING",
                      variant_field(v, path, "string"))

    def number(path, type_name, integral):
        raw = F.try_variant_get(v, path, "variant")
        kind = F.schema_of_variant(raw)
        ok = kind.startswith("BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE") \
            | kind.startswith("INT") | kind.startswith("SMALLINT") | kind.startswith("TINYINT") \
            | (kind == "FLOAT")
        if integral:
            exact = F.try_variant_get(raw, "$", "decimal(38,18)")
            ok = ok & (exact == F.floor(exact))
        return F.when(ok, variant_field(v, path, type_name))

    def boolean(path):
        return F.when(F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "BOOLEAN",
                      variant_field(v, path, "boolean"))

    return ev.select(
        "event_id", "event_type", v.isNotNull().alias("props_valid"),
        text("$.page").alias("page"), text("$.ref").alias("ref"),
        number("$.dwell_ms", "bigint", True).alias("dwell_ms"),
        text("$.q").alias("q"),
        number("$.results", "int", True).alias("results"),
        number("$.qty", "int", True).alias("qty"),
        number("$.price", "double", False).alias("price"),
        number("$.amount", "double", False).alias("amount"),
        text("$.coupon").alias("coupon"),
        text("$.code").alias("error_code"),
        boolean("$.retry").alias("retry"),
        text("$.ctx.ab").alias("ab"))


def delivery_quality_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery defects per platform and app version, to find faulty clients:
    rows, exact repeats, redeliveries (a later copy of an event already
    received), rows arriving an hour or more after their event time, rows
    whose event time is ahead of the collector, rows without event time, and
    rows whose properties are not a JSON object."""
    from bazaar.functions.jsonprops import is_json_object

    a = tables(spark, base_dir).activity
    hour = 3_600_000_000
    delay = F.unix_micros("received_ts") - F.unix_micros("event_ts")
    # Copies are keyed by (event_id, received_ts); later deliveries of an
    # event are redeliveries.
    deliveries = a.groupBy("platform", "app_version", "event_id", "received_ts").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_if(delay >= hour).alias("_late"),
        F.count_if(delay < 0).alias("_ahead"),
        F.count_if(F.col("event_ts").isNull()).alias("_no_ts"),
        F.count_if(F.col("props").isNotNull() & ~is_json_object("props")).alias("_bad_props"))
    first = a.groupBy("event_id").agg(F.min("received_ts").alias("_first"))
    marked = deliveries.join(first, "event_id")
    return marked.groupBy("platform", "app_version").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("n_repeats"),
        F.count_if(F.col("received_ts") > F.col("_first")).alias("n_redeliveries"),
        F.sum("_late").cast("bigint").alias("n_late_1h"),
        F.sum("_ahead").cast("bigint").alias("n_ahead"),
        F.sum("_no_ts").cast("bigint").alias("n_no_event_ts"),
        F.sum("_bad_props").cast("bigint").alias("n_bad_props"))


DELIVERY_QUALITY_BY_CLIENT_SQL = """
WITH f AS (SELECT event_id, MIN(received_ts) AS first_received FROM activity GROUP BY 1),
d AS (SELECT platform, app_version, event_id, received_ts, COUNT(*) AS copies,
             COUNT(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) >= 3600000000) AS late,
             COUNT(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) < 0) AS ahead,
             COUNT(*) FILTER (WHERE event_ts IS NULL) AS no_ts,
             COUNT(*) FILTER (WHERE props IS NOT NULL AND NOT (CASE WHEN json_valid(props)
                              THEN json_type(props) = 'OBJECT' ELSE false END)) AS bad_props
      FROM activity GROUP BY 1, 2, 3, 4)
SELECT platform, app_version, SUM(copies)::BIGINT AS n_rows, SUM(copies - 1)::BIGINT AS n_repeats,
       COUNT(*) FILTER (WHERE d.received_ts > f.first_received)::BIGINT AS n_redeliveries,
       SUM(late)::BIGINT AS n_late_1h, SUM(ahead)::BIGINT AS n_ahead,
       SUM(no_ts)::BIGINT AS n_no_event_ts, SUM(bad_props)::BIGINT AS n_bad_props
FROM d JOIN f USING (event_id) GROUP BY 1, 2
"""


ACTIVITY_PROPS_TYPED_SQL = f"""
WITH {_EVENTS_ONCE_SQL},
o AS (SELECT event_id, event_type,
             CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN props::JSON END AS p FROM ev)
SELECT event_id, event_type, p IS NOT NULL AS props_valid,
  CASE WHEN json_type(p, '$.page') = 'VARCHAR' THEN p->>'$.page' END AS page,
  CASE WHEN json_type(p, '$.ref') = 'VARCHAR' THEN p->>'$.ref' END AS ref,
  CASE WHEN json_type(p, '$.dwell_ms') IN ('UBIGINT', 'BIGINT') THEN (p->>'$.dwell_ms')::BIGINT END AS dwell_ms,
  CASE WHEN json_type(p, '$.q') = 'VARCHAR' THEN p->>'$.q' END AS q,
  CASE WHEN json_type(p, '$.results') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(p->>'$.results' AS INTEGER) END AS results,
  CASE WHEN json_type(p, '$.qty') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(p->>'$.qty' AS INTEGER) END AS qty,
  CASE WHEN json_type(p, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (p->>'$.price')::DOUBLE END AS price,
  CASE WHEN json_type(p, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (p->>'$.amount')::DOUBLE END AS amount,
  CASE WHEN json_type(p, '$.coupon') = 'VARCHAR' THEN p->>'$.coupon' END AS coupon,
  CASE WHEN json_type(p, '$.code') = 'VARCHAR' THEN p->>'$.code' END AS error_code,
  CASE WHEN json_type(p, '$.retry') = 'BOOLEAN' THEN (p->>'$.retry')::BOOLEAN END AS retry,
  CASE WHEN json_type(p, '$.ctx.ab') = 'VARCHAR' THEN p->>'$.ctx.ab' END AS ab
FROM o
"""


def product_view_conversion(spark: SparkSession, base_dir: str, hours: int = 24) -> DataFrame:
    """Per product: accounts that viewed it, and accounts that bought it within
    ``hours`` of one of their views (purchase at or after the view instant and
    before view + hours), with the share converted.

    Counted without pairing views and purchases: each view adds two probes (at
    the view and ``hours`` later) to the (account, product) stream of purchase
    events; the difference of the running purchase counts at the two probes
    is the number of purchases inside the window.  Probes sort before
    purchases at the same instant.
    """
    ev = events_once(tables(spark, base_dir), "account_id", "event_ts", "event_type", "product_id").where(
        F.col("account_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_ts").isNotNull())
    keys = ["account_id", "product_id"]
    buys = ev.where(F.col("event_type") == "purchase").select(
        *keys, F.col("event_ts").alias("_t"), F.lit(1).alias("_kind"), F.col("event_id").alias("_id"),
        F.lit(0).alias("_side"), F.lit(1).cast("bigint").alias("_b"))
    views = ev.where(F.col("event_type") == "view")
    probes = [views.select(*keys, (F.col("event_ts") + off).alias("_t"), F.lit(0).alias("_kind"),
                           F.col("event_id").alias("_id"), F.lit(side).alias("_side"),
                           F.lit(0).cast("bigint").alias("_b"))
              for side, off in ((-1, F.expr("INTERVAL 0 HOURS")), (1, F.expr(f"INTERVAL {hours} HOURS")))]
    stream = buys.unionByName(probes[0]).unionByName(probes[1])
    counted = running_sums(stream, keys, ["_t", "_kind", "_id", "_side"],
                           F.date_trunc("hour", F.col("_t")), {"_buys": F.col("_b")})
    per_view = counted.where(F.col("_kind") == 0).groupBy(*keys, "_id").agg(
        F.sum(F.col("_side") * F.col("_buys")).alias("_n"))
    per_account = per_view.groupBy(*keys).agg(F.max(F.col("_n") > 0).alias("_converted"))
    out = per_account.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_viewers"), F.count_if("_converted").alias("n_converted"))
    return out.withColumn("conversion", F.col("n_converted") / F.col("n_viewers"))


PRODUCT_VIEW_CONVERSION_SQL = f"""
WITH {_EVENTS_ONCE_SQL},
e AS (SELECT * FROM ev WHERE account_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL),
v AS (SELECT x.account_id, x.product_id,
             bool_or(EXISTS (SELECT 1 FROM e p WHERE p.event_type = 'purchase'
                             AND p.account_id = x.account_id AND p.product_id = x.product_id
                             AND p.event_ts >= x.event_ts AND p.event_ts < x.event_ts + INTERVAL 24 HOURS)) AS conv
      FROM e x WHERE x.event_type = 'view' GROUP BY 1, 2)
SELECT product_id, COUNT(*)::BIGINT AS n_viewers, COUNT(*) FILTER (WHERE conv)::BIGINT AS n_converted,
       (COUNT(*) FILTER (WHERE conv))::DOUBLE / COUNT(*) AS conversion
FROM v GROUP BY product_id
"""
