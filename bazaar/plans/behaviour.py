"""What accounts do over time: devices in use at once, and what led to purchases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.jsonprops import parse_props, text_field
from bazaar.functions.text import norm_code
from bazaar.operators.ordered import maxima_before, running_sums, session_buckets
from bazaar.operators.staging import stored
from bazaar.plans.common import events_once, tables

SESSION_GAP_SECONDS = 30 * 60
#: A referral counts for purchases so many days later.
REFERRAL_DAYS = 7
NO_REFERRAL = "(none)"
STEP_TYPES = ["view", "search", "click", "add_to_cart"]
#: Steps count for purchases so many days later.
PATH_DAYS = 7
#: Paths are common if purchases of so many of all buyers follow them.
PATH_SHARE = 0.05

_FIRST_COPIES_SQL = """ev AS (
  SELECT * EXCLUDE (event_type, rn), lower(trim(event_type, E' \\t\\n\\r')) AS type
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM activity)
  WHERE rn = 1 AND event_ts IS NOT NULL AND account_id IS NOT NULL)"""


def concurrent_devices_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many devices used an account, the most at one time, and when first so
    many: to find accounts that are shared or stolen.

    Events become sessions per device.  A session adds one device when it starts and
    takes it away when it ends, 30 minutes after its last event; the running sum of
    these steps is the number of devices in use.  Steps at one instant are added up
    first, so touching sessions do not overlap.  The sum is worked out by day, which
    spreads a busy account over many tasks.
    """
    t = tables(spark, base_dir)
    events = (events_once(t, "event_ts", "account_id").where("event_ts IS NOT NULL AND account_id IS NOT NULL")
              .join(t.activity_devices.where("device_id IS NOT NULL"), "event_id"))
    sessions = (session_buckets(events, ["account_id", "device_id"], "event_ts", SESSION_GAP_SECONDS)
                .groupBy("account_id", "device_id", "session_index")
                .agg(F.min("_first").alias("start"), F.max("_last").alias("last")))
    end = F.col("last") + F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")
    steps = (sessions.select("account_id", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
        F.struct(end.alias("at"), F.lit(-1).alias("step")))).alias("s"))
        .groupBy("account_id", "s.at").agg(F.sum("s.step").alias("step")))
    in_use = running_sums(steps, "account_id", ["at"], F.date_trunc("day", F.col("at")), {"n": F.col("step")})
    most = F.max(F.struct("n", (-F.unix_micros("at")).alias("before")))
    peaks = in_use.groupBy("account_id").agg(most.alias("peak"))
    devices = sessions.groupBy("account_id").agg(F.count_distinct("device_id").alias("n_devices"))
    return devices.join(peaks, "account_id").select(
        "account_id", "n_devices", F.col("peak.n").cast("bigint").alias("peak_devices"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_start"))


CONCURRENT_DEVICES_PER_ACCOUNT_SQL = f"""
WITH {_FIRST_COPIES_SQL},
d AS (SELECT ev.account_id, v.device_id, ev.event_ts AS ts FROM ev JOIN activity_devices v USING (event_id)
      WHERE v.device_id IS NOT NULL),
o AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS opens FROM d
      WINDOW w AS (PARTITION BY account_id, device_id ORDER BY ts)),
n AS (SELECT *, SUM(opens) OVER (PARTITION BY account_id, device_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s FROM o),
s AS (SELECT account_id, device_id, MIN(ts) AS a, MAX(ts) + INTERVAL 30 MINUTES AS b FROM n GROUP BY account_id, device_id, s),
c AS (SELECT x.account_id, x.a, COUNT(*) AS n FROM (SELECT DISTINCT account_id, a FROM s) x
      JOIN s y ON x.account_id = y.account_id AND y.a <= x.a AND y.b > x.a GROUP BY 1, 2),
p AS (SELECT account_id, n, a FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, a) AS k FROM c) WHERE k = 1)
SELECT account_id, COUNT(DISTINCT device_id)::BIGINT AS n_devices, ANY_VALUE(p.n)::BIGINT AS peak_devices,
       ANY_VALUE(p.a) AS peak_start
FROM s JOIN p USING (account_id) GROUP BY account_id
"""


def referral_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and their value by the referral sources that brought the buyer to the
    shop in the seven days before, per currency of the buyer's market.

    Every purchase shares one unit of credit equally over the account's referred
    views in these days; without any, it goes to '(none)'.  No purchase is paired with
    single views: it asks the running count of each of the account's sources at both
    ends of its seven days, and the difference is the number of views between.
    """
    t = tables(spark, base_dir)
    events = events_once(t, "event_ts", "account_id", "event_type", "props", "value").where(
        "event_ts IS NOT NULL AND account_id IS NOT NULL")
    buys = events.where("event_type = 'purchase'").select(
        "event_id", "account_id", "event_ts", F.coalesce("value", F.lit(0.0)).alias("value"))
    views = (events.where("event_type = 'view'").select(
        "account_id", "event_ts", norm_code(text_field(parse_props("props"), "$.ref")).alias("ref")).where("ref <> ''"))

    # At one instant the start of the days comes before the views, their end after them.
    nothing = F.lit(None).cast("bigint")
    sources = views.select("account_id", "ref").distinct()
    ends = F.explode(F.array(
        F.struct((F.col("event_ts") - F.expr(f"INTERVAL {REFERRAL_DAYS} DAYS")).alias("at"), F.lit(-1).alias("side")),
        F.struct(F.col("event_ts").alias("at"), F.lit(1).alias("side"))))
    asked = (buys.join(sources, "account_id").select("account_id", "ref", "event_id", ends.alias("end"))
             .select("account_id", "ref", "end.at", "end.side", "event_id", F.lit(0).alias("one")))
    seen = views.select("account_id", "ref", F.col("event_ts").alias("at"), F.lit(0).alias("side"),
                        nothing.alias("event_id"), F.lit(1).alias("one"))
    counted = running_sums(seen.unionByName(asked), ["account_id", "ref"], ["at", "side", "event_id"],
                           F.date_trunc("day", F.col("at")), {"views": F.col("one")})
    touches = (counted.where("side <> 0").groupBy("event_id", "ref")
               .agg(F.sum(F.col("side") * F.col("views")).alias("n")).where("n > 0"))
    shares = touches.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("event_id"))).select(
        F.col("event_id").alias("bought"), "ref", "share")

    currencies = t.accounts.select("account_id", "market_id").join(
        F.broadcast(t.markets.select("market_id", "currency")), "market_id").select("account_id", "currency")
    credit = F.coalesce("share", F.lit(1.0))
    return (buys.join(shares, F.col("event_id") == F.col("bought"), "left").join(currencies, "account_id", "left")
            .groupBy("currency", F.coalesce("ref", F.lit(NO_REFERRAL)).alias("ref"))
            .agg(F.count("*").alias("n_purchases"), F.sum(credit).alias("credited_purchases"),
                 F.sum(credit * F.col("value")).alias("credited_value")))


REFERRAL_ATTRIBUTION_SQL = f"""
WITH {_FIRST_COPIES_SQL},
b AS (SELECT * FROM ev WHERE type = 'purchase'),
v AS (SELECT account_id, event_ts, lower(trim(props ->> '$.ref', E' \\t\\n\\r')) AS ref
      FROM (SELECT * FROM ev WHERE type = 'view' AND json_valid(props))
      WHERE json_type(props) = 'OBJECT' AND json_type(props, '$.ref') = 'VARCHAR'),
p AS (SELECT b.event_id, v.ref, COUNT(*) AS n FROM b JOIN v ON v.account_id = b.account_id AND v.ref <> ''
      AND v.event_ts >= b.event_ts - INTERVAL 7 DAYS AND v.event_ts <= b.event_ts GROUP BY 1, 2),
s AS (SELECT event_id, ref, n / SUM(n) OVER (PARTITION BY event_id) AS share FROM p)
SELECT m.currency, COALESCE(s.ref, '(none)') AS ref, COUNT(*)::BIGINT AS n_purchases,
       SUM(COALESCE(share, 1))::DOUBLE AS credited_purchases, SUM(COALESCE(share, 1) * COALESCE(b.value, 0))::DOUBLE AS credited_value
FROM b LEFT JOIN s USING (event_id) LEFT JOIN accounts a ON a.account_id = b.account_id
LEFT JOIN markets m ON m.market_id = a.market_id GROUP BY 1, 2
"""


def paths_to_purchase(spark: SparkSession, base_dir: str, min_share: float = PATH_SHARE) -> DataFrame:
    """The sequences of views, searches, clicks and cart additions, of any length, that
    purchases of at least ``min_share`` of all buyers follow within seven days.

    Paths grow from the purchase backwards.  Each purchase keeps one time for a path it
    follows: the latest at which the path can start.  Another step fits in front if
    the account's last step of its type before that time lies within the seven days.
    So a purchase is never paired with single steps, and a busy account is no large
    group.  Only common paths grow on, as no rare one can become common.
    """
    events = (events_once(tables(spark, base_dir), "event_ts", "account_id", "event_type")
              .where("event_ts IS NOT NULL AND account_id IS NOT NULL")
              .where(F.col("event_type").isin("purchase", *STEP_TYPES))
              .select("account_id", F.col("event_ts").alias("at"), "event_type"))
    events = stored(events, "path-events")
    steps = stored(maxima_before(events, "account_id", "at", {
        kind: F.when(F.col("event_type") == kind, F.col("at")) for kind in STEP_TYPES},
        F.date_trunc("day", F.col("at"))), "path-steps")
    # Purchases of an account at one instant follow the same paths.
    start = events.where("event_type = 'purchase'").groupBy("account_id", "at").agg(F.count("*").alias("n"))
    followed = start.select("account_id", F.col("at").alias("bought"), "n", "at", F.lit(None).cast("string").alias("path"))
    n_buyers = start.select("account_id").distinct().count()

    in_front = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("at")) for kind in STEP_TYPES]))
    levels = []
    while not levels or not levels[-1].isEmpty():
        longer = (followed.join(steps, ["account_id", "at"]).select("account_id", "bought", "n", "path", in_front.alias("s"))
                  .where(F.col("s.at") >= F.col("bought") - F.expr(f"INTERVAL {PATH_DAYS} DAYS"))
                  .select("account_id", "bought", "n", "s.at", F.concat_ws(" > ", "s.kind", "path").alias("path")))
        longer = stored(longer, "paths-followed")
        share = F.col("n_accounts") / F.lit(n_buyers)
        common = (longer.groupBy("path", "account_id").agg(F.sum("n").alias("n"))
                  .groupBy("path").agg(F.count("*").alias("n_accounts"), F.sum("n").alias("n_purchases"))
                  .select("path", F.lit(len(levels) + 1).alias("n_steps"), "n_accounts", "n_purchases", share.alias("share"))
                  .where(F.col("share") >= min_share))
        levels.append(stored(common, "paths-common"))
        followed = longer.join(levels[-1].select("path"), "path", "left_semi")
    return reduce(DataFrame.unionByName, levels)
