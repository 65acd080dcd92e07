"""Event-time window counts over the feed, with an exact lateness rule.

A row is *late* when its event time is more than ``allowed_lateness`` before
the greatest event time of all rows received strictly earlier.  Spark's
watermark advances only between micro-batches, so this rule is applied in
``foreachBatch``: within a batch, the greatest earlier event time comes from a
chunked running maximum over received instants; across batches, from a
high-water mark stored per batch.

Each micro-batch writes, under its own ``batch_id`` partition and with
dynamic partition overwrite:

* ``late/``      the late rows, unchanged;
* ``partials/<name>/``  partial aggregates of the counted rows;
* ``marks/``     the high-water mark after the batch.

A batch that is replayed after a failure overwrites exactly its own
partitions, so nothing is counted twice.  Final results combine the
partials; they include the last windows, which an append-mode watermark
aggregation would hold back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.text import norm_code
from bazaar.functions.timefmt import floor_to
from bazaar.operators.ordered import max_before, running_sums, session_buckets
from bazaar.sources.schemas import ddl_of
from bazaar.streaming.source import event_stream, new_events, read_written, run_available, seen_events, write_batch

ALLOWED_LATENESS_SECONDS = 10 * 60
SESSION_GAP_SECONDS = 30 * 60

Partial = Callable[[DataFrame], DataFrame]


def _previous_mark(spark: SparkSession, out_dir: str, batch_id: int):
    """The high-water mark after the batch before, the only one that is read."""
    if batch_id == 0:
        return None
    return spark.read.schema("mark timestamp").parquet(f"{out_dir}/marks/batch_id={batch_id - 1}").first()[0]


def mark_late(batch: DataFrame, previous_mark, allowed_lateness_seconds: int) -> DataFrame:
    """Add ``_late``: event time more than the allowed lateness before the
    greatest event time received strictly earlier (this batch or before)."""
    seen = max_before(batch, "received_ts", "event_ts",
                      F.date_trunc("minute", F.col("received_ts")), "_seen")
    if previous_mark is not None:
        seen = seen.withColumn("_seen", F.greatest(F.col("_seen"), F.lit(previous_mark)))
    limit = F.unix_micros("_seen") - F.lit(allowed_lateness_seconds * 1_000_000)
    return seen.withColumn("_late", F.coalesce(F.unix_micros("event_ts") < limit, F.lit(False)))


def late_aware_batches(out_dir: str, partials: dict[str, Partial],
                       allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
                       prepare: Callable[[DataFrame], DataFrame] | None = None):
    """The ``foreachBatch`` function: split late rows off, write partials and mark."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch if prepare is None else prepare(batch)
        previous = _previous_mark(batch.sparkSession, out_dir, batch_id)
        marked = mark_late(rows.where(F.col("event_ts").isNotNull()), previous, allowed_lateness_seconds).persist()
        try:
            write_batch(marked.where("_late").drop("_seen", "_late"), f"{out_dir}/late", batch_id)
            counted = marked.where(~F.col("_late")).drop("_seen", "_late")
            for name, partial in partials.items():
                write_batch(partial(counted), f"{out_dir}/partials/{name}", batch_id)
            mark = F.greatest(F.max("event_ts"), F.lit(previous).cast("timestamp"))
            write_batch(marked.agg(mark.alias("mark")), f"{out_dir}/marks", batch_id)
        finally:
            marked.unpersist()

    return handle


def run_late_aware(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                   partials: dict[str, Partial], prepare=None, every: str | None = None):
    handler = late_aware_batches(out_dir, partials, prepare=prepare)
    return run_available(stream.writeStream.outputMode("update").foreachBatch(handler), checkpoint_dir, every=every)


# Schemas of the per-batch partials, so that a partial no batch has written
# yet reads as an empty table.
PARTIAL_DDL = {
    "tumbling": "window_start timestamp, event_type string, n_rows bigint",
    "sliding_rows": "window_start timestamp, n_rows bigint",
    "sliding_accounts": "window_start timestamp, account_id bigint",
    "sessions": "account_id bigint, first_ts timestamp, last_ts timestamp, n_rows bigint",
    "revenue": "window_start timestamp, n_purchases bigint, revenue decimal(38,10)",
    "revenue_buyers": "window_start timestamp, account_id bigint",
}


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return read_written(spark, path, ddl + ", batch_id bigint").drop("batch_id")


def read_partial(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return _read(spark, f"{out_dir}/partials/{name}", PARTIAL_DDL[name])


def read_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows set aside as late, with the feed's columns."""
    return _read(spark, f"{out_dir}/late", ddl_of("activity"))


# Tumbling five-minute windows per event type ----------------------------------

def _tumbling(counted: DataFrame) -> DataFrame:
    start = floor_to("event_ts", 300)
    return counted.groupBy(start.alias("window_start"), norm_code("event_type").alias("event_type")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))


def tumbling_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    every: str | None = None, files_per_batch: int | None = None):
    return run_late_aware(event_stream(spark, landing_dir, files_per_batch), out_dir, checkpoint_dir,
                          {"tumbling": _tumbling}, every=every)


def tumbling_result(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_partial(spark, out_dir, "tumbling")
    return parts.groupBy("window_start", "event_type").agg(F.sum("n_rows").alias("n_rows")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
        "event_type", F.col("n_rows").cast("bigint").alias("n_rows"))


# Ten-minute windows sliding every five minutes --------------------------------

def _sliding_starts(counted: DataFrame) -> DataFrame:
    first = floor_to("event_ts", 300)
    return counted.withColumn("window_start", F.explode(F.array(
        first - F.expr("INTERVAL 5 MINUTES"), first)))


def _sliding_rows(counted: DataFrame) -> DataFrame:
    return _sliding_starts(counted).groupBy("window_start").agg(F.count(F.lit(1)).alias("n_rows"))


def _sliding_accounts(counted: DataFrame) -> DataFrame:
    return _sliding_starts(counted.where(F.col("account_id").isNotNull())).select(
        "window_start", "account_id").distinct()


def sliding_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                   every: str | None = None, files_per_batch: int | None = None):
    return run_late_aware(event_stream(spark, landing_dir, files_per_batch), out_dir, checkpoint_dir,
                          {"sliding_rows": _sliding_rows, "sliding_accounts": _sliding_accounts},
                          every=every)


def sliding_result(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_partial(spark, out_dir, "sliding_rows").groupBy("window_start").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"))
    accounts = read_partial(spark, out_dir, "sliding_accounts").groupBy("window_start").agg(
        F.count_distinct("account_id").alias("n_accounts"))
    out = rows.join(accounts, "window_start", "left")
    return out.select("window_start",
                      (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_end"),
                      "n_rows", F.coalesce("n_accounts", F.lit(0).cast("bigint")).alias("n_accounts"))


# Per-account session windows ---------------------------------------------------

def _session_fragments(counted: DataFrame) -> DataFrame:
    rows = counted.where(F.col("account_id").isNotNull()).select("account_id", "event_ts")
    per = session_buckets(rows, "account_id", "event_ts", SESSION_GAP_SECONDS)
    return per.groupBy("account_id", "session_index").agg(
        F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"),
        F.sum("_n").cast("bigint").alias("n_rows")).drop("session_index")


def session_windows(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    every: str | None = None, files_per_batch: int | None = None):
    return run_late_aware(event_stream(spark, landing_dir, files_per_batch), out_dir, checkpoint_dir,
                          {"sessions": _session_fragments}, every=every)


def session_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Merge the per-batch session fragments of each account.

    Fragments starting at the same instant always share a session.  An
    instant opens a new session when it lies the gap or more after the latest
    end among the account's fragments that start earlier; sessions are then
    numbered by a running count of openings.  Both scans are chunked by day.
    """
    frags = read_partial(spark, out_dir, "sessions")
    day = F.date_trunc("day", F.col("first_ts"))
    starts = max_before(frags.select("account_id", "first_ts", "last_ts"), "first_ts", "last_ts",
                        day, "_prior_end", keys="account_id")
    gap = F.unix_micros("first_ts") - F.unix_micros("_prior_end")
    opens = (starts.groupBy("account_id", "first_ts")
             .agg(F.max(F.col("_prior_end").isNull() | (gap >= SESSION_GAP_SECONDS * 10**6))
                  .cast("int").alias("_open")))
    numbered = running_sums(opens, "account_id", ["first_ts"], day, {"_sid": F.col("_open")})
    grouped = frags.join(numbered.select("account_id", "first_ts", "_sid"), ["account_id", "first_ts"])
    return grouped.groupBy("account_id", "_sid").agg(
        F.min("first_ts").alias("session_start"),
        (F.max("last_ts") + F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")).alias("session_end"),
        F.sum("n_rows").cast("bigint").alias("n_rows")).drop("_sid")


# Hourly purchase revenue on first copies ----------------------------------------

def _revenue(counted: DataFrame) -> DataFrame:
    buys = counted.where(norm_code("event_type") == "purchase")
    return buys.groupBy(floor_to("event_ts", 3600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum(F.col("value").cast("decimal(38,10)")).alias("revenue"))


def _revenue_buyers(counted: DataFrame) -> DataFrame:
    buys = counted.where((norm_code("event_type") == "purchase") & F.col("account_id").isNotNull())
    return buys.select(floor_to("event_ts", 3600).alias("window_start"), "account_id").distinct()


def deduped_revenue_windows(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            every: str | None = None, files_per_batch: int | None = None):
    """Hourly purchase revenue over the first copies of the landing feed."""
    return run_late_aware(seen_events(event_stream(spark, landing_dir, files_per_batch)), out_dir, checkpoint_dir,
                          {"revenue": _revenue, "revenue_buyers": _revenue_buyers}, prepare=new_events, every=every)


def revenue_result(spark: SparkSession, out_dir: str) -> DataFrame:
    rev = read_partial(spark, out_dir, "revenue").groupBy("window_start").agg(
        F.sum("n_purchases").cast("bigint").alias("n_purchases"),
        F.sum("revenue").cast("double").alias("revenue"))
    buyers = read_partial(spark, out_dir, "revenue_buyers").groupBy("window_start").agg(
        F.count_distinct("account_id").alias("n_buyers"))
    out = rev.join(buyers, "window_start", "left")
    return out.select("window_start", "n_purchases", "revenue",
                      F.coalesce("n_buyers", F.lit(0).cast("bigint")).alias("n_buyers"))
