"""Streaming jobs: replay, first copies, validated ingest, running purchases."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from bazaar.functions.text import norm_code
from bazaar.functions.timefmt import utc_date
from bazaar.plans.exchange import CLEAN_EVENT_DDL, rejection_reason
from bazaar.sources.schemas import ddl_of
from bazaar.streaming.source import event_stream, new_events, read_written, run_available, seen_events, write_batch

RUNNING_DDL = "event_id bigint, account_id bigint, received_ts timestamp, " \
              "running_count bigint, running_value double"


def replay_events(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                  every: str | None = None, files_per_batch: int | None = None):
    """Append every arriving event row, unchanged, to a Parquet folder."""
    stream = event_stream(spark, landing_dir, files_per_batch)
    return run_available(stream.writeStream.format("parquet").outputMode("append"), checkpoint_dir,
                         sink_dir, every)


def dedup_events(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                 every: str | None = None, files_per_batch: int | None = None):
    """Append the first copy of every event to a Parquet folder."""

    def handle(seen: DataFrame, batch_id: int) -> None:
        write_batch(new_events(seen), sink_dir, batch_id)

    stream = seen_events(event_stream(spark, landing_dir, files_per_batch))
    return run_available(stream.writeStream.outputMode("update").foreachBatch(handle), checkpoint_dir, every=every)


def ingest_stream(spark: SparkSession, landing_dir: str, clean_dir: str, quarantine_dir: str,
                  checkpoint_dir: str, every: str | None = None, files_per_batch: int | None = None):
    """Continuous ingest: rejected rows (with reason) to the quarantine folder;
    first valid copies, typed and dated, to the clean folder partitioned by
    event date.  Two queries share the source, each with its own checkpoint."""
    raw = event_stream(spark, landing_dir, files_per_batch).withColumn("reason", rejection_reason())
    rejected = raw.where(F.col("reason").isNotNull())
    quarantine = run_available(rejected.writeStream.format("parquet").outputMode("append"),
                               f"{checkpoint_dir}/quarantine", quarantine_dir, every)
    valid = raw.where(F.col("reason").isNull()).drop("reason").withColumn(
        "event_type", norm_code("event_type"))

    def handle(seen: DataFrame, batch_id: int) -> None:
        clean = new_events(seen).select(valid.columns).withColumn("event_date", utc_date("event_ts"))
        write_batch(clean, clean_dir, batch_id, ["event_date"])

    clean = run_available(seen_events(valid).writeStream.outputMode("update").foreachBatch(handle),
                          f"{checkpoint_dir}/clean", every=every)
    return quarantine, clean


class PurchaseCounter(StatefulProcessor):
    """Numbers the purchases of one account and adds up their value, over all batches.

    Spark keeps the account's count, value and purchase ids in its state store.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "n bigint, value decimal(38,10)")
        self.seen = handle.getMapState("seen", "event_id bigint", "n bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        n, value = self.total.get() or (0, Decimal(0))
        found = []
        new = pd.concat(rows).sort_values(["received_ts", "event_id"]).drop_duplicates("event_id")
        for row in new.itertuples():
            if not self.seen.containsKey((row.event_id,)):
                n, value = n + 1, value + row.value
                self.seen.updateValue((row.event_id,), (n,))
                found.append((row.event_id, key[0], row.received_ts, n, float(value)))
        if found:
            self.total.update((n, value))
            yield pd.DataFrame(found, columns=["event_id", "account_id", "received_ts", "running_count", "running_value"])


def running_purchases(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      every: str | None = None, files_per_batch: int | None = None):
    """Running purchase count and value per account, in received order, over the
    first copies of the landing feed.

    Copies of an event have the same type and account, so only purchases, and of
    these only the ids, stay in the state store.
    """
    buys = (event_stream(spark, landing_dir, files_per_batch)
            .where((norm_code("event_type") == "purchase") & F.col("account_id").isNotNull())
            .select("event_id", "account_id", "received_ts",
                    F.coalesce(F.col("value").cast("decimal(38,10)"), F.lit(0)).cast("decimal(38,10)").alias("value")))
    running = buys.groupBy("account_id").transformWithStateInPandas(
        PurchaseCounter(), outputStructType=RUNNING_DDL, outputMode="Update", timeMode="None")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return run_available(running.writeStream.outputMode("update").foreachBatch(handle), checkpoint_dir, every=every)


def read_running(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_written(spark, out_dir, RUNNING_DDL + ", batch_id bigint").drop("batch_id")


def read_events(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows of an event folder: a replay sink, or a first-copies folder whose
    batch_id partition column is dropped."""
    return read_written(spark, sink_dir, ddl_of("activity") + ", batch_id bigint").drop("batch_id")


def read_clean(spark: SparkSession, clean_dir: str) -> DataFrame:
    return read_written(spark, clean_dir, CLEAN_EVENT_DDL + ", batch_id bigint").drop("batch_id")
