"""Daily sales per market, kept up to date by a stream that follows the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.text import norm_code
from bazaar.functions.timefmt import utc_date
from bazaar.sources.tables import Tables
from bazaar.streaming.event_table import LOG_DDL, open_table, read_folders
from bazaar.streaming.source import read_written, run_available, write_batch

SALES_DDL = "market_id int, currency string, account_id bigint, n bigint, value decimal(38,10), day date, batch_id bigint"
TOTALS_DDL = "market_id int, currency string, n_purchases bigint, n_buyers bigint, revenue double, day date"


def sales_of(events: DataFrame, tables: Tables) -> DataFrame:
    """Purchases per day, market and account of some events."""
    accounts = tables.accounts.select("account_id", "market_id")
    markets = tables.markets.select("market_id", "currency")
    value = F.coalesce(F.col("value").cast("decimal(38,10)"), F.lit(0))
    return (events.where((norm_code("event_type") == "purchase") & F.col("event_ts").isNotNull())
            .join(accounts, "account_id").join(F.broadcast(markets), "market_id")
            .groupBy(utc_date("event_ts").alias("day"), "market_id", "currency", "account_id")
            .agg(F.count("*").alias("n"), F.sum(value).cast("decimal(38,10)").alias("value")))


def add_batch(events: DataFrame, tables: Tables, out_dir: str, batch_id: int) -> None:
    """Store the sales of one batch, then work out anew the days that it has sales of.

    Both steps replace what an earlier attempt of the batch wrote, so nothing counts twice.
    """
    spark = events.sparkSession
    write_batch(sales_of(events, tables), f"{out_dir}/sales", batch_id, ["day"])
    sales = read_written(spark, f"{out_dir}/sales", SALES_DDL)
    days = [r.day for r in sales.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
    totals = (sales.where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
              .groupBy("day", "market_id", "currency", "account_id").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
              .groupBy("day", "market_id", "currency")
              .agg(F.sum("n").alias("n_purchases"), F.count("*").alias("n_buyers"), F.sum("value").cast("double").alias("revenue")))
    (totals.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{out_dir}/totals"))


def follow_sales(spark: SparkSession, table_dir: str, base_dir: str, out_dir: str, checkpoint_dir: str,
                 every: str | None = None, files_per_batch: int | None = None):
    """Keep the totals in ``out_dir`` up to date with the event table in ``table_dir``,
    also while its ingest runs.  A batch takes all new batches of the table, or
    ``files_per_batch`` of them.  Accounts and markets are read from ``base_dir``."""
    open_table(spark, table_dir)
    log = spark.readStream.schema(LOG_DDL).option("recursiveFileLookup", "true")
    if files_per_batch:
        log = log.option("maxFilesPerTrigger", files_per_batch)
    tables = Tables(spark, base_dir)

    def handle(entries: DataFrame, batch_id: int) -> None:
        folders = [r.folder for r in entries.orderBy("batch_id").collect()]
        add_batch(read_folders(spark, table_dir, folders), tables, out_dir, batch_id)

    return run_available(log.parquet(f"{table_dir}/log").writeStream.foreachBatch(handle), checkpoint_dir, every=every)


def read_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals: one row per day and market with sales."""
    return read_written(spark, f"{out_dir}/totals", TOTALS_DDL).select(
        "day", "market_id", "currency", "n_purchases", "n_buyers", "revenue")
