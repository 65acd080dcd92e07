"""The event feed as a streaming DataFrame, and what the streaming jobs share.

Every job handles a micro-batch in one ``foreachBatch`` function, which writes all
its results below folders named for the batch.  A batch that is repeated after a
failure replaces what it wrote before, so nothing counts twice.  No job follows
such a folder: repeated batches write new files there, which a stream would take for
new rows.  ``event_table`` has a table that can be followed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bazaar.session import ensure_utc
from bazaar.sources.schemas import ddl_of

#: Keyed state lies on disk.  Small stores must not reserve disk ahead.  A batch saves
#: its changes to the state, not the state's files, and does not count what is in it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def event_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``landing_dir`` with the declared event schema,
    oldest first.  A micro-batch takes all that has landed, or ``files_per_batch`` files."""
    ensure_utc(spark)
    reader = spark.readStream.schema(ddl_of("activity"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def seen_events(stream: DataFrame) -> DataFrame:
    """Every row of a micro-batch with ``new`` false, and for each event that no earlier
    batch had, a row more with its id and ``new`` true.

    Only ids are in the state store.  They stay there for good, so copies are known
    however late they come, and a batch costs the same whatever came before it.
    """
    new = stream.select("event_id").dropDuplicates(["event_id"]).withColumn("new", F.lit(True))
    return stream.withColumn("new", F.lit(False)).unionByName(new, allowMissingColumns=True)


def new_events(seen: DataFrame) -> DataFrame:
    """First copies of the events that no earlier batch had, from a batch of ``seen_events``."""
    row = F.struct("received_ts", *[c for c in seen.columns if c not in ("event_id", "received_ts", "new")])
    # Few events have copies: a sum per task before the shuffle would sort all rows for nothing.
    return (seen.repartition("event_id").groupBy("event_id")
            .agg(F.min(F.when(~F.col("new"), row)).alias("row"), F.max("new").alias("new"))
            .where("new").select("event_id", "row.*"))


@contextmanager
def gathered(df: DataFrame, columns: list[str]) -> Iterator[DataFrame]:
    """``df``, to be written inside the ``with`` block, with equal values of ``columns`` in as few tasks
    as their size allows, so that a partition of the output gets few files.

    Spark switches adaptive execution off for micro-batches and then ignores this hint:
    every task would write a file of its own to every partition.
    """
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
        yield df.hint("rebalance", *columns)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id``, replacing an earlier
    attempt of the same batch (dynamic partition overwrite)."""
    with gathered(df, partition_by) if partition_by else nullcontext(df) as rows:
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*(partition_by or []), "batch_id").parquet(path))


def read_written(spark: SparkSession, path: str, ddl: str, recursive: bool = False) -> DataFrame:
    """A written folder, with all below it if ``recursive``, or an empty table of the same
    schema if the folder is not there yet.  Any other failure to read it is an error."""
    try:
        return spark.read.schema(ddl).option("recursiveFileLookup", recursive).parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def run_available(writer: DataStreamWriter, checkpoint_dir: str, path: str | None = None,
                  every: str | None = None):
    """Run a streaming job with its progress kept in ``checkpoint_dir``.

    By default it processes everything available now, in as many
    micro-batches as the source asks for, and stops (scheduled, incremental
    runs).  With ``every`` (for example ``"1 minute"``) it starts a long-running
    query that triggers at that interval and returns its handle.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    with settings(SparkSession.active(), STATE_SETTINGS):
        query = writer.start(path) if path else writer.start()
    if not every:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming job failed: {query.exception()}")
    return query
