"""An event table that grows by micro-batches, can be followed, and can be compacted.

Every micro-batch writes its events to a new folder and then names that folder in
the table's log.  Only what the log names is in the table, so:

* a batch that breaks off leaves nothing, and one that runs again after it was
  named is skipped;
* another stream can follow the log and sees every batch once, when it is complete;
* a compaction writes the rows of all batches so far into few files and takes
  their place by one entry of its own.  Readers and the ingest go on meanwhile, and
  one that breaks off changes nothing.

Replaced files stay, for readers that still use them; ``replaced_folders`` lists them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.timefmt import utc_date
from bazaar.session import ensure_utc
from bazaar.sources.schemas import ddl_of
from bazaar.streaming.source import event_stream, gathered, new_events, read_written, run_available, seen_events

EVENTS_DDL = ddl_of("activity") + ", event_date date"
LOG_DDL = "folder string, batch_id bigint"
#: Rows of one file of a compacted table.
FILE_ROWS = 1_000_000


def _new_folder(kind: str, batch_id: int) -> str:
    """A name that no earlier attempt has used."""
    return f"{kind}-{batch_id}-{uuid.uuid4().hex[:12]}"


def _write(events: DataFrame, table_dir: str, folder: str) -> None:
    events.write.partitionBy("event_date").parquet(f"{table_dir}/data/folder={folder}")


def _name(spark: SparkSession, log_dir: str, folder: str, batch_id: int) -> None:
    """Write one entry; it is there as a whole or not at all, as it is one file."""
    spark.createDataFrame([(folder, batch_id)], LOG_DDL).coalesce(1).write.mode("append").parquet(log_dir)


def open_table(spark: SparkSession, table_dir: str) -> None:
    """Make the log of a new table, so that it can be followed before its first batch."""
    try:
        spark.read.schema(LOG_DDL).parquet(f"{table_dir}/log")
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        spark.createDataFrame([], LOG_DDL).coalesce(1).write.mode("append").parquet(f"{table_dir}/log/new")


def publish(events: DataFrame, table_dir: str, batch_id: int) -> None:
    """Add one micro-batch to the table, unless it already was."""
    spark = events.sparkSession
    log = f"{table_dir}/log/{batch_id}"
    if not read_written(spark, log, LOG_DDL).isEmpty():
        return
    folder = _new_folder("batch", batch_id)
    with gathered(events.withColumn("event_date", utc_date("event_ts")), ["event_date"]) as dated:
        _write(dated, table_dir, folder)
    _name(spark, log, folder, batch_id)


def ingest_events(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                  every: str | None = None, files_per_batch: int | None = None):
    """Fill the table with the first copy of every arriving event."""
    open_table(spark, table_dir)
    stream = seen_events(event_stream(spark, landing_dir, files_per_batch))
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda seen, batch_id: publish(new_events(seen), table_dir, batch_id))
    return run_available(writer, checkpoint_dir, every=every)


def read_folders(spark: SparkSession, table_dir: str, folders: list[str]) -> DataFrame:
    """The events in folders that the log names."""
    if not folders:
        return spark.createDataFrame([], EVENTS_DDL)
    data = f"{table_dir}/data"
    reader = spark.read.schema(f"{EVENTS_DDL}, folder string").option("basePath", data)
    return reader.parquet(*[f"{data}/folder={folder}" for folder in folders]).drop("folder")


def _entries(spark: SparkSession, table_dir: str) -> tuple[tuple[str, int] | None, list[tuple[str, int]]]:
    """The latest compaction, and all batches, as (folder, batch)."""
    compactions = read_written(spark, f"{table_dir}/compactions", LOG_DDL)
    latest = compactions.orderBy(F.desc("batch_id"), "folder").first()
    log = read_written(spark, f"{table_dir}/log", LOG_DDL, recursive=True)
    return (tuple(latest) if latest else None), [tuple(r) for r in log.orderBy("batch_id").collect()]


def _current(latest: tuple[str, int] | None, batches: list[tuple[str, int]]) -> list[str]:
    if latest is None:
        return [folder for folder, _ in batches]
    return [latest[0]] + [folder for folder, batch in batches if batch > latest[1]]


def current_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """What makes up the table now: the latest compaction and all batches since."""
    return _current(*_entries(spark, table_dir))


def replaced_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders that the table no longer needs, once no reader or follower uses them."""
    named = [r.folder for r in read_written(spark, f"{table_dir}/compactions", LOG_DDL).collect()]
    named += [folder for folder, _ in _entries(spark, table_dir)[1]]
    return sorted(set(named) - set(current_folders(spark, table_dir)))


def read_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_folders(spark, table_dir, current_folders(spark, table_dir))


def files_per_date(events: DataFrame) -> DataFrame:
    """(event_date, n_rows, n_files) of a table's data files."""
    return (events.groupBy("event_date", F.col("_metadata.file_path").alias("file")).count()
            .groupBy("event_date").agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_files")))


def checksum(events: DataFrame) -> tuple:
    """Number and combined hash of all rows, whatever their order."""
    row = F.xxhash64(*events.columns).cast("decimal(20,0)")
    return tuple(events.agg(F.count("*"), F.sum(row), F.bit_xor(F.xxhash64(F.lit(1), *events.columns))).first())


def compact(spark: SparkSession, table_dir: str, file_rows: int = FILE_ROWS) -> None:
    """Rewrite the table so that each date has at most one file for every started ``file_rows`` rows.

    The rows are compared by a checksum before the new files take over.  A table that
    had no batch since the last compaction stays as it is.
    """
    ensure_utc(spark)
    latest, batches = _entries(spark, table_dir)
    if not batches or latest and latest[1] >= batches[-1][1]:
        return
    upto = batches[-1][1]
    old = read_folders(spark, table_dir, _current(latest, batches))
    sizes = old.groupBy(F.col("event_date").alias("of")).agg(F.ceil(F.count("*") / file_rows).alias("files"))
    dealt = old.join(sizes, F.col("event_date").eqNullSafe(F.col("of"))).withColumn(
        "part", F.pmod(F.xxhash64("event_id"), "files"))
    folder = _new_folder("compacted", upto)
    _write(dealt.repartition("event_date", "part").sortWithinPartitions("event_date", "event_ts", "event_id")
           .select(old.columns), table_dir, folder)
    if checksum(read_folders(spark, table_dir, [folder])) != checksum(old):
        raise RuntimeError(f"{folder} does not hold the rows of the table; the table is unchanged")
    _name(spark, f"{table_dir}/compactions", folder, upto)


def compaction_report(spark: SparkSession, table_dir: str, file_rows: int = FILE_ROWS) -> DataFrame:
    """Compact the table; its rows per date, and the data files they took before and take now."""
    before = files_per_date(read_event_table(spark, table_dir)).select(
        F.col("event_date").alias("of"), F.col("n_files").alias("n_files_before"))
    compact(spark, table_dir, file_rows)
    after = files_per_date(read_event_table(spark, table_dir))
    return after.join(before, F.col("event_date").eqNullSafe(F.col("of"))).select(
        "event_date", "n_rows", "n_files_before", F.col("n_files").alias("n_files_after"))
