"""Exact deduplication with streaming state that never expires.

Documents land as Parquet files with the digest of their text.  A stream follows
the landing folder and keeps, for every digest ever seen, how many rows have it
and which of them stays: its doc_id and where its content lies (file and row).
The state is Spark's own, on disk in RocksDB and saved in the shared checkpoint
folder, so later deliveries are compared with all earlier ones and a lost
executor costs nothing.

Equal digests are only a hint.  The texts behind every digest that occurs more
than once are compared in full before a row is dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.corpus import fresh_name, read_corpus
from bazaar.session import work_dir
from bazaar.streaming.source import STATE_SETTINGS, settings

INDEX = ("digest string, keeper struct<doc_id: bigint, file: string, row: bigint>, "
         "group_size bigint, batch bigint")

#: Equal texts that one task takes at least, and groups that can be dealt to several tasks.
ROWS_TOGETHER = 1_000
LARGE_GROUPS = 10_000
#: Marks that digests are reduced to; a list of them always fits into memory.
MARKS = 1 << 22


def normalized(text: str | Column) -> Column:
    """The text as it is compared: A-Z as a-z, all else as it is, null as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # Where every character is one byte, lower() changes A-Z only, and is faster.
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def located(rows: DataFrame) -> Column:
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("_metadata.file_name").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def follow(spark: SparkSession, landing: str, index: str, checkpoint: str) -> None:
    """Bring the index up to date with what has landed since the last call.

    Rows of ``landing`` have doc_id and digest.  Each micro-batch writes the
    digests that it changed to a folder of its own; a repeated batch overwrites it.
    """
    def write(changed: DataFrame, batch: int) -> None:
        (changed.withColumn("batch", F.lit(batch).cast("bigint"))
         .write.mode("overwrite").parquet(f"{index}/batch-{batch:09d}"))

    rows = spark.readStream.schema("doc_id bigint, digest string").parquet(landing)
    state = rows.select("digest", located(rows).alias("at")).groupBy("digest").agg(
        F.max("at").alias("keeper"), F.count("*").alias("group_size"))
    with settings(spark, STATE_SETTINGS):
        query = (state.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """The latest entry of every digest."""
    rows = spark.read.schema(INDEX).option("recursiveFileLookup", "true").parquet(index)
    last = F.max_by(F.struct("keeper", "group_size"), "batch").alias("last")
    return rows.groupBy("digest").agg(last).select("digest", "last.keeper", "last.group_size")


def with_entries(own: DataFrame, entries: DataFrame, n_rows: int) -> DataFrame:
    """Join documents with the entry of their digest.

    Digests that very many documents share are dealt to several tasks.  Fewer than
    ``LARGE_GROUPS`` can have that many, so their list is small enough to broadcast.
    """
    most = max(ROWS_TOGETHER, n_rows // LARGE_GROUPS + 1)
    parts = F.ceil(F.col("group.group_size") / most)
    large = F.broadcast(entries.where(parts > 1).select("digest", parts.alias("parts")))
    part = F.coalesce(F.pmod(F.xxhash64("at"), F.col("parts")), F.lit(0)).cast("long").alias("part")
    dealt = entries.select("*", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    return own.join(large, "digest", "left").select(*own.columns, part).join(dealt, ["digest", "part"]).drop("part")


def with_marks_of(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """The ``rows`` whose digest may be among ``entries``, and few others.

    Only marks of the digests are sent around, so the other rows are not moved.
    """
    mark = F.pmod(F.xxhash64("digest"), F.lit(MARKS)).alias("mark")
    marks = F.broadcast(entries.select(mark).distinct())
    return rows.select("*", mark).join(marks, "mark", "left_semi").drop("mark")


def with_groups(docs: DataFrame, name: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``docs`` with one more column ``name``, a struct of

    digest, group_size (rows with an equal text), keep_id (the doc_id of the one
    that stays, the largest) and kept.

    Null and empty texts are equal to each other.  A null doc_id is smaller than
    any other.  Of rows that are equal in doc_id too, one stays.  An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "exact-dups")
    text = fresh_name(docs, "normalized")
    landed = docs.withColumn(text, normalized("text")).withColumn(name, digest(F.col(text))).drop(text)
    # In the files the digest has its plain name, which a column of docs may have too.
    carried = F.struct(*docs.columns).alias("document")
    landed.select("doc_id", F.col(name).alias("digest"), carried).write.option(
        "compression", "zstd").parquet(f"{folder}/landing")
    rows = spark.read.schema(spark.read.parquet(f"{folder}/landing").schema).parquet(f"{folder}/landing")
    follow(spark, f"{folder}/landing", f"{folder}/index", f"{folder}/checkpoint")
    seen = read_index(spark, f"{folder}/index")

    # Full texts of digests that occur again.  Copies meet in the partial
    # aggregation, so a group of any size moves a few texts at most.
    n_rows, group = rows.count(), F.struct("keeper", "group_size").alias("group")
    again = seen.where("group_size > 1").select("digest", group)
    repeated = with_marks_of(rows.select("digest", located(rows).alias("at"), F.col("document.text").alias("text")), again)
    texts = (with_entries(repeated.withColumn("text", normalized("text")), again, n_rows).groupBy("digest", "text")
             .agg(F.max("at").alias("keeper"), F.count("*").alias("group_size")))
    differing = texts.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest").cache()
    own = rows.select("document", "digest", located(rows).alias("at"))
    result = with_entries(own, seen.select("digest", group), n_rows)
    if not differing.isEmpty():
        split = own.join(differing, "digest", "left_semi").withColumn("text", normalized("document.text"))
        result = result.join(differing, "digest", "left_anti").unionByName(
            split.join(texts.select("digest", "text", group), ["digest", "text"]).drop("text"))
    verdict = F.struct("digest", "group.group_size", F.col("group.keeper.doc_id").alias("keep_id"),
                       F.col("at").eqNullSafe(F.col("group.keeper")).alias("kept"))
    return result.select("document.*", verdict.alias(name))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    group = fresh_name(docs, "group")
    return with_groups(docs, group).where(F.col(f"{group}.kept")).drop(group)


def copies_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    return with_groups(docs, "found").select(
        "doc_id", "found.keep_id", "found.group_size", "found.kept", F.col("found.digest").alias("text_sha256"))
