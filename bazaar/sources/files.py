"""Exporting tables to files and importing them back without loss.

Every import uses a declared schema; nothing is inferred.  Text formats keep
timestamps to the microsecond with an explicit ISO pattern (the writers'
default keeps milliseconds only).  Exports overwrite their folder, so running
an export twice leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# ISO-8601 instant with microseconds and offset, used for CSV and JSON text.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df``, optionally partitioned into folders.

    Partitioned output is first clustered on the partition columns with a
    REBALANCE hint: each folder is written by few tasks (no task-times-folder
    explosion of small files), and adaptive execution splits a folder that
    holds a large share of the rows over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder (partition columns included in ``schema``)."""
    return spark.read.schema(schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row.  Nulls are written as empty fields; empty strings
    are written quoted so that they read back as empty strings."""
    (df.write.mode("overwrite")
     .option("header", True)
     .option("timestampFormat", TIMESTAMP_TEXT)
     .option("emptyValue", '""')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("timestampFormat", TIMESTAMP_TEXT)
            .option("emptyValue", "")
            .csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; every string is escaped, never re-interpreted."""
    (df.write.mode("overwrite")
     .option("timestampFormat", TIMESTAMP_TEXT)
     .option("ignoreNullFields", False)
     .json(path))


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.schema(schema)
            .option("mode", "FAILFAST")
            .option("timestampFormat", TIMESTAMP_TEXT)
            .option("multiLine", False)
            .json(path))
