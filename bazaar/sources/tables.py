"""Loading tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.session import ensure_utc
from bazaar.sources.schemas import ddl_of


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base_dir`` with its declared schema.

    The read is lazy: Catalyst prunes the columns a report does not use and
    pushes its filters into the Parquet scan.
    """
    ensure_utc(spark)
    return spark.read.schema(ddl_of(name)).parquet(table_path(base_dir, name))


class Tables:
    """Attribute access to the tables of one data folder: ``Tables(spark, d).purchases``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
