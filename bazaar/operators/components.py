"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.staging import stored


def components(pairs: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: rows (id, component), where
    component is the smallest id reachable, for every id but the smallest.

    Alternately, every node hands its larger neighbours and its smaller ones to
    the smallest node it knows, until all point to the smallest directly.  Each
    step starts from stored links, so a lost executor does not repeat the others.
    """
    links = stored(pairs.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
                   .where("child <> parent").distinct(), "links")
    while True:
        both = links.select(F.col("child").alias("node"), F.col("parent").alias("other")).unionByName(
            links.select(F.col("parent").alias("node"), F.col("child").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("root")).withColumn("root", F.least("root", "node"))
        links = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("child"), F.col("root").alias("parent")).distinct())
        least = links.groupBy("child").agg(F.min("parent").alias("root"))
        moved = F.explode(F.array(F.struct(F.col("parent").alias("child"), F.col("root").alias("parent")),
                                  F.struct(F.col("child"), F.col("root").alias("parent")))).alias("link")
        links = stored(links.join(least, "child").select(moved).select("link.*")
                       .where("child <> parent").distinct(), "links")
        # Done when nobody has two parents or is a parent with one.
        twice = links.groupBy("child").count().where("count > 1").select("child")
        inner = links.join(links.select(F.col("child").alias("up")), F.col("parent") == F.col("up"), "left_semi")
        if twice.unionAll(inner.select("child")).isEmpty():
            return links.select(F.col("child").alias("id"), F.col("parent").alias("component"))
