"""Mixing sources to target weights.

Each source gets a target number of words.  Its documents are repeated
``floor(rate)`` times, ``rate`` being target over size, plus one copy drawn
with the fraction as probability.  The draw is a hash of the document's id and
a seed, so every rerun, on any cluster, takes the same copies.

A few very long documents would pull independent draws far from the target, so
the draw's threshold is not the fraction itself but the place near it where the
drawn documents' words, summed in hash order, come nearest to what is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.corpus import fresh_name, read_corpus

#: Weights dealt to the sources in order of their names, again and again.
WEIGHTS = (5, 2, 1)
SHARE = 1.5        # words of the mix, per word of the corpus
MOST_REPEATS = 2   # no source is repeated more often
#: Steps in which the threshold is found; one step is that share of a source.
STEPS = 4096


def word_count(text: Column) -> Column:
    """Words between white space; a null text has none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", F.lit(0)).otherwise(
        F.size(F.split(bare, "[ \\t\\n\\x0B\\f\\r]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Target words per source, from rows ``(source, source_size)``.

    Sources share ``share`` times all words by weight.  One whose part would be
    over ``most`` times its size gets just that, and the rest goes to the others
    by weight.  In order of ``size / weight`` the full sources come first, so one
    running sum finds where they end.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    deal = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes
              .withColumn("weight", F.element_at(deal, ((F.row_number().over(by_name) - 1) % len(weights) + 1)))
              .withColumn("limit", F.col("source_size") * F.lit(float(most)))
              .withColumn("room", F.col("limit") / F.col("weight")))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everywhere) * F.lit(float(share))
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    open_level = F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everywhere)
    return (ranked.withColumn("level", level).withColumn("open_level", open_level)
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("open_level") * F.col("weight"), F.col("limit")))
                    .alias("target")))


def _drawn(docs: DataFrame, step: str, seed: int) -> DataFrame:
    spread = F.xxhash64(F.lit(seed), F.col("doc_id"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return docs.withColumn(step, F.pmod(spread, F.lit(STEPS)).cast("int"))


def source_plans(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                 most: float = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """Per source: source_size, target, whole (copies of every document) and
    last (the last step of the draw that gets one copy more; -1: none does)."""
    # One row per source and step, summed before the shuffle: no source is ever in one task.
    steps = (_drawn(docs.select("doc_id", "source", "text"), "step", seed)
             .groupBy("source", "step").agg(F.sum(word_count(F.col("text"))).alias("words")))
    sizes = steps.groupBy("source").agg(F.sum("words").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = (source_targets(sizes, weights, share, most)
               .withColumnRenamed("source", "name")
               .withColumn("whole", F.floor(rate))
               .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    off = F.abs(F.col("running") - F.col("missing"))
    return (steps.withColumn("running", running)
            .join(targets, F.col("source").eqNullSafe(F.col("name")))
            .groupBy("name", "source_size", "target", "whole", "missing")
            .agg(F.min(F.struct(off.alias("off"), F.col("step"))).alias("best"))
            # Taking none may be nearer than taking the first step.
            .select("name", "source_size", "target", "whole",
                    F.when(F.col("missing") <= F.col("best.off"), F.lit(-1))
                    .otherwise(F.col("best.step")).alias("last")))


def mix_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs`` (``doc_id``, ``text``, ``source``):
    doc_id, source, size, source_size, target, copies and taken (words taken).

    A null source is a source of its own and comes last.  Texts without words
    have size 0; a source of only such texts has target 0 and no copies.  Equal
    rows are taken equally often.  An empty table gives an empty result.
    """
    plans = source_plans(docs, seed=seed, **options)
    sized = (_drawn(docs.select("doc_id", "source", "text"), "step", seed)
             .select("doc_id", "source", "step", word_count(F.col("text")).alias("size")))
    copies = F.col("whole") + (F.col("step") <= F.col("last")).cast("long")
    return (sized.join(plans, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def emit_copies(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mixed corpus itself: every row of ``docs`` as often as the mix takes it."""
    plan = F.struct("name", "whole", "last")
    kept, step, again = (fresh_name(docs, n) for n in ("plan", "step", "again"))
    plans = source_plans(docs, seed=seed, **options).select(plan.alias(kept))
    copies = F.col(f"{kept}.whole") + (F.col(step) <= F.col(f"{kept}.last")).cast("long")
    return (_drawn(docs, step, seed)
            .join(plans, F.col("source").eqNullSafe(F.col(f"{kept}.name")))
            .withColumn(again, F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select(docs.columns))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document, and its source's target."""
    return mix_documents(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
