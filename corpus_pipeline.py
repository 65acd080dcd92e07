"""From raw documents to a training mix, one stage after the other.

Each stage takes ``(spark, docs, base_dir)``, where ``docs`` is what its
predecessor kept, and returns what it keeps itself.  ``run`` writes every
stage's result to the cluster's shared folder and starts the next one from
there, so a lost executor repeats no earlier stage.

A stage that removes documents returns the columns that it was given.  An empty
table passes through all stages as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.llm.corpus import read_corpus
from bazaar.llm.decontaminate import remove_contaminated
from bazaar.llm.exact_dups import drop_copies
from bazaar.llm.mixing import emit_copies
from bazaar.llm.near_dups import keep_one
from bazaar.llm.toxicity import remove_toxic
from bazaar.operators.staging import stored


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels, does not reject."""
    return remove_toxic(docs, read_corpus(spark, base_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one(docs)


def without_test_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return remove_contaminated(docs, read_corpus(spark, base_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document as often as its source's target asks for."""
    return emit_copies(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_test_passages),
    ("source mix", mixed_by_source),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix made of the ``documents`` table below ``base_dir``."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
