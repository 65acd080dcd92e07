"""Near-duplicate documents by bottom-k sketches.

A document's set holds the hashes of its five-word shingles; its sketch the 32
smallest.  Two sets that are 75 percent equal share about that part of their
sketches.  The steps:

1. Documents with equal sets become one.
2. Inverted lists of sketch values bring documents together.  Each document is
   listed under its rarest values only, just so many that two similar ones must
   meet: a passage that thousands share makes no list where its documents have
   more of their own.
3. In each list the sketch of the union estimates how similar two sets are.
   Those that may be are gathered into candidate groups.
4. In each candidate group the full sets are compared, and every link that
   counts is one between full sets.

A similar pair is missed only if fewer than 11 of 32 draws with a chance of 0.75
succeed, once in four million.  Lists and groups of any size are dealt out in
bounded blocks of which every two meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.corpus import fresh_name, read_corpus
from bazaar.llm.linking import LINKS, block_pairs, link_sets, runs, stars
from bazaar.llm.words import Block, WordHasher, mix, white_space_words
from bazaar.operators.components import components
from bazaar.operators.staging import stored

WORDS = 5
SIMILARITY = 75  # percent
SKETCH = 32
#: Common values of two full sketches from which on their sets are compared.
ENOUGH = 11
#: Rows of a list, and shingles of a candidate group, that one block may have.
LIST_ROWS = 5_000
GROUP_SHINGLES = 4_000_000


def shingle_sets(block: Block, size: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted set of each text; one with fewer words is one shingle."""
    found, at = block.windows(size)
    ends = np.searchsorted(at, block.first)
    for i in range(len(block.first) - 1):
        words = block.hash[block.first[i]:block.first[i + 1]]
        if 0 < len(words) < size:
            yield mix(np.bitwise_xor.reduce(mix(words + np.arange(1, len(words) + 1, dtype=np.uint64)),
                                            keepdims=True) + np.uint64(len(words)))
        else:
            yield np.unique(found[ends[i]:ends[i + 1]])


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: n (size of its set), two hashes of the whole set, and its sketch."""
    @F.arrow_udf("n bigint, one bigint, two bigint, sketch array<bigint>")
    def sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(white_space_words())
        for batch in texts:
            n, one, two, least = [], [], [], []
            for block in hasher.blocks(batch):
                for own in shingle_sets(block):
                    n.append(len(own))
                    one.append(int(own.sum(dtype=np.uint64).view(np.int64)))
                    two.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)))
                    least.append(own[:SKETCH].view(np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(least, pa.list_(pa.int64()))], ["n", "one", "two", "sketch"])

    return docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")


def needed(size: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Sketch values that a set of this size has in common with any similar one."""
    least = -(-size * similarity // 100)
    return np.where(size * 100 <= SKETCH * similarity, least, np.minimum(least, ENOUGH))


def candidate_links(lists: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between rows (value, one, two, doc_id, sketch) of a list whose sets may be similar."""
    for table in runs(lists, 3):
        if table.num_rows < 2:
            continue
        ids = table.column("doc_id").to_numpy()
        own = [np.asarray(s, np.int64).view(np.uint64) for s in table.column("sketch").to_numpy()]
        size = np.array([len(s) for s in own])
        enough = needed(size)

        def similar(i: int, others: np.ndarray, overlap: np.ndarray) -> np.ndarray:
            near = overlap >= np.maximum(enough[i], enough[others])
            for k in np.flatnonzero(near):
                union = np.union1d(own[i], own[others[k]])[:SKETCH]
                common = np.isin(union, own[i]) & np.isin(union, own[others[k]])
                near[k] = common.sum() >= needed(np.array(len(union)))
            return near

        first = np.concatenate(([0], np.cumsum(size)))
        a, b = stars(ids, link_sets(np.concatenate(own), first, similar))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def exact_links(groups: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between rows (component, one, two, doc_id, text) whose full sets are similar."""
    hasher = WordHasher(white_space_words())
    for table in runs(groups, 3):
        own = [s for block in hasher.blocks(table.column("text")) for s in shingle_sets(block)]
        size = np.array([len(s) for s in own])

        def similar(i: int, others: np.ndarray, overlap: np.ndarray) -> np.ndarray:
            return 100 * overlap >= SIMILARITY * (size[i] + size[others] - overlap)

        first = np.concatenate(([0], np.cumsum(size)))
        a, b = stars(table.column("doc_id").to_numpy(), link_sets(np.concatenate(own), first, similar))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def candidate_lists(sets: DataFrame) -> DataFrame:
    """Rows (value, doc_id, sketch): every set under its rarest sketch values."""
    listed = sets.select("doc_id", F.explode("sketch").alias("value"))
    shared = listed.groupBy("value").agg(F.count("*").alias("times")).where("times > 1")
    size = F.size("sketch")
    least = F.ceil(size * SIMILARITY / 100)
    overlap = F.when(size * 100 <= SKETCH * SIMILARITY, least).otherwise(F.least(least, F.lit(ENOUGH)))
    # Values that no other set has are the rarest, so they use up the first places.
    alone = size - F.size("shared")
    ranked = F.slice(F.array_sort("shared"), F.lit(1), F.greatest(F.lit(0), size - overlap + 1 - alone).cast("int"))
    own = listed.join(shared, "value").groupBy("doc_id").agg(
        F.collect_list(F.struct("times", "value")).alias("shared"))  # at most a sketch
    return (own.join(sets.select("doc_id", "sketch"), "doc_id")
            .select("doc_id", "sketch", F.explode(ranked).alias("entry"))
            .select("entry.value", "entry.times", "doc_id", "sketch"))


def with_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable over links between documents
    whose sets are at least 75 percent equal.  Null and wordless texts have no
    shingles and no links, and a row without an id has no component.  Rows that
    share an id are one document, linked to what any of them is linked to.
    """
    all_sets = stored(sketches(docs.select("doc_id", "text")), "sketches")
    # Equal sets are one from here on, under the smallest id; copies meet before the shuffle.
    equal = (all_sets.where("n > 0 AND doc_id IS NOT NULL").groupBy("n", "one", "two")
             .agg(F.min("doc_id").alias("first_id")))
    sets = all_sets.join(equal, ["n", "one", "two"]).where("doc_id = first_id").select("doc_id", "sketch")
    lists = block_pairs(candidate_lists(sets), "value", F.ceil(F.col("times") / LIST_ROWS), F.xxhash64("doc_id"))
    near = (lists.select("value", "one", "two", "doc_id", "sketch").repartition("value", "one", "two")
            .sortWithinPartitions("value", "one", "two").mapInArrow(candidate_links, LINKS))
    candidates = components(near)
    members = candidates.unionByName(
        candidates.select(F.col("component").alias("id"), "component").distinct())

    weighed = members.join(all_sets.select(F.col("doc_id").alias("id"), "n"), "id")
    blocks = weighed.groupBy("component").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("parts"))
    dealt = block_pairs(members.join(blocks, "component"), "component", F.col("parts"), F.xxhash64("id"))
    full = (docs.select(F.col("doc_id").alias("id"), "text").join(dealt, "id")
            .select("component", "one", "two", F.col("id").alias("doc_id"), "text")
            .repartition("component", "one", "two").sortWithinPartitions("component", "one", "two"))
    found = components(full.mapInArrow(exact_links, LINKS))

    smallest = (equal.join(found, F.col("first_id") == F.col("id"), "left")
                .select("n", "one", "two", F.coalesce("component", "first_id").alias("component_id")))
    return all_sets.join(smallest, ["n", "one", "two"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id."""
    gone = fresh_name(docs, "gone")
    away = with_components(docs).where("doc_id <> component_id").select(F.col("doc_id").alias(gone)).distinct()
    return docs.join(away, F.col("doc_id") == F.col(gone), "left_anti")


def near_copies_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the group of near copies that it is in."""
    found = with_components(read_corpus(spark, base_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
