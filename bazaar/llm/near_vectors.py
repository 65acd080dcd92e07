"""Groups of near copies among embeddings, through an index of short codes.

Equal vectors become one first.  Then:

1. Every vector goes to the inverted list of its nearest coarse centroid.
2. It is also compared with other lists, as far as a vector with the wanted cosine
   may lie there: a list is left out if its border is more than three standard
   deviations of such a difference away.
3. In a list, what a vector differs by from the centroid is coded in subspaces, one
   entry of a small codebook each.  Distances from a vector to all codes are sums of
   looked-up values.  How far off each code is was stored with it, so nothing
   within reach is sorted out here.
4. What is left is compared by the exact cosine.

Centroids and codebooks are fitted on at most SAMPLE vectors; all vectors are indexed
and looked up.  Long lists are dealt out in blocks, and those that look something up
pass by a block in a stream.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.corpus import read_corpus
from bazaar.llm.vectors import matrix, same_length
from bazaar.operators.clusters import fit_centroids, squared_distances
from bazaar.operators.components import components
from bazaar.operators.staging import stored

COSINE = 0.95
#: Distance of two vectors of length one that have this cosine.
REACH = math.sqrt(2 - 2 * COSINE)
#: Vectors that centroids and codebooks are fitted on, at most.
SAMPLE = 20_000
#: Inverted lists at most; up to there half the square root of the number of vectors.
LISTS = 2048
#: Standard deviations of a difference, spread evenly over all directions, that a search covers.
MARGIN = 3
SUBSPACES, ENTRIES = 8, 64
#: Vectors of a list in one block, and distances worked out at once.
BLOCK = 5_000
DISTANCES = 2_000_000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that no square leaves the range of doubles."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


@dataclass
class Index:
    centroids: np.ndarray
    subspaces: list[np.ndarray]  # their components
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Index:
        centroids = fit_centroids(sample, lists)
        centroids = centroids[(centroids ** 2).sum(1) > 1e-12]
        centroids = unit(centroids) if len(centroids) else sample[:1]
        rest = sample - centroids[(sample @ centroids.T).argmax(1)]
        subspaces = [s for s in np.array_split(np.arange(sample.shape[1]), SUBSPACES) if len(s)]
        return cls(centroids, subspaces, [fit_centroids(rest[:, s], ENTRIES) for s in subspaces])

    def lists(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own list, and which of those before it may hold near copies."""
        near = vectors @ self.centroids.T
        own = near.argmax(1)
        apart = np.sqrt(np.maximum(0, 2 - 2 * self.centroids @ self.centroids.T))[own]
        width = MARGIN * REACH / math.sqrt(vectors.shape[1])
        within = near.max(1, keepdims=True) - near <= width * apart
        return own, within & (np.arange(len(self.centroids)) < own[:, None])


class Block:
    """Coded vectors of one list."""

    def __init__(self, index: Index, number: int, ids: np.ndarray, times: np.ndarray, vectors: np.ndarray):
        self.index, self.centroid = index, index.centroids[number]
        self.ids, self.times, self.vectors = ids, times, vectors
        rest = vectors - self.centroid
        self.codes = [squared_distances(rest[:, s], book).argmin(1)
                      for s, book in zip(index.subspaces, index.codebooks, strict=True)]
        off = sum(((rest[:, s] - book[code]) ** 2).sum(1)
                  for s, book, code in zip(index.subspaces, index.codebooks, self.codes, strict=True))
        self.limit = (REACH + np.sqrt(off) + 1e-6) ** 2

    def near(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number of a given vector, number in the block) with the wanted cosine."""
        rest = vectors - self.centroid
        distance = np.zeros((len(vectors), len(self.ids)), np.float32)
        for s, book, code in zip(self.index.subspaces, self.index.codebooks, self.codes, strict=True):
            distance += squared_distances(rest[:, s], book).astype(np.float32)[:, code]
        a, b = np.nonzero(distance <= self.limit.astype(np.float32))
        good = np.concatenate([np.einsum("ij,ij->i", vectors[a[at:at + 50_000]], self.vectors[b[at:at + 50_000]]) >= COSINE
                               for at in range(0, len(a), 50_000)] or [np.empty(0, bool)])
        return a[good], b[good]


def joined(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of ``n`` numbers that each is linked to, over links ``a`` to ``b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def counted_links(batches: Iterable[pa.RecordBatch], index: Index, length: int) -> Iterator[pa.RecordBatch]:
    """(id, links, root) from rows (list, block, asking, id, times, own, embedding), the
    members of each block first: links of an id, and an id that it is linked to."""
    key, held, block = None, [], None
    for batch in batches:
        lists, blocks, asking = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
        ids, times, own = (batch.column(k).to_numpy() for k in (3, 4, 5))
        vectors = unit(matrix(batch.column(6), length)) if len(ids) else np.empty((0, length))
        turns = np.flatnonzero((np.diff(lists) != 0) | (np.diff(blocks) != 0) | (np.diff(asking.astype(np.int8)) != 0)) + 1
        for low, high in zip([0, *turns], [*turns, len(ids)], strict=True):
            if low == high:
                continue
            if (lists[low], blocks[low]) != key:
                key, held, block = (lists[low], blocks[low]), [], None
            if not asking[low]:
                held.append((ids[low:high], times[low:high], vectors[low:high]))
                continue
            if block is None:
                if not held:
                    continue
                block = Block(index, key[0], *(np.concatenate(x) for x in zip(*held, strict=True)))
            step = max(1, DISTANCES // len(block.ids))
            for at in range(low, high, step):
                some = slice(at, min(high, at + step))
                a, b = block.near(vectors[some])
                # In its own list every pair would be found from both sides.
                once = (own[some][a] != key[0]) | (ids[some][a] > block.ids[b])
                a, b = a[once], b[once]
                nodes, number = np.unique(np.concatenate((ids[some][a], block.ids[b])), return_inverse=True)
                links = np.zeros(len(nodes), np.int64)
                np.add.at(links, number, np.concatenate((block.times[b], times[some][a])))
                root = joined(number[:len(a)], number[len(a):], len(nodes))
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(nodes[root])],
                                                 ["id", "links", "root"])


def links_of(distinct: DataFrame, length: int) -> DataFrame:
    """(id, links, root), several rows for an id, for distinct vectors (id, times, embedding)."""
    lists = max(1, min(LISTS, round(math.sqrt(distinct.count()) / 2)))
    sample = distinct.orderBy(F.xxhash64("id")).select("embedding").limit(SAMPLE).toArrow()["embedding"]
    index = Index.fit(unit(matrix(sample.combine_chunks(), length)), lists)
    known = distinct.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("own int, others array<int>")
    def lists_of(embeddings: pa.Array) -> pa.Array:
        own, others = [], []
        for at in range(0, len(embeddings), 1000):
            numbers, within = known.value.lists(unit(matrix(embeddings.slice(at, 1000), length)))
            own.extend(numbers)
            others.extend(np.flatnonzero(row) for row in within)
        return pa.StructArray.from_arrays([pa.array(own, pa.int32()), pa.array(others, pa.list_(pa.int32()))],
                                          ["own", "others"])

    placed = stored(distinct.withColumn("lists", lists_of("embedding")).select("*", "lists.*").drop("lists"), "lists")
    blocks = F.broadcast(placed.groupBy(F.col("own").alias("list"))  # at most LISTS rows
                         .agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    content = ["id", "times", "own", "embedding"]
    members = (placed.withColumn("list", F.col("own")).join(blocks, "list")
               .select("list", F.pmod(F.xxhash64("id"), "blocks").alias("block"), F.lit(False).alias("asking"), *content))
    asking = (placed.withColumn("list", F.explode(F.array_append("others", F.col("own")))).join(blocks, "list")
              .select("list", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"),
                      F.lit(True).alias("asking"), *content))
    return (members.unionAll(asking).repartition("list", "block").sortWithinPartitions("list", "block", "asking")
            .mapInArrow(lambda batches: counted_links(batches, known.value, length), "id bigint, links bigint, root bigint"))


def near_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` is the number of other vectors with a cosine of at least 0.95,
    ``component_id`` the smallest id reachable over such links.  Vectors that are
    null, empty or zero, hold a null, an infinite or undefined number, or are not as
    long as the usable one with the smallest id are linked with nothing, and neither
    are rows without an id.  Rows that share an id count together.  More columns are
    ignored, and an empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    good, length = same_length(rows.where("vec_id IS NOT NULL").where(F.exists("embedding", lambda x: x != 0)))
    alone = F.lit(0).cast("bigint")
    if not length:
        return rows.select("vec_id", alone.alias("n_links"), F.col("vec_id").alias("component_id"))
    distinct = stored(good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("times")), "distinct")
    links = stored(links_of(distinct, length), "links")
    groups = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
             .select(F.col("embedding").alias("vector"), (F.coalesce("links", alone) + F.col("times") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    same = (F.col("embedding") == F.col("vector")) & F.col("vec_id").isNotNull()
    return rows.join(known, same, "left").select(
        "vec_id", F.coalesce("n_links", alone).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_vectors_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every vector of the ``embeddings`` table, the group of near copies it is in."""
    found = near_vectors(read_corpus(spark, base_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
