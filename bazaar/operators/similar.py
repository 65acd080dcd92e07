"""The most similar vectors of every vector, through an index of cells.

Vectors are dealt to cells around centroids.  Each vector looks through its nearest
cells until they hold ``searched`` vectors, so the work for one does not grow with
the table, and the wanted number of others is always found.  Equal vectors ask once,
and no more of them than an answer can name are in the index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.clusters import fit_centroids
from bazaar.operators.ranking import top_k_per_group
from bazaar.operators.staging import stored

#: Vectors that the centroids are fitted on, at most.
SAMPLE = 50_000
#: Cells at most, and the size they should have up to there.
CELLS = 4096
CELL_ROWS = 500
#: Vectors that one task compares at once: those of a cell's block with a part of the asking ones.
BLOCK = 5_000
ASKING = 400


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def _best_of_cells(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """(id, other, cosine) from rows (cell, block, asking, id, vector), members first: for
    every asking vector the k best of the block, and all that equal the last of them."""
    key, held, block = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        cell, part, asking = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        ids, vectors = batch.column(3).to_numpy(), _unit(batch.column(4))
        turns = np.flatnonzero((np.diff(cell) != 0) | (np.diff(part) != 0) | (np.diff(asking.astype(np.int8)) != 0)) + 1
        for low, high in zip([0, *turns], [*turns, len(ids)], strict=True):
            if (cell[low], part[low]) != key:
                key, held, block = (cell[low], part[low]), [], None
            if not asking[low]:
                held.append((ids[low:high], vectors[low:high]))
                continue
            if block is None and held:
                block = [np.concatenate(x) for x in zip(*held, strict=True)]
            for at in range(low, high if block else low, ASKING):
                # Rounded, so that equal vectors tie.
                cosine = np.round(vectors[at:min(high, at + ASKING)] @ block[1].T, 12)
                last = max(0, cosine.shape[1] - k)
                a, b = np.nonzero(cosine >= np.partition(cosine, last, axis=1)[:, last, None])
                yield pa.RecordBatch.from_arrays([pa.array(ids[at + a]), pa.array(block[0][b]), pa.array(cosine[a, b])],
                                                 ["id", "other", "cosine"])


def most_similar(vectors: DataFrame, k: int, searched: int = 4_000, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(id, other, rnk, cosine): for every row of ``vectors`` (id, vector) the ``k`` others
    with the highest cosine that were found, or all others if there are fewer.

    ``id`` is unique; all vectors have the same length, finite components and one that is
    not zero.  Cosines are rounded to 12 places, and ties go to the smaller id.
    """
    keys = vectors.groupBy("vector").agg(F.min("id").alias("id"))
    # The asking one may be among those found, so one more is looked for.
    members = top_k_per_group(vectors, "vector", [F.col("id")], k + 1).select("id", "vector")
    sample = members.orderBy(F.xxhash64("id")).select("vector").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "id bigint, other bigint, rnk int, cosine double")
    cells = min(CELLS, -(-members.count() // cell_rows))
    centroids = fit_centroids(_unit(sample), cells)
    known = vectors.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("int")
    def own_cell(column: pa.Array) -> pa.Array:
        near = [(_unit(column.slice(at, 1000)) @ known.value.T).argmax(1) for at in range(0, len(column), 1000)]
        return pa.array(np.concatenate(near) if near else [], pa.int32())

    placed = stored(members.withColumn("cell", own_cell("vector")), "cells")
    sizes = np.zeros(len(centroids), np.int64)
    for cell, n in placed.groupBy("cell").count().collect():  # at most CELLS rows
        sizes[cell] = n

    @F.arrow_udf("array<int>")
    def near_cells(column: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(column), 1000):
            order = np.argsort(-(_unit(column.slice(at, 1000)) @ known.value.T), axis=1)
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            found.extend(row[(held < max(searched, k + 1)) & (sizes[row] > 0)] for row, held in zip(order, before, strict=True))
        return pa.array(found, pa.list_(pa.int32()))

    blocks = F.element_at(F.array(*[F.lit(int(-(-n // BLOCK))) for n in sizes]), F.col("cell") + 1).cast("bigint")
    member = placed.select("cell", F.pmod(F.xxhash64("id"), blocks).alias("block"), F.lit(False).alias("asking"), "id", "vector")
    asking = (keys.withColumn("cell", F.explode(near_cells("vector")))
              .select("cell", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("block"),
                      F.lit(True).alias("asking"), "id", "vector"))
    found = (member.unionByName(asking).repartition("cell", "block").sortWithinPartitions("cell", "block", "asking")
             .mapInArrow(lambda batches: _best_of_cells(batches, k + 1), "id bigint, other bigint, cosine double"))
    order = [F.col("cosine").desc(), F.col("other")]
    best = (found.withColumn("rnk", F.row_number().over(Window.partitionBy("id").orderBy(*order)))
            .where(F.col("rnk") <= k + 1).groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("rnk", "other", "cosine"))).alias("best")))
    # Every copy of a vector has the answer of all, without itself.
    others = F.slice(F.filter("best", lambda x: x["other"] != F.col("own")), 1, k)
    answers = keys.join(best, "id").select(F.col("vector").alias("same"), "best")
    return (vectors.withColumnRenamed("id", "own").join(answers, F.col("vector") == F.col("same"))
            .select("own", F.posexplode(others).alias("place", "found"))
            .select(F.col("own").alias("id"), "found.other", (F.col("place") + 1).alias("rnk"), "found.cosine"))
