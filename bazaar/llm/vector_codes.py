"""Short codes for vectors: one byte for each of 16 parts.

Components become whole numbers.  Every part position has a codebook of at most 64
entries; a part's code is the number of its nearest entry.  Codebooks start from
the vectors with the smallest ids and are then twice moved to the mean of their parts.

Nearest entries are found by cells.  A part lies in a cube-shaped cell, and an
entry that is further from the whole cell than another one is at most can be nearest
to nothing in it.  The entries left are remembered for each cell, so only they are
compared with the parts that follow.  All numbers are whole, so every run and every
way of splitting the rows gives the same codes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.corpus import read_corpus
from bazaar.llm.vectors import matrix, same_length
from bazaar.operators.staging import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: A component of 1.0 as a whole number.
SCALE = 256
#: Edge of a cell, as a power of two.
CELL_BITS = 5
#: Cells that one part position of a task remembers before it starts anew.
CELLS = 100_000


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Rows of parts of whole numbers.  They are kept so small that the squared error
    of a vector fits into 64 bits, which concerns components beyond 500,000 only."""
    limit = math.isqrt((1 << 62) // vectors.shape[1]) // 2
    found = np.floor(np.clip(vectors * SCALE, -limit, limit)).astype(np.int64)
    return found.reshape(len(vectors), PARTS, -1)


class Codebook:
    """The entries of one part position, and what each cell has left of them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}

    def remember(self, cells: np.ndarray, keys: list[bytes]) -> None:
        if len(self.cells) > CELLS:
            self.cells.clear()
        new = [i for i, key in enumerate(keys) if key not in self.cells]
        for at in range(0, len(new), 10_000):
            some = new[at:at + 10_000]
            low = (cells[some] << CELL_BITS)[:, None]
            below, above = low - self.entries, self.entries - (low + (1 << CELL_BITS) - 1)
            least = (np.maximum(0, np.maximum(below, above)) ** 2).sum(2)
            most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
            left = least <= most.min(1, keepdims=True)
            self.cells.update((keys[i], np.flatnonzero(own)) for i, own in zip(some, left, strict=True))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each part's nearest entry, the first if several are, and the squared distance."""
        width = parts.shape[1] * 8
        rows = np.ascontiguousarray(parts >> CELL_BITS).view(f"V{width}").ravel()
        known, cell = np.unique(rows, return_inverse=True)
        keys = [k.tobytes() for k in known]
        self.remember(np.frombuffer(known.tobytes(), np.int64).reshape(len(known), -1), keys)
        choices = [self.cells[k] for k in keys]
        size = np.array([len(c) for c in choices])
        first, count = np.cumsum(size) - size, size[cell]
        start = np.cumsum(count) - count
        entry = np.concatenate(choices)[np.arange(count.sum()) + np.repeat(first[cell] - start, count)]
        distance = ((np.repeat(parts, count, axis=0) - self.entries[entry]) ** 2).sum(1)
        least = np.minimum.reduceat(distance, start)
        tied = np.where(distance == np.repeat(least, count), entry, ENTRIES)
        return np.minimum.reduceat(tied, start), least


def coded(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray,
          length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each batch (embedding first) with its parts, their codes and squared distances."""
    books = [Codebook(entries) for entries in codebooks]
    for batch in batches:
        for at in range(0, batch.num_rows, 20_000):
            some = batch.slice(at, 20_000)
            parts = whole_numbers(matrix(some.column(0), length))
            codes, errors = (np.stack(x, 1) for x in
                             zip(*(book.nearest(parts[:, p]) for p, book in enumerate(books)), strict=True))
            yield some, parts, codes, errors


def moved(vectors: DataFrame, codebooks: np.ndarray, length: int) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them."""
    width = length // PARTS

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, times = np.zeros((PARTS, ENTRIES, width), np.int64), np.zeros((PARTS, ENTRIES), np.int64)
        for _, parts, codes, _ in coded(batches, codebooks, length):
            for p in range(PARTS):
                np.add.at(sums[p], codes[:, p], parts[:, p])
                times[p] += np.bincount(codes[:, p], minlength=ENTRIES)
        part, entry = np.nonzero(times)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(part, width)), pa.array(np.repeat(entry, width)),
             pa.array(np.tile(np.arange(width), len(part))), pa.array(sums[part, entry].ravel()),
             pa.array(np.repeat(times[part, entry], width))], ["part", "entry", "place", "total", "times"])

    found = (vectors.select("embedding")
             .mapInArrow(add_up, "part bigint, entry bigint, place bigint, total bigint, times bigint")
             .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("times").alias("times")))
    codebooks = codebooks.copy()
    for row in found.collect():  # one row for each number in the codebooks at most
        codebooks[row.part, row.entry, row.place] = row.total // row.times
    return codebooks


def fit_codebooks(vectors: DataFrame, length: int) -> np.ndarray:
    """Entries by part, number and position, from all ``vectors`` (vec_id, embedding)."""
    if length % PARTS:
        raise ValueError(f"vectors of {length} components have no {PARTS} equal parts")
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(ENTRIES).collect()
    codebooks = whole_numbers(np.array([row[0] for row in first], float)).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        codebooks = moved(vectors, codebooks, length)
    return codebooks


def vector_codes(vectors: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for rows (vec_id, embedding, label).

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared
    distance to what the code stands for, and ``label_error`` the sum of the errors
    under a label, null being one.  Vectors that are null or empty, hold a null, an
    infinite or undefined number, or are not as long as the one with the smallest id,
    give no row.  Repeated rows and ids are coded one by one, more columns are ignored,
    and an empty table gives an empty result.
    """
    good, length = same_length(vectors.select("vec_id", "embedding", "label"))
    schema = "vec_id bigint, label int, code string, error bigint"
    if length:
        codebooks = fit_codebooks(good, length)
    else:
        codebooks = np.empty((PARTS, 0, 0), np.int64)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, errors in coded(batches, codebooks, length):
            digits = codes.astype(np.uint8).tobytes().hex()
            texts = [digits[at:at + 2 * PARTS] for at in range(0, len(digits), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(texts, pa.string()),
                                              pa.array(errors.sum(1))], ["vec_id", "label", "code", "error"])

    label = F.col("label").cast("int").alias("label")
    found = stored(good.select("embedding", F.col("vec_id").cast("bigint"), label).mapInArrow(encode, schema), "codes")
    totals = found.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (found.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def vector_codes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all usable vectors of the ``embeddings`` table."""
    return vector_codes(read_corpus(spark, base_dir, "embeddings"))
