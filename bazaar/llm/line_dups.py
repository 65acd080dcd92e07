"""Repeated lines across a corpus, near copies included.

Lines are compared without case and outer blanks.  Each is a set of eight-character
shingles, a shorter one a single shingle.  Its MinHash signature has 120 values: one
hash function deals the shingles into as many bins, the smallest of each bin counts,
and an empty bin borrows from the next one.  Lines that agree in all six values of
any of 20 bands meet in a list.  In every list the full sets are compared, and a
distributed union-find joins the links of at least 80 percent similarity into groups.
Only compared links are followed, so unlike lines never chain groups together.  Of
each group the first line stays, by doc_id and position.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.corpus import fresh_name, read_corpus
from bazaar.llm.linking import LINKS, block_pairs, link_sets, runs, stars
from bazaar.llm.membership import id_filter, maybe_among
from bazaar.llm.words import BLOCK_BYTES, mix
from bazaar.operators.components import components
from bazaar.operators.staging import stored

SHINGLE = 8
SIMILARITY = 80  # percent
#: Lines with just this similarity agree in a band with a chance of 99.8 percent.
BANDS, ROWS = 20, 6
BINS = BANDS * ROWS
#: Characters of a list that one block may have.
LIST_CHARS = 4_000_000
#: Lines times distinct shingles of a list that is compared as one matrix.
MATRIX_CELLS = 1_000_000

#: Band keys are shuffled in parts by their first bits, this many keys at once.
PART_BITS, PACKED_KEYS = 12, 1_000_000

#: Lines worked on at once, so that the number of a bin fits into 24 bits.
MOST_LINES = 130_000

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def comparable(texts: pa.Array) -> pa.ListArray:
    """The lines of each text as they are compared; a null text is an empty one."""
    lines = pc.split_pattern(pc.utf8_lower(texts.fill_null("")), "\n")
    return pa.ListArray.from_arrays(lines.offsets, pc.utf8_trim_whitespace(lines.flatten()))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The base and its inverse to the powers of 0 to ``size``, modulo 2**64."""
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(size, b, np.uint64)))
                 for b in (_BASE, pow(_BASE, -1, 1 << 64)))


@cache
def usual_powers() -> tuple[np.ndarray, np.ndarray]:
    """Enough for all blocks but those of a single long text."""
    return powers(BLOCK_BYTES)


class Lines:
    """Hashes of lines and of their shingles."""

    def __init__(self, lines: pa.StringArray):
        self.count = len(lines)
        chars = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le"), np.uint32)
        self.first = np.concatenate(([0], np.cumsum(pc.utf8_length(lines).to_numpy(), dtype=np.int64)))
        up, self.down = usual_powers() if len(chars) <= BLOCK_BYTES else powers(len(chars))
        self.sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum((chars + np.uint64(1)) * up[:len(chars)], out=self.sums[1:])
        #: One number for each line; the empty line has 0.
        self.id = self._hash(self.first[:-1], self.first[1:]).view(np.int64)
        self.id[self.first[:-1] == self.first[1:]] = 0

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Every shingle and the number of its line; a short line is one shingle."""
        size = np.diff(self.first)
        line = np.repeat(np.arange(self.count), size)
        inside = line[:1 - SHINGLE] == line[SHINGLE - 1:]
        found = mix((self.sums[SHINGLE:] - self.sums[:-SHINGLE]) * self.down[:max(0, len(line) - SHINGLE + 1)])
        short = np.flatnonzero((size > 0) & (size < SHINGLE))
        return (np.concatenate((line[:1 - SHINGLE][inside], short)),
                np.concatenate((found[inside], self.id[short].view(np.uint64))))

    def sets(self) -> tuple[np.ndarray, np.ndarray, int]:
        """The shingles of each line without repeats, where each line's begin, and the bits of a shingle.

        A value is the line's number, then a shingle's hash in the lower bits, so all values are sorted.
        """
        line, shingle = self.shingles()
        bits = 64 - self.count.bit_length()
        found = np.sort(line.astype(np.uint64) << np.uint64(bits) | shingle >> np.uint64(64 - bits))
        found = found[np.append(True, found[1:] != found[:-1])] if len(found) else found
        return found, np.searchsorted(found, np.arange(self.count + 1, dtype=np.uint64) << np.uint64(bits)), bits

    def bands(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all bands of the lines that have shingles, and the ids of their lines."""
        line, shingle = self.shingles()
        # Sorted by bin, then shingle, in one number: the first of each bin is its smallest.
        own = (shingle & np.uint64(0xFFFFFF)) * np.uint64(BINS) >> np.uint64(24)
        bins = line.astype(np.uint64) * np.uint64(BINS) + own
        dealt = np.sort(bins << np.uint64(40) | shingle >> np.uint64(24))
        bins = (dealt >> np.uint64(40)).astype(np.int64)
        new = np.ones(len(bins), bool)
        new[1:] = bins[1:] != bins[:-1]
        filled, least = bins[new], dealt[new] & np.uint64((1 << 40) - 1)
        if not len(filled):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        # An empty bin takes the value of the next filled one of its line, the last ones that of the first.
        source = np.full((self.count, BINS), len(filled), np.int32)
        source.ravel()[filled] = np.arange(len(filled), dtype=np.int32)
        source = np.minimum.accumulate(source[:, ::-1], axis=1)[:, ::-1]
        used = np.flatnonzero(source[:, 0] < len(filled))
        source = source[used]
        source = np.where(source < len(filled), source, source[:, :1])
        # Neighbouring bins, which often share a value, are in different bands.
        values = least[source].reshape(len(used), ROWS, BANDS)
        keys = np.zeros((len(used), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            keys = mix(keys + values[:, row])
        return keys.ravel().view(np.int64), np.repeat(self.id[used], BANDS)


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of about a block's length."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + BLOCK_BYTES // 2, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def distinct_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StringArray]:
    for batch in batches:
        for texts in blocks(batch.column(0)):
            lines = pc.unique(comparable(texts).flatten())
            for start in range(0, len(lines), MOST_LINES):
                yield lines.slice(start, MOST_LINES)


def band_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (part, keys, ids): the band keys of many lines, dealt by their first bits.

    Shuffling lists of keys costs far less than shuffling a row for each key.
    """
    held, size = [], 0
    for lines in distinct_lines(batches):
        held.append(Lines(lines).bands())
        size += len(held[-1][0])
        if size >= PACKED_KEYS:
            yield packed(held)
            held, size = [], 0
    if held:
        yield packed(held)


def packed(bands: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    keys, ids = (np.concatenate(x) for x in zip(*bands, strict=True))
    part = (keys.view(np.uint64) >> np.uint64(64 - PART_BITS)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=1 << PART_BITS))
    filled = np.flatnonzero(np.diff(ends, prepend=0))
    offsets = pa.array(np.append(0, ends[filled]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(filled, pa.int32()), *(pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (keys, ids))],
        ["part", "keys", "ids"])


def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lines in distinct_lines(batches):
        yield pa.RecordBatch.from_arrays([pa.array(Lines(lines).id), lines], ["id", "line"])


def meeting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(list, id) for lines that share a key, from rows of ``band_keys`` sorted by part.

    A list is named by its lines, so near copies that meet in many bands make one list.
    """
    for rows in runs(batches, 1):
        yield lists_of(*(pc.list_flatten(rows.column(c)).to_numpy() for c in ("keys", "ids")))


def lists_of(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """(list, id) of the ``keys`` that several ids have."""
    order = np.argsort(keys)
    keys = keys[order]
    again = keys[1:] == keys[:-1]
    # Most keys occur once; only the others are sorted by id too.
    shared = np.append(again, False) | np.append(False, again) if len(keys) else np.empty(0, bool)
    keys, ids = keys[shared], ids[order[shared]]
    order = np.lexsort((ids, keys))
    rows = np.stack([keys[order], ids[order]], 1)
    rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(1))] if len(rows) else rows
    keys, ids = rows[:, 0], rows[:, 1]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    size = np.diff(np.append(first, len(keys)))
    name = mix(np.add.reduceat(mix(ids.view(np.uint64)), first) + size.astype(np.uint64)) if len(first) else first
    shared = np.repeat(size > 1, size)
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(name, size)[shared].view(np.int64)), pa.array(ids[shared])],
                                      ["list", "id"])


def whole_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows (list, one, two, id, line) of complete lists, about a block of text at once,
    and where each list starts."""
    held, size = [], 0

    def starts(table: pa.Table) -> np.ndarray:
        keys = [table.column(k).to_numpy() for k in range(3)]
        return np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0)))

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            held.append(batch.slice(at, 1000))
            size += pc.sum(pc.binary_length(held[-1].column("line"))).as_py()
            if size < BLOCK_BYTES // 2:
                continue
            table = pa.Table.from_batches(held)
            first = starts(table)
            if len(first) > 1:
                yield table.slice(0, first[-1]), first[:-1]
            # The last list may go on.
            table = table.slice(first[-1])
            held, size = table.to_batches(), pc.sum(pc.binary_length(table.column("line"))).as_py() if len(first) > 1 else 0
    if held:
        table = pa.Table.from_batches(held)
        yield table, starts(table)


def similar_sets(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A group number for every set, as from ``link_sets``.  Small lists are compared as one matrix."""
    size = np.diff(first)
    known, code = np.unique(values, return_inverse=True)
    if len(size) * len(known) > MATRIX_CELLS:
        return link_sets(values, first, lambda i, others, overlap: 100 * overlap >= SIMILARITY * (
            size[i] + size[others] - overlap))
    has = np.zeros((len(size), len(known)), np.float32)
    has[np.repeat(np.arange(len(size)), size), code] = 1
    overlap = (has @ has.T).astype(np.int64)
    linked = 100 * overlap >= SIMILARITY * (size[:, None] + size - overlap)
    group = np.arange(len(size))
    while True:
        least = np.where(linked, group, len(size)).min(axis=1)
        if (least == group).all():
            return group
        group = least


def exact_links(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between rows (list, one, two, id, line) whose full sets are similar."""
    for table, start in whole_lists(rows):
        ids = table.column("id").to_numpy()
        values, first, bits = Lines(table.column("line").combine_chunks()).sets()
        size = np.diff(first)
        members = np.diff(np.append(start, len(ids)))

        # Most lists are near copies of their first line; all lines are compared with that one at once.
        head = np.repeat(start, members)
        away = np.repeat((np.arange(len(ids)) - head).astype(np.uint64) << np.uint64(bits), size)
        wanted = values - away  # the same shingle of the list's first line
        same = values[np.searchsorted(values, wanted)] == wanted
        overlap = np.diff(np.append(0, np.cumsum(same))[first])
        near = 100 * overlap >= SIMILARITY * (size + size[head] - overlap)
        whole = np.logical_and.reduceat(near, start)
        least = np.repeat(np.minimum.reduceat(ids, start), members)
        linked = np.repeat(whole, members) & (ids != least)
        found = [(ids[linked], least[linked])]

        values &= np.uint64((1 << bits) - 1)
        mixed = ~whole & (members > 2)
        for low, n in zip(start[mixed], members[mixed], strict=True):
            own = first[low:low + n + 1]
            found.append(stars(ids[low:low + n], similar_sets(values[own[0]:own[-1]], own - own[0])))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])


def similar_lines(docs: DataFrame) -> DataFrame:
    """(id, component) of lines that have near copies; equal lines share an id."""
    lists = stored(docs.select("text").mapInArrow(band_keys, "part int, keys array<bigint>, ids array<bigint>")
                   .repartition("part").sortWithinPartitions("part")
                   .mapInArrow(meeting, "list bigint, id bigint").distinct(), "lists")
    among = maybe_among(id_filter(lists.select("id").distinct()))
    texts = (docs.select("text").mapInArrow(identified, "id bigint, line string").where(among(F.col("id")))
             .groupBy("id").agg(F.min("line").alias("line")))
    found = stored(texts.join(lists, "id"), "lines")
    sizes = found.groupBy("list").agg(F.ceil(F.sum(F.char_length("line")) / LIST_CHARS).alias("parts"))
    dealt = block_pairs(found.join(sizes, "list"), "list", F.col("parts"), F.xxhash64("id"))
    full = (dealt.select("list", "one", "two", "id", "line")
            .repartition("list", "one", "two").sortWithinPartitions("list", "one", "two"))
    return components(full.mapInArrow(exact_links, LINKS))


def repeated_by_text(docs: DataFrame) -> DataFrame:
    """``repeated_lines`` with the hash of the text, by which rows that share an id differ."""
    @F.arrow_udf("array<bigint>")
    def line_ids(texts: pa.Array) -> pa.Array:
        found = []
        for part in blocks(texts):
            lines = comparable(part)
            found.append(pa.ListArray.from_arrays(lines.offsets, pa.array(Lines(lines.flatten()).id)))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int64()))

    numbered = stored(docs.select("doc_id", F.xxhash64("text").alias("hash"), line_ids("text").alias("ids")), "line-ids")
    lines = numbered.select("doc_id", "hash", F.posexplode("ids").alias("line", "id")).where("id <> 0")
    group = F.coalesce("component", "id").alias("group")
    placed = lines.join(similar_lines(docs), "id", "left").select(group, F.struct("doc_id", "hash", "line").alias("at"))
    firsts = placed.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = (placed.join(firsts, "group").where("at <> first")
               .groupBy(F.col("at.doc_id").alias("owner"), F.col("at.hash").alias("of"))
               .agg(F.array_sort(F.collect_set("at.line")).alias("dropped")))
    return (numbered.join(dropped, (F.col("doc_id") == F.col("owner")) & (F.col("hash") == F.col("of")), "left")
            .select("doc_id", "hash", F.size("ids").cast("long").alias("n_lines"),
                    F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, dropped) for every row of ``docs`` (doc_id, text).

    ``dropped`` holds the numbers, from 0, of the lines that go because an equal
    or similar one came before, in this document or in one with a smaller id.
    Empty lines stay; null and empty texts are one.  A row without an id keeps all
    its lines; rows that share an id and text are treated alike, and texts that share
    an id each lose their own lines.  An empty table gives an empty result, and texts
    of any length are read whole.
    """
    return repeated_by_text(docs).drop("hash")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with texts that have lost their repeated lines."""
    gone, owner, of = (fresh_name(docs, name) for name in ("gone", "owner", "of"))
    found = (repeated_by_text(docs).where(F.size("dropped") > 0)
             .groupBy(F.col("doc_id").alias(owner), F.col("hash").alias(of)).agg(F.max("dropped").alias(gone)))
    lines = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col(gone), i))
    return (docs.join(found, (F.col("doc_id") == F.col(owner)) & (F.xxhash64("text") == F.col(of)), "left")
            .withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(lines, "\n")))
            .drop(gone, owner, of))


def repeated_lines_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which lines of every document repeat an earlier one of the corpus."""
    return (repeated_lines(read_corpus(spark, base_dir, "documents"))
            .withColumn("n_dropped", F.size("dropped").cast("long")))
