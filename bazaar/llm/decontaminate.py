"""Finding and removing test-set passages in training documents.

Words are runs of letters, digits and non-ASCII characters, A-Z counted as a-z.
Each test item is cut into windows of ten consecutive words; an item with fewer
words is one window.  The hashes of all windows go to every task as one sorted
array, documents are scanned window by window, and every hash that is found is
verified against the item's words before it counts.

A test set whose windows are too many to send to every task is matched by a
shuffle join on the window hash first; each document is then scanned for just
the items that it shares a hash with.  Both ways find the same.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.corpus import fresh_name, read_corpus
from bazaar.llm.words import Block, WordHasher, alphanumeric_words

WINDOW = 10
#: The most text of test items, in bytes, that is sent to every task.
BROADCAST_BYTES = 32 << 20

FOUND = ("n_words bigint, n_hit bigint, items array<string>, "
         "spans array<struct<start: bigint, end: bigint>>")
_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate(_LOWER))


class ItemWindows:
    """The windows of test items, found by their hashes."""

    def __init__(self, items: list[tuple[str, str]], size: int, hasher: WordHasher):
        self.by_hash: dict[int, dict[tuple[str, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        hashes: dict[int, set[int]] = defaultdict(set)
        words = [words_of(text) for _, text in items]
        for block in hasher.blocks(pa.array([" ".join(w) for w in words], pa.string())):
            counts = np.diff(block.first)
            for n in {min(size, int(c)) for c in counts if c}:
                found, first = block.windows(n)
                text = np.searchsorted(block.first, first, "right") - 1
                for value, at, i in zip(found.tolist(), first.tolist(), text.tolist(), strict=True):
                    if n == size or counts[i] == n:
                        item, own, start = items[block.row + i][0], words[block.row + i], at - block.first[i]
                        self.by_hash[value][tuple(own[start:start + n])].add(item)
                        hashes[n].add(value)
        self.hashes = {n: np.array(sorted(v), np.uint64) for n, v in hashes.items()}

    def find(self, block: Block) -> Iterator[tuple[int, int, set[str]]]:
        """First word, number of words and items of every verified occurrence."""
        for n, known in self.hashes.items():
            found, first = block.windows(n)
            slot = np.minimum(np.searchsorted(known, found), len(known) - 1)
            for k in np.flatnonzero(known[slot] == found):
                at = int(first[k])
                text = bytes(block.data[block.start[at]:block.end[at + n - 1]]).decode()
                items = self.by_hash[int(found[k])].get(tuple(words_of(text)))
                if items:
                    yield at, n, items


def scan_block(block: Block, windows: ItemWindows) -> Iterator[dict]:
    """A row of FOUND for each text of the block."""
    edges = np.zeros(len(block.hash) + 1, np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for at, n, own in windows.find(block):
        edges[at] += 1
        edges[at + n] -= 1
        items[int(np.searchsorted(block.first, at, "right")) - 1] |= own
    hit = np.cumsum(edges)[:-1] > 0
    for i in range(len(block.first) - 1):
        a, b = int(block.first[i]), int(block.first[i + 1])
        row = {"n_words": b - a, "n_hit": 0, "items": [], "spans": []}
        if i in items:
            row |= {"n_hit": int(hit[a:b].sum()), "items": sorted(items[i]),
                    "spans": _spans(block, i, a, hit[a:b])}
        yield row


def _spans(block: Block, text: int, a: int, hit: np.ndarray) -> list[dict]:
    """Runs of hit words as positions in the text, counted in characters."""
    turns = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    begin = int(block.border[text])
    ends = np.cumsum((block.data[begin:block.end[a + len(hit) - 1]] & 0xC0) != 0x80)
    chars = np.concatenate(([0], ends))
    return [{"start": int(chars[block.start[a + i] - begin]), "end": int(chars[block.end[a + j - 1] - begin])}
            for i, j in zip(turns[::2], turns[1::2], strict=True)]


def _broadcast_scan(spark: SparkSession, items: list[tuple[str, str]], size: int) -> Callable[[Column], Column]:
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(FOUND)
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(alphanumeric_words())
        windows = ItemWindows(shared.value, size, hasher)
        for batch in texts:
            rows = [row for block in hasher.blocks(batch) for row in scan_block(block, windows)]
            yield pa.array(rows, _FOUND_TYPE)

    return scan


def _scan_for_own_items(size: int) -> Callable[[Column, Column], Column]:
    @F.arrow_udf(FOUND)
    def scan(inputs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = WordHasher(alphanumeric_words())
        for texts, candidates in inputs:
            rows = []
            for i, items in enumerate(candidates.to_pylist()):
                windows = ItemWindows([(x["item"], x["text"]) for x in items or []], size, hasher)
                rows += [row for block in hasher.blocks(texts.slice(i, 1)) for row in scan_block(block, windows)]
            yield pa.array(rows, _FOUND_TYPE)

    return scan


_FOUND_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _window_hashes(lengths: list[int], whole_only: int | None) -> Callable[[Column], Column]:
    """Distinct hashes of a text's windows of the given lengths.  With
    ``whole_only``, windows below that many words count only as whole texts."""

    @F.arrow_udf("array<bigint>")
    def hashes(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(alphanumeric_words())
        for batch in texts:
            rows = []
            for i in range(len(batch)):
                own: set[int] = set()
                for block in hasher.blocks(batch.slice(i, 1)):
                    for n in lengths:
                        if whole_only is None or n == whole_only or len(block.hash) == n:
                            own.update(block.windows(n)[0].view(np.int64).tolist())
                rows.append(list(own))
            yield pa.array(rows, pa.list_(pa.int64()))

    return hashes


def with_hits(docs: DataFrame, benchmark: DataFrame, name: str, size: int = WINDOW,
              broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``docs`` with one more column ``name``, a struct of

    n_words, n_hit (words inside any occurrence of a window), items (sorted ids,
    as text, of the items that occur) and spans (the hit passages by character,
    end exclusive).

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  Null and
    wordless texts have no words and no hits; null and wordless items never
    occur, and an item without an id is ignored.  Repeated rows are each judged
    by their own text.
    """
    spark = docs.sparkSession
    items = (benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
             .select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("text")).distinct())
    if (items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0) <= broadcast_bytes:
        known = [tuple(row) for row in items.collect()]
        return docs.withColumn(name, _broadcast_scan(spark, known, size)(F.col("text")))

    lengths = list(range(1, size + 1))
    windows = items.select("item", F.col("text").alias("item_text"),
                           F.explode(_window_hashes(lengths, size)(F.col("text"))).alias("hash"))
    seen = docs.select("doc_id", F.explode(_window_hashes(lengths, None)(F.col("text"))).alias("hash"))
    key, candidates = fresh_name(docs, "key"), fresh_name(docs, "candidates")
    shared = (seen.join(windows, "hash").groupBy(F.col("doc_id").alias(key))
              .agg(F.collect_set(F.struct("item", F.col("item_text").alias("text"))).alias(candidates)))
    return (docs.join(shared, F.col("doc_id").eqNullSafe(F.col(key)), "left")
            .withColumn(name, _scan_for_own_items(size)(F.col("text"), F.col(candidates)))
            .drop(key, candidates))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold any window of a test item."""
    found = fresh_name(docs, "found")
    return (with_hits(docs, benchmark, found, **options)
            .where(F.col(f"{found}.n_hit") == 0).drop(found))


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` with the hit passages cut out of their texts."""
    found = fresh_name(docs, "found")
    spans = F.col(f"{found}.spans")
    length = F.char_length("text").cast("bigint")
    # What stays lies between the end of one passage and the start of the next.
    starts = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(length))
    rest = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(
        F.col("text"), (a + 1).cast("int"), (b - a).cast("int"))), "")
    return (with_hits(docs, benchmark, found, **options)
            .withColumn("text", F.when(F.size(spans) > 0, rest).otherwise(F.col("text"))).drop(found))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, and which items."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    hits = with_hits(docs, read_corpus(spark, base_dir, "benchmark"), "found")
    return hits.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))
