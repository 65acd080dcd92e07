"""Spelling variants among the words of a corpus.

Words are arranged in a trie by how often they have the letters of each group in
``GROUPS``, one group after the other.  One inserted, deleted or replaced letter
changes these counts by one surplus, one deficit, or one of each, so a depth-first
search that may spend one of each reaches every word at distance one, and few
others; the words at the leaves are compared letter by letter.

The top of the trie deals the words out: a subtree is one task's work, and a word is
sent to every subtree that the same budget can reach.  The surplus has to be spent
before the deficit, so each pair of words meets once, in one order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.linking import runs
from bazaar.operators.staging import stored

#: Letters A to Z and the accented ones of Western Europe; only A to Z have a small form here.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LETTERS = 5  # of a word, at least
TIMES = 3  # a word occurs, at least
#: A form is at least so many times as frequent as its variant.
RATIO = 2

#: Letter groups, frequent letters first; all others are the last group.
GROUPS = ("e", "a", "t", "n", "i", "o", "r", "s", "h", "l", "d", "cmu", "fgwyp")
#: Words of one subtree, and pairs from which on a search goes further down.
SUBTREE = 60_000
FEW_PAIRS = 500
#: Pairs that a task compares at once; each takes a few hundred bytes meanwhile.
PAIRS_TOGETHER = 100_000

#: Distinct words that a task holds before it hands their counts on, and characters read at once.
_HELD_WORDS = 500_000
_CHARS = 1 << 22


def corpus_words(docs: DataFrame) -> DataFrame:
    """(word, n): the words of all texts in small letters and how often they occur."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes changes A to Z only.
                small = (text.as_py() or "").encode().lower().decode()
                held.update(w for w in WORD.findall(small) if len(w) >= LETTERS)
                if len(held) >= _HELD_WORDS:
                    yield counts()
                    held.clear()
        yield counts()

    return (docs.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= TIMES))


def letter_counts(word: str) -> list[Column]:
    """How often ``word`` has the letters of each group but the last."""
    return [F.char_length(word) - F.char_length(F.translate(word, group, "")) for group in GROUPS]


def subtree_depth(words: DataFrame) -> int:
    """The first levels of the trie that together leave at most SUBTREE words in a subtree."""
    levels = [f"g{i}" for i in range(len(GROUPS))]
    counted = words.select(*[c.alias(n) for c, n in zip(letter_counts("word"), levels, strict=True)])
    sizes = counted.rollup(*levels).agg(F.count("*").alias("n"), F.grouping_id().alias("open"))
    largest = dict(sizes.groupBy("open").agg(F.max("n")).collect())  # one row per level
    fits = [len(GROUPS) - int(unset).bit_length() for unset, n in largest.items() if n <= SUBTREE]
    return min(fits, default=len(GROUPS))


def steps(depth: int) -> list[list[int]]:
    """Changes of the first ``depth`` counts that one surplus and, after it, one deficit can make."""
    unit = np.eye(depth, dtype=int)
    found = [np.zeros(depth, int), *(-unit)]
    found += [unit[j] - unit[i] for i in range(depth) for j in range(i + 1, depth)]
    return [step.tolist() for step in found]


class Words:
    """Words of one task: their letters in one buffer, and their counts per group."""
    _group = np.full(256, len(GROUPS))
    for _i, _letters in enumerate(GROUPS):
        _group[[ord(c) for c in _letters]] = _i

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.size = np.array([len(w) for w in words], np.int64)
        self.start = np.cumsum(self.size) - self.size
        at = np.repeat(np.arange(len(words)), self.size) * (len(GROUPS) + 1) + self._group[self.letters]
        self.counts = np.bincount(at, minlength=len(words) * (len(GROUPS) + 1)).reshape(len(words), -1)


def alike(own: Words, a: np.ndarray, other: Words, b: np.ndarray, step: int) -> np.ndarray:
    """Length of the common start (step 1) or end (step -1) of every two words."""
    size = np.minimum(own.size[a], other.size[b])
    x, y = own.start[a], other.start[b]
    if step < 0:
        x, y = x + own.size[a] - 1, y + other.size[b] - 1
    same = np.zeros(len(a), np.int64)
    left = np.flatnonzero(size)
    while len(left):
        at = same[left] * step
        left = left[own.letters[x[left] + at] == other.letters[y[left] + at]]
        same[left] += 1
        left = left[same[left] < size[left]]
    return same


def near(own: Words, a: np.ndarray, other: Words, b: np.ndarray) -> np.ndarray:
    """Which pairs differ by exactly one letter, the first change in counts being a surplus of ``a``."""
    change = own.counts[a] - other.counts[b]
    spent = np.abs(change).sum(1)
    first = change[np.arange(len(a)), (change != 0).argmax(1)]
    kept = np.flatnonzero((spent == 0) | (first == 1) & ((spent == 1) | (spent == 2) & (change.sum(1) == 0)))
    a, b = a[kept], b[kept]
    longest = np.maximum(own.size[a], other.size[b])
    start = alike(own, a, other, b, 1)
    differ = start < longest
    kept, a, b, start, longest = (x[differ] for x in (kept, a, b, start, longest))
    found = np.zeros(len(change), bool)
    found[kept] = start + alike(own, a, other, b, -1) >= longest - 1
    return found


def search(tree: Words, asked: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (word asked for, word of the tree) that may be near, by depth-first search."""
    order = np.lexsort(tree.counts.T[::-1])
    counts = tree.counts[order]
    # A node is the words from low to high, which agree in all levels above; the
    # words still asked for there have spent nothing, the surplus, or both.
    stack = [(0, len(order), 0, np.arange(len(asked.size)), np.zeros(len(asked.size), np.int8))]
    while stack:
        low, high, level, words, spent = stack.pop()
        if (high - low) * len(words) <= FEW_PAIRS or level == counts.shape[1]:
            rows = max(1, PAIRS_TOGETHER // (high - low))
            for at in range(0, len(words), rows):
                part = words[at:at + rows]
                yield np.repeat(part, high - low), np.tile(order[low:high], len(part))
            continue
        column = counts[low:high, level]
        turns = np.flatnonzero(column[1:] != column[:-1]) + low + 1
        for start, end in zip([low, *turns], [*turns, high], strict=True):
            change = asked.counts[words, level] - counts[start, level]
            there = (change == 0) | (change == 1) & (spent == 0) | (change == -1) & (spent == 1)
            if there.any():
                stack.append((start, end, level + 1, words[there], (spent + (change != 0))[there]))


def near_words(subtrees: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair in rows (subtree, asked, word, n)."""
    for table in runs(subtrees, 1):
        is_asked = table.column("asked").to_numpy()
        words = table.column("word").to_numpy()
        n = table.column("n").to_numpy()
        inside, outside = np.flatnonzero(~is_asked), np.flatnonzero(is_asked)
        if not len(inside) or not len(outside):
            continue
        tree, asked = Words(words[inside].tolist()), Words(words[outside].tolist())
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def verified(pairs: list[tuple[np.ndarray, np.ndarray]], tree: Words = tree, asked: Words = asked,
                     inside: np.ndarray = inside, outside: np.ndarray = outside, words: np.ndarray = words,
                     n: np.ndarray = n) -> pa.RecordBatch:
            a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
            good = near(asked, a, tree, b)
            a, b = a[good], b[good]
            # Words with equal counts ask for each other; one of the two times is enough.
            once = (asked.counts[a] != tree.counts[b]).any(1)
            a, b = outside[a], inside[b]
            once |= words[a] < words[b]
            a, b = a[once], b[once]
            one, two = np.concatenate((a, b)), np.concatenate((b, a))
            return pa.RecordBatch.from_arrays([pa.array(words[one], pa.string()), pa.array(words[two], pa.string()),
                                               pa.array(n[two])], ["word", "other", "other_n"])

        for pair in search(tree, asked):
            held.append(pair)
            size += len(pair[0])
            if size >= PAIRS_TOGETHER:
                yield verified(held)
                held, size = [], 0
        if held:
            yield verified(held)


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of all ``words`` (word, n) with a word at distance
    one; form is the most frequent of those, the first by code points if several are."""
    depth = subtree_depth(words)
    place = F.array(*letter_counts("word")[:depth]).cast("array<int>")
    reached = F.array(*[F.array(*[F.lit(x) for x in step]).cast("array<int>") for step in steps(depth)])
    sent = F.explode(F.transform(reached, lambda step: F.zip_with(F.col("place"), step, lambda x, y: x + y)))
    placed = words.withColumn("place", place)
    rows = (placed.select(F.col("place").alias("subtree"), F.lit(False).alias("asked"), "word", "n")
            .unionAll(placed.select(sent.alias("subtree"), F.lit(True).alias("asked"), "word", "n"))
            .withColumn("subtree", F.array_join("subtree", ","))
            .repartition("subtree").sortWithinPartitions("subtree"))
    pairs = rows.mapInArrow(near_words, "word string, other string, other_n bigint")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other", "other_n"))
    return (pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.other").alias("form"), F.col("best.other_n").alias("form_n")))


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): where the forms lead to.

    Every round doubles the length of the way that is known, and a form is at least
    twice as frequent as its word, so a few rounds reach the end.
    """
    ways = forms.select("word", F.col("form").alias("root"))
    while True:
        ways = stored(ways, "roots")
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ways.join(further, "root", "left_semi").isEmpty():
            return ways
        ways = ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts of ``docs``.

    Counted are words of five letters or more that occur at least three times.
    ``n_near`` is the number of words at distance one, ``form`` the most frequent of
    them if it is at least twice as frequent as the word, else null, and ``root`` the
    word that the forms lead to, or the word itself.  Only ``text`` is read: null and
    empty texts have no words, texts of any length count whole, repeated rows count
    each time, other columns are ignored, and an empty table gives an empty result.
    """
    words = stored(corpus_words(docs), "words")
    found = stored(neighbours(words), "near-words")
    frequent = F.col("form_n") >= RATIO * F.col("n")
    known = stored(words.join(found, "word", "left")
                   .withColumn("form", F.when(frequent, F.col("form")))
                   .withColumn("form_n", F.when(frequent, F.col("form_n"))), "forms")
    roots = with_roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "form_n")
