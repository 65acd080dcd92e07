"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from bazaar.llm import spelling


def plain_variants(texts):
    """What the job returns, by comparing every two words."""
    small = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(small)))
    n = {w: k for w, k in counts.items() if len(w) >= 5 and k >= 3}

    def one_apart(a, b):
        a, b = sorted((a, b), key=len)
        k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        return a != b and (a[k:] == b[k + 1:] or len(a) == len(b) and a[k + 1:] == b[k + 1:])

    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_texts(seed: int) -> list[str | None]:
    """Words of few letters, so that many are near each other, and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeéñÉstx") for _ in range(rng.randrange(3, 9))) for _ in range(150)]
    words += [w[:k] + w[k + 1:] for w in words for k in [rng.randrange(len(w))]]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.randrange(200))) for _ in range(40)]
    chain = "planet " * 20 + "plant " * 8 + "plants " * 3
    return texts + [t.upper() for t in texts[:5]] + [chain, None, "", "123 --", "x" * 50_000, ("y" * 300 + " ") * 3, ("y" * 299 + "-") * 9]


@pytest.mark.parametrize(("subtree", "pairs"), [(30_000, 4000), (20, 4), (1, 1)])
def test_variants_equal_all_pairs(spark, monkeypatch, subtree, pairs):
    monkeypatch.setattr(spelling, "SUBTREE", subtree)
    monkeypatch.setattr(spelling, "FEW_PAIRS", pairs)
    texts = made_texts(subtree)
    docs = spark.createDataFrame([(t, "a", 1) for t in texts], "text string, word string, n int").repartition(6)
    found = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in found} == plain_variants(texts) and len(found) == len({r.word for r in found})
    assert any(r.form and r.root != r.form for r in found)


def test_odd_rows_and_empty_table(spark, odd_docs, no_docs):
    assert {tuple(r) for r in spelling.spelling_variants(odd_docs).collect()} == plain_variants(
        [r.text for r in odd_docs.collect()])
    assert spelling.spelling_variants(no_docs).collect() == []


def test_memory_of_a_large_subtree():
    """1,200 words with the same letters are 1.4 million pairs, compared a few at a time."""
    words = ["".join(p) for p in itertools.islice(itertools.permutations("abcdefgh"), 1200)]
    rows = pa.table({"subtree": ["1"] * 2400, "asked": [False] * 1200 + [True] * 1200, "word": words * 2, "n": [3] * 2400})
    tracemalloc.start()
    try:
        for _ in spelling.near_words(rows.to_batches()):
            pass
        assert tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()
