from __future__ import annotations

import random
import re

import pytest

from bazaar.llm import near_dups
from tests.llm.conftest import odd_rows, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text: str | None) -> frozenset:
    own = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset()


def smallest_reachable(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    """By comparing every two documents."""
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for at, i in enumerate(ids):
        for j in ids[at + 1:]:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    rows: list[tuple[int, str | None]] = []
    passage = words(rng, 60)
    for _ in range(25):
        own = words(rng, rng.choice([1, 3, 5, 7, 12, 40, 150]))
        if rng.random() < 0.4:
            own += passage  # shared by many documents that are not alike
        for _ in range(rng.choice([1, 2, 6])):
            rows.append((rng.randrange(1 << 40), " ".join(own)))
            own = list(own)
            for _ in range(rng.choice([0, 1, 1, 2])):  # copies drift away from the first
                own[rng.randrange(len(own))] = f"x{rng.random()}"
    return rows + [(1, None), (2, ""), (3, "  "), (4, "one two"), (5, "One  two")]


@pytest.mark.parametrize("block", [20_000, 3], ids=["one block", "many blocks"])
def test_same_groups_as_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dups, "LIST_ROWS", block)
    monkeypatch.setattr(near_dups, "GROUP_SHINGLES", 200 * block)
    rows = corpus()
    found = near_dups.with_components(spark.createDataFrame(rows, "doc_id bigint, text string"))
    expected = smallest_reachable(rows)
    assert len(set(expected.values())) < len(rows) - 20
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {
        i: (len(shingles(text)), expected[i]) for i, text in rows}


def test_a_sketch_that_is_too_small_is_complete():
    sizes = near_dups.needed(near_dups.np.array([1, 4, 10, 24, 1000]))
    assert sizes.tolist() == [1, 3, 8, 18, 11]


def test_one_document_of_each_group_stays(odd_docs):
    kept = [r.doc_id for r in near_dups.keep_one(odd_docs).collect()]
    assert set(range(60)) <= set(kept) and not set(range(100, 120)) & set(kept)
    assert {None, 200, 201, 202, 203} <= set(kept)
    assert kept.count(5) == sum(r[0] == 5 for r in odd_rows())  # rows with one id are one document
