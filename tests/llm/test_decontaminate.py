from __future__ import annotations

import random

import pytest

from bazaar.llm.decontaminate import WINDOW, cut_contaminated, with_hits, words_of
from tests.llm.conftest import words


def brute(text: str | None, items: list[tuple[int | None, str | None]]) -> tuple[int, int, list[str]]:
    own, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        theirs = words_of(item_text)
        n = min(WINDOW, len(theirs))
        windows = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n and item is not None else set()
        for i in range(len(own) - n + 1):
            if windows and tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_same_hits_as_trying_every_window(spark, broadcast_bytes):
    rng = random.Random(2)
    items = [(i, " ".join(words(rng, rng.choice([1, 4, 9, 10, 11, 30]), 60))) for i in range(12)]
    items += [(50, None), (51, "?!"), (None, "w1 w2"), (52, items[3][1]), items[4]]
    docs = []
    for i in range(60):
        own = words(rng, rng.randrange(50), 40)
        if i % 3 == 0:
            own += words_of(items[i % 12][1])[i % 2:]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(w.upper() if i % 5 == 0 else w for w in own)))
    docs += [(60, None), (61, ""), (None, items[5][1]), docs[0]]
    found = with_hits(spark.createDataFrame(docs, "doc_id bigint, text string"),
                      spark.createDataFrame(items, "item_id bigint, text string"), "found",
                      broadcast_bytes=broadcast_bytes).collect()
    assert len(found) == len(docs) and any(r.found.n_hit for r in found)
    for r in found:
        if r.doc_id is not None or not broadcast_bytes:
            assert (r.found.n_words, r.found.n_hit, r.found["items"]) == brute(r.text, items), r.doc_id


def test_passages_are_cut_by_character(spark):
    passage = "één twee drie vier vijf zes zeven acht negen tien"
    docs = spark.createDataFrame([(1, f"Voor 😀 {passage.upper().replace('ÉÉ', 'éé')}! Na."), (2, passage[:-5]), (3, None)],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    assert {r.doc_id: r.text for r in cut_contaminated(docs, items).collect()} == {
        1: "Voor 😀 ! Na.", 2: passage[:-5], 3: None}
