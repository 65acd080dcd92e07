from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bazaar.llm import line_dups
from tests.llm.conftest import words


def comparable(text: str | None) -> list[str]:
    return [] if text is None else [line.strip() for line in text.lower().split("\n")]


def shingles(line: str) -> frozenset[str]:
    return frozenset(line[i:i + 8] for i in range(max(1, len(line) - 7)))


def by_comparing_all(rows: list[tuple[int, str | None]]) -> dict[int, list[int]]:
    """The lines of each document that repeat an earlier one."""
    places = [(i, k, line) for i, text in sorted(rows, key=lambda r: r[0])
              for k, line in enumerate(comparable(text)) if line]
    lines = list(dict.fromkeys(line for *_, line in places))
    group = dict(zip(lines, range(len(lines)), strict=True))
    sets = {line: shingles(line) for line in lines}
    for at, one in enumerate(lines):
        a = sets[one]
        for other in lines[at + 1:]:
            b = sets[other]
            # Sets of very different sizes are never similar enough.
            if 0.7 < len(a) / len(b) < 1.4 and 100 * len(a & b) >= line_dups.SIMILARITY * len(a | b) and group[one] != group[other]:
                old, new = group[other], group[one]
                group = {k: new if v == old else v for k, v in group.items()}
    dropped, seen = defaultdict(list), set()
    for i, k, line in places:
        if group[line] in seen:
            dropped[i].append(k)
        seen.add(group[line])
    return dropped


@pytest.mark.parametrize("block", [4_000_000, 200], ids=["one block", "many blocks"])
def test_same_lines_as_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(line_dups, "LIST_CHARS", block)
    rng = random.Random(9)
    usual = [" ".join(words(rng, 15)) for _ in range(6)] + ["Menu", "", "é😀"]

    def line() -> str:
        if rng.random() < 0.4:
            return " ".join(words(rng, rng.randrange(1, 20)))
        text = rng.choice(usual)
        if len(text) > 20 and rng.random() < 0.5:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1:]
        return rng.choice(["", "  "]) + rng.choice([text, text.upper()])

    rows = [(i, "\n".join(line() for _ in range(rng.randrange(9)))) for i in range(40)] + [(90, None), (91, "\n\n")]
    found = line_dups.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    expected = by_comparing_all(rows)
    assert sum(map(len, expected.values())) > 50
    assert {r.doc_id: r.dropped for r in found} == {i: expected.get(i, []) for i, _ in rows}


def test_texts_lose_only_repeated_lines(spark):
    docs = spark.createDataFrame([(1, "Home | About\n\none"), (2, "two\n  home | about\nthree\n"), (3, None)],
                                 "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in line_dups.drop_repeated_lines(docs).collect()} == {
        1: "Home | About\n\none", 2: "two\nthree\n", 3: None}


def test_texts_that_share_an_id_lose_their_own_lines_only(spark):
    docs = spark.createDataFrame([(1, "first\nsecond"), (2, "a line of its own"), (2, "first\nthird")],
                                 "doc_id bigint, text string")
    assert sorted(r.text for r in line_dups.drop_repeated_lines(docs).collect()) == [
        "a line of its own", "first\nsecond", "third"]


def test_unlike_lines_meet_in_no_large_list(spark, tiny):
    """Lists hold little more than near copies, and most of those that all pairs have are found."""
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: set(r.dropped) for r in line_dups.repeated_lines(docs).collect()}
    expected = by_comparing_all([(r.doc_id, r.text) for r in docs.collect()])
    wanted = sum(map(len, expected.values()))
    assert wanted and sum(len(found[i] & set(lines)) for i, lines in expected.items()) >= 0.99 * wanted


def near_copies(rng: random.Random, n: int) -> list[str]:
    text = " ".join(words(rng, 40))
    return [text[:at] + "#" + text[at + 1:] for at in rng.sample(range(len(text)), n)]


def listed(lists: list[list[str]]) -> pa.RecordBatch:
    of = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    lines = [line for x in lists for line in x]
    none = np.zeros(len(lines), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (of, none, none, np.arange(len(lines)), lines)],
                                      ["list", "one", "two", "id", "line"])


def test_lists_of_near_copies_are_not_compared_one_by_one(monkeypatch):
    """All lines are compared with their list's first at once, so no list needs a step for each of its lines."""
    monkeypatch.setattr(line_dups, "link_sets", lambda *_: pytest.fail("compared line by line"))
    rng = random.Random(4)
    lists = [near_copies(rng, n) for n in (2, 5, 30)] + [near_copies(rng, 3) + near_copies(rng, 4), ["one line", "another"]]
    links = [(a, b) for batch in line_dups.exact_links([listed(lists)]) for a, b in zip(*batch.to_pydict().values(), strict=True)]
    assert sorted(links) == [(1, 0), *((i, 2) for i in range(3, 7)), *((i, 7) for i in range(8, 37)),
                             (38, 37), (39, 37), (41, 40), (42, 40), (43, 40)]


@pytest.mark.parametrize("cells", [0, 10**9], ids=["line by line", "matrix"])
def test_groups_follow_links_through_other_lines(monkeypatch, cells):
    monkeypatch.setattr(line_dups, "MATRIX_CELLS", cells)
    sets = [range(0, 100), range(20, 120), range(10, 110), range(500, 600), range(505, 605)]
    group = line_dups.similar_sets(np.concatenate(sets), np.arange(0, 501, 100)).tolist()
    assert group[0] == group[1] == group[2] != group[3] == group[4]
