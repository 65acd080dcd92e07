from __future__ import annotations

from collections import Counter

from pyspark.sql import Row

from bazaar.llm.mixing import MOST_REPEATS, SHARE, WEIGHTS, emit_copies, mix_documents, source_targets
from tests.llm.conftest import DOCS


def shared_out(sizes: list[int]) -> list[float]:
    """Targets dealt in rounds: what is above a source's limit goes to the others."""
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))]
    target, rest, open_ = [0.0] * len(sizes), SHARE * sum(sizes), set(range(len(sizes)))
    while open_ and rest > 1e-9:
        total, given = sum(weights[i] for i in open_), 0.0
        for i in list(open_):
            part = min(rest * weights[i] / total, MOST_REPEATS * sizes[i] - target[i])
            target[i] += part
            given += part
            if MOST_REPEATS * sizes[i] - target[i] < 1e-9:
                open_.discard(i)
        rest -= given
    return target


def test_targets_are_those_of_dealing_in_rounds(spark):
    for sizes in ([100, 100, 100], [1000, 10, 10, 10], [5, 0, 7000, 30, 2, 900], [0, 0], [8]):
        rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size bigint")
        got = {r.source: r.target for r in source_targets(rows).collect()}
        for i, expected in enumerate(shared_out(sizes)):
            assert abs(got[f"s{i}"] - expected) < 1e-6 * max(1, expected), sizes


def test_words_taken_come_near_the_target(spark):
    docs = spark.createDataFrame(
        [(i, "x " * (1 + i % 40 + 20_000 * (i % 997 == 0)), "en", "hot" if i % 3 else f"s{i % 5}", 0)
         for i in range(6000)] + [(9999, None, None, None, None)], DOCS)
    rows = mix_documents(docs).collect()
    assert len(rows) == 6001
    taken, targets, longest = Counter(), {}, Counter()
    for r in rows:
        longest[r.source] = max(longest[r.source], r.size)
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken <= 2 * r.size and r.size == (0 if r.doc_id == 9999 else 1 + r.doc_id % 40 + 20_000 * (r.doc_id % 997 == 0))
    for source, target in targets.items():
        # No choice of whole documents is surely nearer than half of the longest.
        assert abs(taken[source] - target) <= max(0.03 * target, longest[source] / 2), source


def test_reruns_take_the_same_copies_whatever_the_partitions(odd_docs):
    first = Counter(r.doc_id for r in emit_copies(odd_docs).collect())
    assert first == Counter(r.doc_id for r in emit_copies(odd_docs.repartition(5)).collect())
    planned: Counter = Counter()
    for r in mix_documents(odd_docs).collect():
        planned[r.doc_id] += r.copies
    assert first == +planned


def test_a_source_of_empty_texts_has_no_copies(spark):
    docs = spark.createDataFrame([Row(doc_id=1, text="", source="a"), Row(doc_id=2, text="b c", source="b")])
    assert {r.doc_id: (r.target, r.taken) for r in mix_documents(docs).collect()}[1] == (0.0, 0)
