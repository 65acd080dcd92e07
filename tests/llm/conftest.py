"""Small corpora that the tests of the corpus jobs share."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Names that the jobs use for columns of their own.
CLASHING = ["step", "plan", "again", "found", "gone", "score", "group", "digest", "document", "key", "owner",
            "candidates", "spans", "normalized", "name", "component", "id", "file", "one", "two", "text_"]


def words(rng: random.Random, n: int, vocabulary: int = 500) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_rows(seed: int = 3) -> list[tuple]:
    """Documents with nulls in every column, repeated rows and ids, ties, empty and very long texts."""
    rng = random.Random(seed)
    rows = [(i, " ".join(words(rng, rng.randrange(1, 80))), "en", f"s{i % 3}", i) for i in range(60)]
    rows += [(100 + i, rows[i][1].upper() if i % 2 else rows[i][1], None, None, None) for i in range(20)]
    rows += [(200, None, "en", "s0", 1), (201, "", "en", "s0", 1), (202, " \n\t ", None, "s0", 1), (203, None, None, None, None),
             (None, "text without an id", "en", "s1", 1), (None, None, None, None, None),
             (204, " ".join(words(rng, 60_000)), "en", "s2", 1), (205, "é" * 5000 + "\U0001f600", "fr", "s2", 1)]
    return rows + [rows[5], rows[5], (7, "another text under an id in use", "en", "s1", 1)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
