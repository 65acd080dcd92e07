from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bazaar.llm import exact_dups
from bazaar.session import work_dir
from tests.llm.conftest import odd_rows

LOWER = {c: c + 32 for c in range(65, 91)}


def groups(rows):
    found = defaultdict(list)
    for doc_id, text, *_ in rows:
        found[(text or "").translate(LOWER)].append(doc_id)
    return found


@pytest.mark.parametrize("digest", [exact_dups.sha256, lambda text: F.left(exact_dups.sha256(text), F.lit(1))],
                         ids=["digest", "digest with many collisions"])
@pytest.mark.parametrize("together", [1, 1_000], ids=["large groups", "small groups"])
def test_same_groups_as_comparing_all_texts(odd_docs, monkeypatch, digest, together):
    monkeypatch.setattr(exact_dups, "ROWS_TOGETHER", together)
    rows = exact_dups.with_groups(odd_docs, "found", digest).collect()
    expected = groups(odd_rows())
    assert Counter(r.doc_id for r in rows) == Counter(r[0] for r in odd_rows())
    kept = Counter()
    for r in rows:
        own = expected[(r.text or "").translate(LOWER)]
        assert r.found.group_size == len(own)
        assert r.found.keep_id == max((i for i in own if i is not None), default=None)
        kept[(r.text or "").translate(LOWER)] += r.found.kept
    assert kept == Counter(dict.fromkeys(expected, 1))


def test_only_ascii_letters_lose_their_case(spark):
    texts = ["ÄB", "äb", "Äb", "İx", "ix"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.text: r.found for r in exact_dups.with_groups(docs, "found").collect()}
    assert rows["ÄB"].group_size == 2 and rows["äb"].group_size == 1 and rows["ix"].group_size == 1
    assert rows["ÄB"].digest == hashlib.sha256("Äb".encode()).hexdigest()


def test_later_deliveries_meet_earlier_ones(spark):
    folder = work_dir(spark, "deliveries")
    for delivery in ([(1, "a"), (2, "b")], [(3, "a"), (4, "c")], [(5, "a")]):
        spark.createDataFrame(delivery, "doc_id bigint, digest string").write.mode("append").parquet(f"{folder}/in")
        exact_dups.follow(spark, f"{folder}/in", f"{folder}/index", f"{folder}/checkpoint")
    seen = {r.digest: (r.keeper.doc_id, r.group_size) for r in exact_dups.read_index(spark, f"{folder}/index").collect()}
    assert seen == {"a": (5, 3), "b": (2, 1), "c": (4, 1)}


def test_texts_that_occur_once_are_not_moved(spark):
    rows = spark.range(5000).selectExpr("sha2(cast(id AS string), 256) AS digest", "id")
    moved = exact_dups.with_marks_of(rows, rows.where("id < 50"))
    assert 50 <= moved.count() < 60
    assert moved.where("id < 50").count() == 50
