"""Vector codes and near copies of vectors against plain versions."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from bazaar.llm.corpus import read_corpus
from bazaar.llm.near_vectors import near_vectors, near_vectors_report
from bazaar.llm.vector_codes import vector_codes

SCHEMA = "vec_id bigint, embedding array<double>, label int, code string, own int, list string, links string"
NAN, INF = float("nan"), float("inf")


def table(spark, rows):
    """Rows (vec_id, embedding, label) with columns that bear names the jobs use."""
    return spark.createDataFrame([(*r, "x", 1, "y", "z") for r in rows], SCHEMA)


def odd_vectors(n: int = 300, width: int = 32) -> list[tuple]:
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(width)], i % 3 or None) for i in range(10, n)]
    rows += [(n + i, [x + rng.gauss(0, 0.01) for x in rows[i % 7][1]], 1) for i in range(60)]
    rows += [(1000 + i, [x * 1000 for x in rows[3][1]], 2) for i in range(5)]
    rows += [(1, None, 1), (2, [], 1), (3, [0.5] * (width - 1) + [None], 1), (4, [NAN] * width, 1),
             (5, [INF] + [0.0] * (width - 1), None), (2000, [0.0] * width, None), (2001, [1.0] * (width - 1), 1),
             (2002, [-1e300] * width, 7)]
    return rows + [rows[0], rows[1], (None, rows[2][1], 2)]


def usable(rows):
    good = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    width = len(min(good, key=lambda r: (r[0] is None, r[0]))[1])
    return [r for r in good if len(r[1]) == width]


def plain_codes(rows):
    limit = math.isqrt((1 << 62) // len(rows[0][1])) // 2
    whole = [[max(-limit, min(limit, math.floor(256 * x) if abs(x) < 1e12 else int(math.copysign(limit, x)))) for x in r[1]]
             for r in rows]
    width = len(whole[0]) // 16
    parts = [[v[p * width:(p + 1) * width] for p in range(16)] for v in whole]
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0], rows[i][1]))[:64]
    books = [[parts[i][p] for i in first] for p in range(16)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            own = [nearest(v[p], book)[1] for v in parts]
            for k in set(own):
                mine = [v[p] for v, o in zip(parts, own, strict=True) if o == k]
                book[k] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    found = [[nearest(v[p], books[p]) for p in range(16)] for v in parts]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(r[0], "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for r, f in zip(rows, found, strict=True)], digest


@pytest.mark.parametrize("n", [300, 20])
def test_codes_equal_the_plain_version(spark, n):
    rows = [r for r in odd_vectors(n) if r[0] != 2002]
    good = usable(rows)
    expected, digest = plain_codes(good)
    found = vector_codes(table(spark, rows).repartition(5)).collect()
    def key(row):
        return (row[0] is None, row)

    assert sorted([(r.vec_id, r.code, r.error) for r in found], key=key) == sorted(expected, key=key)
    assert {r.codebooks_sha256 for r in found} == {digest}
    totals = {}
    for r, (_, _, error) in zip(good, expected, strict=True):
        totals[r[2]] = totals.get(r[2], 0) + error
    assert {r.label_error for r in found} == set(totals.values())


def test_huge_components_get_a_code(spark):
    assert len(vector_codes(table(spark, odd_vectors())).collect()) == len(usable(odd_vectors()))


def plain_links(rows):
    good = [r for r in usable([r for r in rows if r[0] is not None and r[1] and any(r[1])])]
    vectors = np.array([r[1] for r in good])
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T >= 0.95
    group = [r[0] for r in good]
    changed = True
    while changed:
        least = [min(g for g, linked in zip(group, row, strict=True) if linked) for row in near]
        changed, group = least != group, least
    found = {r[0]: (int(row.sum()) - 1, g) for r, row, g in zip(good, near, group, strict=True)}
    return found


def test_near_vectors_equal_all_pairs(spark):
    rows = [r for r in odd_vectors() if r not in odd_vectors()[:2]] + odd_vectors()[:2]
    found = near_vectors(table(spark, rows).repartition(7)).collect()
    assert len(found) == len(rows)
    expected = plain_links(rows)
    for r in found:
        assert (r.n_links, r.component_id) == expected.get(r.vec_id, (0, r.vec_id))


def test_near_copies_are_found_beyond_their_own_list(spark, tiny):
    """Recall against all pairs, for differences that just leave the cosine wanted."""
    rng = np.random.default_rng(5)
    base = np.array([r.embedding for r in read_corpus(spark, tiny, "embeddings").collect()])
    noise = rng.normal(size=(4, *base.shape))
    noise *= 0.3 / np.linalg.norm(noise, axis=2, keepdims=True)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([base, *(base + noise)]))]
    found = {r.vec_id: r.n_links for r in near_vectors(table(spark, rows)).collect()}
    expected = plain_links(rows)
    wanted = sum(n for n, _ in expected.values())
    assert all(found[i] <= n for i, (n, _) in expected.items())
    assert sum(found.values()) >= 0.97 * wanted > 0


def test_report_marks_one_of_each_group(spark, tiny):
    rows = near_vectors_report(spark, tiny).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows) and len(rows) == 500


def test_empty_tables(spark):
    none = table(spark, [])
    assert vector_codes(none).collect() == near_vectors(none).collect() == []
    unusable = table(spark, [(1, None, 1), (2, [], None)])
    assert vector_codes(unusable).collect() == []
    assert {tuple(r) for r in near_vectors(unusable).collect()} == {(1, 0, 1), (2, 0, 2)}
