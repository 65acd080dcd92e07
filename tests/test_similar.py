"""Similar vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from bazaar.operators.similar import most_similar


def check(rows, vectors, k, recall):
    """``vectors`` by id; every id has min(k, others) others, and few miss the true k-th cosine."""
    ids = np.array(sorted(vectors))
    v = np.array([vectors[i] for i in ids], float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    cosine = v @ v.T
    place = {i: n for n, i in enumerate(ids)}
    np.fill_diagonal(cosine, -2)
    k = min(k, len(ids) - 1)
    last = -np.sort(-cosine, axis=1)[:, k - 1]
    found = {}
    for r in sorted(rows, key=lambda r: (r[0], r[2])):
        found.setdefault(r[0], []).append((r[1], r[2], r[3]))
        assert abs(cosine[place[r[0]], place[r[1]]] - r[3]) < 1e-9
    assert set(found) == set(vectors)
    for i, best in found.items():
        assert [b[1] for b in best] == list(range(1, k + 1)) and len({b[0] for b in best} - {i}) == k
        assert [(-b[2], b[0]) for b in best] == sorted((-b[2], b[0]) for b in best)
    hits = sum(r[3] >= last[place[r[0]]] - 1e-6 for r in rows)
    assert hits >= recall * len(rows)


@pytest.mark.parametrize("searched", [200, 10_000])
def test_cells_find_the_nearest(spark, searched):
    rng = np.random.default_rng(1)
    middles = rng.normal(0, 1, (20, 16))
    points = middles[rng.integers(0, 20, 1500)] + rng.normal(0, 0.3, (1500, 16))
    points[100:400] = points[7]  # many equal vectors
    vectors = {int(i) * 3: p.tolist() for i, p in enumerate(points)}
    df = spark.createDataFrame(list(vectors.items()), "id bigint, vector array<double>").repartition(5)
    rows = most_similar(df, 5, searched=searched, cell_rows=40).collect()
    check(rows, vectors, 5, 0.9 if searched == 200 else 1.0)
    # Equal vectors name the smallest ids among them.
    assert {r.other for r in rows if r.id == 900} == {21, 300, 303, 306, 309}


def test_few_and_no_vectors(spark):
    some = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [3.0, 0.0])], "id bigint, vector array<double>")
    assert sorted(tuple(r) for r in most_similar(some, 10).collect()) == [
        (1, 2, 2, 0.0), (1, 3, 1, 1.0), (2, 1, 1, 0.0), (2, 3, 2, 0.0), (3, 1, 1, 1.0), (3, 2, 2, 0.0)]
    assert most_similar(some.limit(0), 10).collect() == [] == most_similar(some.limit(1), 10).collect()
