"""Connected components and fitted centroids."""

from __future__ import annotations

import random

import numpy as np

from bazaar.operators.clusters import fit_centroids, squared_distances
from bazaar.operators.components import components

LINKS = "a bigint, b bigint"


def test_long_chain_is_one_component(spark):
    chain = list(range(1000))
    random.Random(1).shuffle(chain)
    found = components(spark.createDataFrame(list(zip(chain, chain[1:], strict=False)), LINKS)).collect()
    assert sorted(r.id for r in found) == list(range(1, 1000)) and {r.component for r in found} == {0}


def test_components_equal_repeated_merging(spark):
    rng = random.Random(2)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(5, 5), (7, None)]
    root = {n: n for n in range(200)}
    for a, b in links:
        if b is not None and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {n: low if r == high else r for n, r in root.items()}
    found = components(spark.createDataFrame(links, LINKS)).collect()
    assert {r.id: r.component for r in found} == {n: r for n, r in root.items() if n != r}


def test_no_links(spark):
    assert components(spark.createDataFrame([], LINKS)).collect() == []


def test_centroids_find_well_separated_groups():
    rng = np.random.default_rng(3)
    middles = np.eye(6) * 10
    points = np.concatenate([m + rng.normal(0, 0.1, (50, 6)) for m in middles])
    found = fit_centroids(points, 30)
    assert squared_distances(points, found).min(1).max() < 2
    assert fit_centroids(points[:3], 30).shape == (3, 6)
    assert fit_centroids(np.empty((0, 6)), 30).shape == (0, 6)
