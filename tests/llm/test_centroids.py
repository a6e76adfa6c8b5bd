"""Clusters against plain Lloyd rounds in Python integers; the vectors are made up for the test."""

import math
from hashlib import sha256

import numpy as np
import pytest

from marketlens.llm.centroids import Codebook, centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _plain(rows, clusters, rounds, components, scale):
    """The cluster, distance, inertias and centroid of each vector that takes part."""
    fit = lambda v: v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)
    kept = {i: [math.floor(scale * x) for x in np.float32(v).tolist()] for i, v in rows if fit(v)}
    first = sorted(kept, key=lambda i: sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[v for v in kept.values() if nearest(v)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = lambda k: sum(d for d, c in found.values() if k in (c, None))
    return {i: (k, d, inertia(k), inertia(None), centroids[k]) for i, (d, k) in found.items()}


def _found(df):
    return {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in df.collect()}


@pytest.mark.parametrize("n", [200, 3])
def test_clusters_equal_plain_rounds(spark, n):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(n, 6)).round(1).tolist()  # rounded, so that distances tie
    odd = [None, [], [1.0] * 5, [1.0] * 7, [None, *[1.0] * 5], [math.nan] * 6, [math.inf, *[0.0] * 5], [0.0] * 6, [0.0] * 6, [1e30] * 6]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame([(i, v, "own") for i, v in rows], SCHEMA).repartition(5)
    found = _found(centroid_clusters(table, clusters=7, rounds=3, components=6, scale=8))
    assert found == _plain(rows[:-1], 7, 3, 6, 8)  # the last is too large for integers


def test_no_vectors(spark):
    assert centroid_clusters(spark.createDataFrame([(1, None, "x")], SCHEMA)).count() == 0


def test_search_finds_the_nearest_and_the_first_of_equals():
    rng = np.random.default_rng(4)
    centroids, x = rng.integers(-9, 9, (60, 3)), rng.integers(-9, 9, (3000, 3))
    apart = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, distance = Codebook(centroids).nearest(x)
    assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
