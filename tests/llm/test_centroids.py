"""Centroid clustering against a brute-force version.  All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from ridelake.llm import centroids

ROWS = "vec_id long, embedding array<float>, cluster string"


def brute_force(vectors, clusters=16, rounds=3):
    """Rows ``id, cluster, distance, cluster inertia, inertia, digest`` for whole vectors by id."""
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    own = [vectors[i] for i in ids]
    middle = own[:clusters]

    def nearest():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle)) for v in own]

    for _ in range(rounds):
        found = nearest()
        for n in range(len(middle)):
            members = [v for v, (_, m) in zip(own, found) if m == n]
            if members:
                middle[n] = [sum(column) // len(members) for column in zip(*members)]
    found = nearest()
    return {(i, n, d, sum(e for e, m in found if m == n), sum(e for e, _ in found),
             hashlib.sha256(",".join(map(str, middle[n])).encode()).hexdigest()) for i, (d, n) in zip(ids, found)}


@pytest.mark.parametrize("spread", [0.02, 3.0])
def test_clusters_equal_brute_force(spark, spread):
    # A small spread gives few different whole vectors, and so many ties.
    made = np.random.default_rng(2).normal(0, spread, (300, 64)).astype(np.float32)
    made[100:120] = made[0]
    rows = [(n, v.tolist(), "extra") for n, v in enumerate(made)]
    odd = [(900, None, None), (901, [1.0] * 63, None), (902, [1.0] * 63 + [None], None), (903, [float("nan")] * 64, None),
           (904, [float("inf")] * 64, None), (905, [], None)]
    found = centroids.cluster_vectors(spark.createDataFrame(rows + odd, ROWS).repartition(5))
    whole = {n: [int(np.floor(float(x) * 64)) for x in v] for n, v in enumerate(made)}
    assert set(map(tuple, found.collect())) == brute_force(whole)


@pytest.mark.parametrize("clusters", [1, 2, 5, 40, 300])
def test_tree_search_is_exact(clusters):
    rng = np.random.default_rng(clusters)
    middle, vectors = rng.integers(-3, 4, (clusters, 5)), rng.integers(-4, 5, (500, 5))
    number, squares = centroids.nearest_centroids(vectors, middle, centroids.build_tree(middle))
    every = ((vectors[:, None] - middle) ** 2).sum(axis=2)
    assert (squares == every.min(axis=1)).all() and (number == every.argmin(axis=1)).all()


def test_few_repeated_huge_and_missing_vectors(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], ROWS)).count() == 0
    rows = [(1, [0.5] * 64, ""), (1, [0.5] * 64, ""), (None, [1e30] * 64, ""), (2, [0.0] * 64, "")]
    found = Counter((r["id"], r["distance"]) for r in centroids.cluster_vectors(spark.createDataFrame(rows, ROWS)).collect())
    assert found == {(1, 0): 2, (None, 0): 1, (2, 0): 1}
