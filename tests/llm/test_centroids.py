"""Centroid clusters against plain distances to every centroid."""

import hashlib
import math

import numpy as np
import pytest

from pumpjack.llm import centroids


def plain(rows, clusters, rounds, size, scale):
    kept = [(i, [max(-centroids.MOST, min(centroids.MOST, math.floor(scale * x))) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    vectors = np.array([v for _, v in kept], np.int64)
    centres = np.array([v for _, v in sorted(kept, key=lambda row: (digest(row[0]), row[1]))[:clusters]], np.int64)
    for _ in range(rounds):
        cluster = ((vectors[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for k in set(cluster.tolist()):
            own = vectors[cluster == k]
            centres[k] = own.sum(axis=0) // len(own)
    distance = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    return [(i, k, d) for (i, _), k, d in zip(kept, distance.argmin(axis=1).tolist(), distance.min(axis=1).tolist())], centres


def listed(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("size, clusters, spread", [(1, 3, 1.0), (3, 5, 0.01), (64, 16, 1.0), (8, 16, 1e5)])
def test_clusters_equal_plain_ones(spark, size, clusters, spread):
    rng = np.random.default_rng(size)
    centre = rng.normal(size=(6, size)) * spread
    rows = [(int(k), (centre[k % 6] + rng.normal(size=size) * 0.3 * spread).tolist()) for k in range(400)]
    rows += rows[:5] + [(None, rows[0][1]), (None, rows[1][1]), (401, None), (402, []), (403, [0.0] * (size + 1)),
                        (404, [float("nan")] + [0.0] * (size - 1)), (405, [float("-inf")] * size),
                        (406, [None] + [0.0] * (size - 1)), (407, [1e300] * size), (408, [-0.0] * size)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr(
        "*", "1 AS id", "2 AS cluster", "3 AS vector", "4 AS distance").repartition(5)
    found = centroids.cluster(table, clusters=clusters, size=size)
    want, centres = plain(rows, clusters, 3, size, 64)
    assert found.assigned.columns == ["vec_id", "cluster", "distance"]
    assert listed(found.assigned.collect()) == listed(want)
    assert found.centroids == centres.tolist()


def test_few_equal_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    found = centroids.cluster(table, size=2)
    assert [row.cluster for row in found.assigned.collect()] == [0, 0, 0] and len(found.centroids) == 3
    none = centroids.cluster(table.where("false"), size=2)
    assert none.assigned.columns == ["vec_id", "cluster", "distance"]
    assert none.assigned.count() == 0 and none.centroids == []


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(1)
    centre = rng.integers(-500, 500, (16, 64))
    vectors = centre[rng.integers(0, 16, 2000)] + rng.integers(-40, 40, (2000, 64))
    base = centroids.spread_pivots(centre, 8)
    best, distance, computed = centroids.nearest(vectors, centroids.apexes(vectors, base), centre, base)
    plain_distance = centroids.squared_distances(vectors, centre)
    assert (best == plain_distance.argmin(axis=1)).all() and (distance == plain_distance.min(axis=1)).all()
    assert computed < 2 * len(vectors)
