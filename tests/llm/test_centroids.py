"""Clusters of vectors against a plain version in whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from shardframe.llm.centroids import clustered, usable_vectors


def _brute(rows, clusters, rounds, scale, width):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(vs) for x in zip(*vs, strict=True)] if vs else c for vs, c in zip(own, centroids, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize("scale", [4, 1 << 26])
def test_clusters(spark, scale):
    draw = np.random.default_rng(8)
    rows = [(i, [float(x) for x in (draw.integers(-3, 4, 6) + 5 * (i % 4)) / 4]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(30)] + [(7, rows[7][1]), (500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (502, [float("nan")] * 6), (503, [float("-inf")] * 6), (504, [1.0]), (505, [])]
    df = spark.createDataFrame([(i, v, "extra") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    assigned, centroids = clustered(usable_vectors(df, "vec_id", "embedding", scale, 6), clusters=7)
    want, places = _brute(rows, 7, 3, scale, 6)
    assert sorted(map(tuple, assigned.collect())) == want and centroids == places


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [3.0, 1.0])], "id long, v array<float>")
    assigned, centroids = clustered(usable_vectors(df, "id", "v", 2, 2))
    assert len(centroids) == 3 and {r.distance for r in assigned.collect()} == {0}
    assigned, centroids = clustered(usable_vectors(df.limit(0), "id", "v", 2, 2))
    assert assigned.count() == 0 and centroids == []


def test_a_distance_beyond_64_bits_is_an_error(spark):
    df = spark.createDataFrame([(i, [x, 0.0]) for i, x in enumerate([0.0, 1.0, 1e12])], "id long, v array<double>")
    with pytest.raises(Exception, match="64 bits"):
        clustered(usable_vectors(df, "id", "v", 1, 2), clusters=1, rounds=0)[0].count()
