"""K-means in whole numbers against a plain loop."""

import hashlib
import math

import numpy as np

from tessera.llm.centroids import cluster_vectors, with_inertia

SCHEMA = "vec_id long, embedding array<float>, cluster int, label int"


def plain_kmeans(rows, k, rounds, scale=256.0):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    closest = lambda v: min((distance(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[closest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return sorted((i, *closest(v)[::-1]) for i, v in kept), centroids


def test_clusters_match_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 4))
    rows = [(i, [float(np.float32(x)) for x in middles[i % 6] + rng.normal(scale=0.3, size=4)]) for i in range(400)]
    rows += [(400 + i, [0.5, -0.25, 0.0, 1.0]) for i in range(30)]  # equal vectors: ties
    rows += [rows[3], (900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 0.0, 0.0]),
             (904, [float("nan"), 0.0, 0.0, 0.0]), (905, [float("inf"), 0.0, 0.0, 0.0]), (906, [0.0] * 4)]
    df = spark.createDataFrame([(i, v, 7, None) for i, v in rows], SCHEMA).repartition(5)
    expected, centroids = plain_kmeans(rows, 7, 4)
    clustered, found = cluster_vectors(df, k=7, rounds=4, size=4)
    assert found.tolist() == centroids
    result = with_inertia(clustered).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in result) == expected
    assert {r.inertia for r in result} == {sum(d for *_, d in expected)}
    assert all(r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster) for r in result)


def test_fewer_vectors_than_centroids_and_none(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], 0, 0), (2, [0.0, 1.0], 0, 0)], SCHEMA)
    clustered, centroids = cluster_vectors(few, k=5, size=2)
    assert len(centroids) == 2 and {r.distance for r in clustered.collect()} == {0}
    clustered, centroids = cluster_vectors(few.limit(0), k=5, size=2)
    assert len(centroids) == 0 and with_inertia(clustered).count() == 0
