"""Clustering in whole numbers against a plain computation of all distances, on made-up vectors."""

import hashlib
import math

import numpy as np

from tabwright.llm.centroids import centroid_clusters
from tabwright.llm.jobs import clustered_vectors


def plain_clusters(rows, k, rounds, scale=1024, seed=3):
    ids = sorted(rows, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    vectors = {i: [math.floor(scale * x) for x in rows[i]] for i in ids}
    centroids = [vectors[i] for i in ids[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[] for _ in centroids]
        for v in vectors.values():
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, centroids)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centroids


def test_clusters_equal_plain_computation(spark):
    rng = np.random.default_rng(1)
    rows = {i: (rng.integers(-3, 4, 4) / 7 + (i % 5)).tolist() for i in range(200)}
    rows |= {i: rows[0] for i in range(200, 260)} | {260: [-1e5, 1e5, 0.0, -0.0]}
    odd = [(300, None), (301, [1.0] * 3), (302, [1.0, None, 1.0, 1.0]), (303, [float("nan")] * 4), (304, [float("-inf")] + [0.0] * 3), (305, [])]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>").selectExpr("*", "1 AS cluster").repartition(3)
    for k, rounds in ((8, 10), (1, 2), (3, 0)):
        found, centroids = centroid_clusters(table, k=k, rounds=rounds, width=4)
        expected, final = plain_clusters(rows, k, rounds)
        assert {i: (c, d) for i, c, d in found.collect()} == expected and centroids.tolist() == final


def test_totals_and_digests(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = {i: rng.standard_normal(64).tolist() for i in range(40)}
    spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, centroids = plain_clusters(rows, 8, 10)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = lambda which: sum(d for c, d in expected.values() if which in (None, c))
    assert {tuple(r) for r in clustered_vectors(spark, str(tmp_path)).collect()} == {
        (i, c, d, total(c), total(None), digests[c]) for i, (c, d) in expected.items()}


def test_fewer_vectors_than_centroids(spark):
    table = spark.createDataFrame([(5, [1.0, 2.0]), (6, [3.0, 4.0])], "vec_id long, embedding array<float>")
    found, centroids = centroid_clusters(table, width=2)
    assert len(centroids) == 2 and {r.distance for r in found.collect()} == {0}
    found, centroids = centroid_clusters(table.where("false"), width=2)
    assert found.count() == 0 and len(centroids) == 0
