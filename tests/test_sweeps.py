"""Sweeps over the number of clusters."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors

from tabwright.learning.sweeps import _nearest, cost_sweep


@pytest.fixture(scope="module")
def features(spark):
    """Points around the corners of a long rectangle."""
    rng = np.random.default_rng(5)
    points = np.repeat([[0.0, 0.0], [0.0, 20.0], [100.0, 0.0], [100.0, 20.0]], 50, axis=0)
    points += rng.normal(size=(200, 2))
    return spark.createDataFrame([(Vectors.dense(p),) for p in points], ["features"]).persist()


def test_sweep_costs_are_those_of_separate_fits(spark, features):
    ks = [2, 3, 4]
    rows = {(r["algorithm"], r["k"]): r for r in cost_sweep(features, ks)}
    for k in ks:
        model = KMeans(k=k, seed=1, maxIter=300, tol=1e-6).fit(features)
        assert rows["kmeans", k]["cost"] == pytest.approx(model.summary.trainingCost, rel=1e-6)
        assert rows["kmeans", k]["clusters"] == rows["bisecting", k]["clusters"] == k
    points = np.array([r[0].toArray() for r in features.collect()])
    corners = sum(((p - p.mean(axis=0)) ** 2).sum() for p in np.split(points, 4))
    assert rows["bisecting", 4]["cost"] == pytest.approx(corners)


def test_more_fits_take_few_more_jobs(spark, features):
    def jobs(ks):
        known = set(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        cost_sweep(features, ks, max_iter=5)
        return len(set(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - known)

    assert jobs([4, 5, 6, 7, 8]) < 2 * jobs([8])


def test_equal_points_make_one_cluster(spark):
    same = spark.createDataFrame([(Vectors.dense([3.0, 4.0]),)] * 5, ["features"]).persist()
    assert [(r["cost"], r["clusters"]) for r in cost_sweep(same, [2, 3])] == [(0.0, 1)] * 4


def test_one_algorithm_alone_gives_the_same_costs(features):
    both = cost_sweep(features, [2])
    for algorithm in ("kmeans", "bisecting"):
        alone = cost_sweep(features, [2], algorithms=[algorithm])
        expected = [r for r in both if r["algorithm"] == algorithm]
        assert [(r["k"], r["clusters"]) for r in alone] == [(r["k"], r["clusters"]) for r in expected]
        assert [r["cost"] for r in alone] == pytest.approx([r["cost"] for r in expected])


def test_nearest_center_is_the_first_of_several():
    rows = np.array([[0.0], [2.0], [np.nan], [9.0]])
    centers = np.array([[1.0], [1.0], [3.0], *[[float(i)] for i in range(300)]])
    assert _nearest(rows, centers, np.array([3, 303])).tolist() == [[0, 0, 0, 2], [3, 5, 3, 12]]
    endless = np.array([[np.inf, -np.inf]])
    assert _nearest(endless, np.array([[1.0, 1.0], [2.0, 2.0]]), np.array([2])).tolist() == [[0]]
