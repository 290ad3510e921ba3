"""Deliveries that change their form, and archives read only where a delivery touches them."""

import datetime as dt
import json

import numpy as np

from tabwright.plans import cards
from tabwright.sources.drifting import read_folders

LINES = [
    {"recipe_id": 1, "name": "a", "author": "x", "ingredients": ["1 cup", None]},
    {"recipe_id": 2, "name": "b", "author": {"name": "y"}, "ingredients": [{"text": "2 cups"}, "3"], "servings": 4},
    {"recipe_id": 3, "name": "c", "description": "", "ingredients": [], "extra": {"deep": [1]}},
]


def test_folders_with_different_columns(spark, tmp_path):
    spark.range(2).selectExpr("id", "'x' AS only_here").write.parquet(f"{tmp_path}/month=2024-02")
    spark.range(1).write.parquet(f"{tmp_path}/2024-01")
    for folders in (["month=2024-02", "2024-01"], ["2024-01", "month=2024-02"]):
        got = read_folders(spark, [f"{tmp_path}/{f}" for f in folders]).select("folder", "id", "only_here").collect()
        assert sorted(map(tuple, got), key=str) == [("2024-01", 0, None), ("2024-02", 0, "x"), ("2024-02", 1, "x")]


def test_mixture_components_keep_the_moments_of_the_data(spark, sf001):
    rows = cards.card_mixture_components(spark, sf001).toPandas()
    assert len(rows) == 45 and np.isclose(rows[(rows.feature_a == "balance") & (rows.feature_b == "balance")].weight.sum(), 1)
    data = cards.card_features(spark, sf001, cards.GMM_FEATURES).toPandas()["features"]
    data = np.stack([v.toArray() for v in data])
    for (a, b), part in rows.groupby(["feature_a", "feature_b"]):
        x, y = (data[:, cards.GMM_FEATURES.index(c)] for c in (a, b))
        assert np.isclose((part.weight * part.mean_a).sum(), x.mean(), rtol=1e-6)
        assert np.isclose((part.weight * (part.covariance + part.mean_a * part.mean_b)).sum(), (x * y).mean(), rtol=1e-6)
        other = rows[(rows.feature_a == b) & (rows.feature_b == a)]
        assert np.allclose(part.covariance.to_numpy(), other.covariance.to_numpy(), rtol=1e-6) and (a != b or (part.covariance >= 0).all())
