"""The tuned leaderboards, their explanations and the run log they feed."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tabwright.plans import experiments, jobs, mixes
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def test_feature_prep_indexes_every_categorical_column(spark, base):
    rows = jobs.job_ads_feature_prep(spark, base).collect()
    ads = jobs.labeled_ads(spark, base)
    assert len(rows) == ads.count()
    for i, col in enumerate(jobs.CATEGORICAL, start=len(jobs.NUMERIC)):
        values = {r["features"][i] for r in rows}
        distinct = ads.select(col).distinct().collect()
        non_null = sum(1 for r in distinct if r[0] is not None)
        assert len(values) == len(distinct)
        if non_null < len(distinct):
            # NULL takes the index after every observed value.
            nulls = {r["job_id"] for r in ads.where(F.col(col).isNull()).collect()}
            assert {r["features"][i] for r in rows if r["job_id"] in nulls} == {float(non_null)}


def test_preparation_is_fitted_on_training_rows_only(spark, base):
    _, _, prep = jobs.fraud_training_data(spark, base)
    train = jobs.labeled_ads(spark, base).where(jobs.split_of() == "train")
    for col, labels in zip(jobs.CATEGORICAL, prep.stages[1].labelsArray):
        seen = {r[0] for r in train.select(col).where(F.col(col).isNotNull()).distinct().collect()}
        assert set(labels) == seen


def test_trees_try_every_number_of_bins_whatever_the_categories(spark, base, tmp_path):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from tabwright.learning import models
    tree = next(c for c in models.classifier_candidates(len(jobs.FEATURE_NAMES), 2) if c.name == "decision_tree")
    assert tree.grid == {"maxBins": [10, 20, 40, 80, 100]}
    many = (F.col("job_id") % 120).cast("string")
    ads = spark.read.parquet(os.path.join(base, "job_ads.parquet")).withColumn(jobs.CATEGORICAL[0], many)
    ads.write.parquet(str(tmp_path / "job_ads.parquet"))
    train, _, prep = jobs.fraud_training_data(spark, str(tmp_path))
    assert max(len(labels) for labels in prep.stages[1].labelsArray) > 100
    models.tune(tree, train, BinaryClassificationEvaluator())


def test_fraud_leaderboard_and_explanations(spark, base):
    board = {r["classifier"]: r for r in jobs.fraud_classifier_leaderboard(spark, base).collect()}
    assert len(board) == 8
    ok = [r for r in board.values() if r["status"] == "ok"]
    for r in ok:
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["f1"] <= 1 and 0 <= r["auc"] <= 1
    assert max(r["auc"] for r in ok) > 0.70
    explain = jobs.fraud_model_explain(spark, base).collect()
    lr = [r for r in explain if r["model"] == "logistic_regression"]
    assert sorted(r["feature"] for r in lr) == sorted(jobs.FEATURE_NAMES + ["intercept"])
    assert {r["class"] for r in lr} == {1}
    rf = [r for r in explain if r["model"] == "random_forest"]
    assert sorted(r["feature"] for r in rf) == sorted(jobs.FEATURE_NAMES)
    assert math.isclose(sum(r["value"] for r in rf), 1.0, rel_tol=1e-9)
    assert all(r["value"] >= 0 and r["class"] is None for r in rf)


def test_training_history_decreases(spark, base):
    rows = sorted(jobs.fraud_training_history(spark, base).collect(), key=lambda r: r["iteration"])
    assert rows[0]["iteration"] == 0 and rows[-1]["objective"] <= rows[0]["objective"]
    assert all(r["objective"] >= 0 and math.isfinite(r["objective"]) for r in rows)
    assert len({r["iterations"] for r in rows}) == 1 and rows[0]["iterations"] <= 20


def test_strength_rows_lie_in_few_partitions_for_the_fits(spark, base):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        train, test, _ = mixes.strength_training_data(spark, base)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    most = spark.sparkContext.defaultParallelism
    assert train.rdd.getNumPartitions() <= most and test.rdd.getNumPartitions() <= most
    assert train.count() + test.count() == mixes._strength_split(spark, base).count()


def test_strength_leaderboard_and_run_log(spark, base):
    board = mixes.strength_regressor_leaderboard(spark, base).collect()
    assert {r["regressor"] for r in board} == {"linear_regression", "decision_tree",
                                               "random_forest", "gbt"}
    assert all(r["rmse_train"] >= 0 and r["rmse_test"] >= 0 for r in board)
    assert max(r["r2_test"] for r in board) >= 0.80
    runs = experiments.experiment_run_log(spark, base).collect()
    for exp in ("fraud_classifier", "strength_regressor"):
        mine = [r for r in runs if r["experiment"] == exp]
        assert mine and sum(r["best"] for r in mine) == 1
    assert len({r["run_id"] for r in runs}) == len(runs)
    # The call above this one fitted all regressors as well.
    fitted = [r["algorithm"] for r in runs if r["experiment"] == "strength_regressor"]
    assert {fitted.count(r["regressor"]) for r in board} == {len(fitted) // len(board)} and len(fitted) >= 2 * len(board)


def test_room_type_models(spark, base):
    from tabwright.plans import room_types
    pred = room_types.room_type_classifier(spark, base).collect()
    acc = sum(r["label"] == r["prediction"] for r in pred) / len(pred)
    train, _, _ = room_types._data(spark, base)
    counts = [r["count"] for r in train.groupBy("label_text").count().collect()]
    assert acc >= max(counts) / sum(counts) + 0.05
    assert all(0 <= r["probability"] <= 1 for r in pred)
    sweep = sorted(room_types.room_type_feature_sweep(spark, base).collect(), key=lambda r: r["n"])
    assert [r["n"] for r in sweep] == list(range(1, 9))
    for a, b in zip(sweep, sweep[1:]):
        assert b["features"][: len(a["features"])] == a["features"]
    comp = {(r["treatment"], r["classifier"]): r for r in
            room_types.room_type_treatment_comparison(spark, base).collect()}
    assert comp[("raw", "naive_bayes")]["status"] == "n/a"
    assert comp[("treated", "naive_bayes")]["status"] == "ok"
    assert all(0 <= r["accuracy"] <= 1 for r in comp.values() if r["status"] == "ok")
