import math
import os
import random

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tabwright.learning import evaluation
from tabwright.learning.clustering import elbow, silhouette
from tabwright.learning.models import Candidate, first_trees, for_many_fits, tune
from tabwright.learning.prep import fit_mean_fill, fit_minmax, fit_skew_correction, fit_winsorize
from tabwright.learning.runs import Run, log_runs, read_runs
from tabwright.learning.stats import anova_f, f_survival


def _mann_whitney(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_counts_ties_as_half(spark):
    rnd = random.Random(1)
    labels = [rnd.randint(0, 1) for _ in range(300)]
    scores = [round(rnd.random() + 0.3 * l, 1) for l in labels]
    df = spark.createDataFrame(list(zip(labels, scores)), "label int, score double")
    assert math.isclose(evaluation.area_under_roc(df, "label", "score"),
                        _mann_whitney(labels, scores), rel_tol=1e-9)


def test_auc_is_none_without_both_classes(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.5)], "label int, score double")
    assert evaluation.area_under_roc(df, "label", "score") is None


def test_confusion_metrics_brute_force(spark):
    pairs = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1), (1, 1), (0, 0)]
    df = spark.createDataFrame(pairs, "label int, prediction int")
    per = {m["class"]: m for m in evaluation.per_class_metrics(evaluation.confusion_counts(df))}
    assert (per[1.0]["tp"], per[1.0]["fp"], per[1.0]["tn"], per[1.0]["fn"]) == (2, 1, 3, 1)
    assert math.isclose(per[1.0]["precision"], 2 / 3) and math.isclose(per[1.0]["recall"], 2 / 3)
    assert math.isclose(per[0.0]["fpr"], 1 / 3)
    s = evaluation.summary_metrics(evaluation.confusion_counts(df))
    assert math.isclose(s["accuracy"], 5 / 7)
    assert math.isclose(s["weighted_recall"], s["accuracy"])


def test_zero_over_zero_is_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    per = evaluation.per_class_metrics(evaluation.confusion_counts(df), [0.0, 1.0])
    one = [m for m in per if m["class"] == 1.0][0]
    assert (one["precision"], one["recall"], one["f1"], one["fpr"]) == (0.0, 0.0, 0.0, 0.0)


def test_mean_fill_ignores_nan_and_leaves_empty_columns(spark):
    rows = [(1, 1.0, None), (2, float("nan"), None), (3, None, None), (4, 5.0, None)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    stage, means = fit_mean_fill(df, ["a", "b"], flag="filled")
    got = {r["id"]: (r["a"], r["b"], r["filled"]) for r in stage.transform(df).collect()}
    assert means == {"a": 3.0, "b": None}
    assert got == {1: (1.0, None, 0), 2: (3.0, None, 1), 3: (3.0, None, 1), 4: (5.0, None, 0)}


def test_minmax_constant_column_maps_to_midpoint(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0), (None, None)], "a double, c double")
    got = [tuple(r) for r in fit_minmax(df, ["a", "c"]).transform(df).collect()]
    assert got == [(0.0, 0.5), (1.0, 0.5), (None, None)]


def test_winsorize_clips_at_exact_percentiles(spark):
    values = list(range(1, 201)) + [None]
    df = spark.createDataFrame([(float(v) if v else None,) for v in values], "x double")
    stage, bounds = fit_winsorize(df, ["x"])
    assert bounds["x"] == (2.0, 198.0)
    out = [r[0] for r in stage.transform(df).collect()]
    assert out[0] == 2.0 and out[199] == 198.0 and out[50] == 51.0 and out[-1] is None


def test_skew_correction_log_exp_and_skip(spark):
    rnd = np.random.default_rng(3)
    right = rnd.lognormal(0, 1.0, 500)
    left = 10 - rnd.lognormal(0, 1.0, 500)
    neg = -rnd.lognormal(0, 1.0, 500) * 10
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(right, left, neg)],
                               "r double, l double, n double")
    _, plans = fit_skew_correction(df, ["r", "l", "n"])
    got = {p.column: p.treatment for p in plans}
    assert got["r"] == "log" and got["l"] in ("exp", "skipped") and got["n"] == "exp"


def test_silhouette_matches_pairwise(spark):
    rnd = np.random.default_rng(0)
    pts = np.vstack([rnd.normal(0, 1, (30, 3)), rnd.normal(6, 1, (25, 3)), [[20, 20, 20]]])
    cl = [0] * 30 + [1] * 25 + [2]
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql.types import IntegerType, StructField, StructType
    schema = StructType([StructField("features", VectorUDT()), StructField("cluster", IntegerType())])
    df = spark.createDataFrame([(Vectors.dense(p.tolist()), c) for p, c in zip(pts, cl)], schema)
    value, k = silhouette(df)
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    cl = np.array(cl)
    s = []
    for i in range(len(pts)):
        own = cl == cl[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, cl == c].mean() for c in set(cl) if c != cl[i])
        s.append((b - a) / max(a, b))
    assert k == 3 and math.isclose(value, float(np.mean(s)), rel_tol=1e-9)


def test_elbow_picks_corner_and_breaks_ties_low():
    pts = [(2, 100.0), (3, 40.0), (4, 30.0), (5, 25.0), (6, 22.0)]
    assert elbow(pts)[0] == 3
    assert elbow([(1, 1.0), (2, 0.0)])[0] == 1


def test_anova_f_and_survival(spark):
    rows = [(0, 1.0), (0, 2.0), (0, 3.0), (1, 4.0), (1, 5.0), (1, 6.0), (2, 7.0), (2, 8.0), (2, 9.0)]
    df = spark.createDataFrame(rows, "label int, x double")
    r = anova_f(df, ["x"])[0]
    assert math.isclose(r["statistic"], 27.0) and r["dof"] == 2
    assert math.isclose(f_survival(27.0, 2, 6), r["p_value"])
    assert math.isclose(f_survival(3.0, 2, 10), 0.0953674316, rel_tol=1e-6)


def test_run_log_appends_and_flags_best(spark, tmp_path):
    log = str(tmp_path / "runs")
    log_runs(spark, log, "exp", [Run("a", 1, "70/30", {"p": "1"}, {"auc": 0.7}),
                                 Run("b", 1, "70/30", {}, {"auc": 0.9})], "auc", True)
    log_runs(spark, log, "exp", [Run("c", 1, "70/30", {}, {"auc": 0.8}, status="failed")],
             "auc", True)
    log_runs(spark, log, "reg", [Run("x", 1, "70/30", {}, {"rmse": 3.0}),
                                 Run("y", 1, "70/30", {}, {"rmse": 2.0})], "rmse", False)
    runs = {r["algorithm"]: r for r in read_runs(spark, log).collect()}
    assert len(runs) == 5 and runs["b"]["best"] and runs["y"]["best"]
    assert not runs["a"]["best"] and not runs["c"]["best"]
    assert len({r["run_id"] for r in runs.values()}) == 5


def test_rows_for_many_fits_lie_in_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    scattered = spark.range(1000).repartition(5 * cores, "id")
    kept = for_many_fits(scattered)
    assert kept.rdd.getNumPartitions() == cores and kept.distinct().count() == 1000
    assert for_many_fits(spark.range(0, 1000, 1, 3 * cores), rows_per_task=1000 // (2 * cores)).rdd.getNumPartitions() > cores
    assert for_many_fits(spark.range(10).coalesce(1)).rdd.getNumPartitions() == 1


def test_boosted_settings_share_the_longest_fit(spark, monkeypatch):
    rows = [(i % 2, Vectors.dense([i % 7, i % 11]), float(i % 7 > i % 11), float((i % 7) * (i % 11))) for i in range(400)]
    df = spark.createDataFrame(rows, ["fold", "features", "label", "product"]).coalesce(2).persist()
    for build, evaluator in (
            (lambda: GBTRegressor(labelCol="product", seed=42), RegressionEvaluator(labelCol="product")),
            (lambda: GBTClassifier(seed=42), BinaryClassificationEvaluator(rawPredictionCol="probability"))):
        short, long = (build().setMaxIter(n).fit(df) for n in (2, 4))
        both = short.transform(df).withColumnRenamed("prediction", "own")
        both = first_trees(long, both.drop("probability"), 2, "probability")
        assert both.where(F.abs(F.col("own") - F.col("prediction")) > 1e-9).count() == 0
        fitted = []
        kind = type(build())
        with monkeypatch.context() as patch:
            fit = kind._fit
            patch.setattr(kind, "_fit", lambda self, data: fitted.append(self.getMaxIter()) or fit(self, data))
            model, chosen = tune(Candidate("gbt", build, {"maxIter": [2, 4]}), df, evaluator)
        assert sorted(fitted[:2]) == [4, 4] and len(fitted) == 3
        assert model.getNumTrees == chosen["maxIter"] == fitted[2]
