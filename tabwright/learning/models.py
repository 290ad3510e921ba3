"""Model registry and leaderboards.

Each candidate pairs an MLlib estimator with its default search grid and the constraints that
decide whether it can take a given training table (binary-only models, models that need
non-negative features). Leaderboards tune every candidate by k-fold cross-validation on the
training rows only, with folds fixed by a hash of the row key, refit the winner on all training
rows, and score held-out rows. Training tables are persisted once and released afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       NaiveBayes, OneVsRest, RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressionModel, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.hashing import key_fraction
from tabwright.learning.evaluation import area_under_roc, confusion_counts, per_class_metrics, regression_metrics, summary_metrics

SEED = 42


@dataclass
class Candidate:
    name: str
    build: Callable[[], Estimator]
    grid: dict[str, list] = field(default_factory=dict)
    binary_only: bool = False
    non_negative: bool = False
    score_col: str = "probability"


def _grid(est: Estimator, grid: dict[str, list], inner: Estimator | None = None):
    target = inner if inner is not None else est
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(target.getParam(name), values)
    return builder.build()


def classifier_candidates(n_features: int, n_classes: int, features: str = "features",
                          label: str = "label") -> list[Candidate]:
    """The classifier registry with the default grids.

    Features must not be marked as nominal: trees would need a bin for each of their values, which
    rules out settings of the grid."""
    common = {"featuresCol": features, "labelCol": label}
    return [
        Candidate("logistic_regression", lambda: LogisticRegression(**common),
                  {"maxIter": [10, 15, 20]}),
        Candidate("one_vs_rest", lambda: OneVsRest(classifier=LogisticRegression(**common), **common),
                  {"regParam": [0.1, 0.01]}, score_col="rawPrediction"),
        Candidate("linear_svc", lambda: LinearSVC(**common),
                  {"maxIter": [10, 15], "regParam": [0.1, 0.01]}, binary_only=True,
                  score_col="rawPrediction"),
        Candidate("naive_bayes", lambda: NaiveBayes(**common),
                  {"smoothing": [0.0, 0.2, 0.4, 0.6]}, non_negative=True),
        Candidate("mlp", lambda: MultilayerPerceptronClassifier(
            layers=[n_features, n_features + 1, n_features, n_classes], maxIter=100,
            blockSize=128, seed=1234, **common)),
        Candidate("decision_tree", lambda: DecisionTreeClassifier(seed=SEED, **common),
                  {"maxBins": [10, 20, 40, 80, 100]}),
        Candidate("random_forest", lambda: RandomForestClassifier(
            seed=SEED, **common), {"maxDepth": [2, 5, 10]}),
        Candidate("gbt", lambda: GBTClassifier(seed=SEED, **common),
                  {"maxIter": [10, 15, 50]}, binary_only=True),
    ]


def regressor_candidates(features: str = "features", label: str = "label") -> list[Candidate]:
    """The regressor registry with the default grids."""
    common = {"featuresCol": features, "labelCol": label}
    return [
        Candidate("linear_regression", lambda: LinearRegression(**common),
                  {"regParam": [0.1, 0.01], "maxIter": [10, 15]}),
        Candidate("decision_tree", lambda: DecisionTreeRegressor(seed=SEED, **common),
                  {"maxBins": [10, 20, 40]}),
        Candidate("random_forest", lambda: RandomForestRegressor(seed=SEED, **common),
                  {"numTrees": [5, 20]}),
        Candidate("gbt", lambda: GBTRegressor(seed=SEED, **common),
                  {"maxBins": [10, 20],
                   "maxIter": [10, 15]}),
    ]


def with_folds(df: DataFrame, key: str, folds: int = 2, col: str = "fold") -> DataFrame:
    """Add a fold number in [0, folds) fixed by the row key."""
    return df.withColumn(col, F.floor(key_fraction(key, "fold") * folds).cast("int"))


def for_many_fits(rows: DataFrame, rows_per_task: int = 500_000, waves: int = 1) -> DataFrame:
    """``rows`` persisted in no more partitions than run at once, unless these would pass ``rows_per_task``.

    Fits run thousands of short jobs, and each task costs time and a report to the session's driver.
    Rows that need no more than ``waves`` times as many tasks stay as they are dealt."""
    rows = rows.persist()
    most = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // rows_per_task)
    if rows.rdd.getNumPartitions() <= waves * most:
        return rows
    fewer = rows.coalesce(most).persist()
    fewer.count()
    rows.unpersist()
    return fewer


def first_trees(model, rows: DataFrame, count: int, score: str) -> DataFrame:
    """``rows`` with the predictions of a boosted model's first ``count`` trees, which are those of a fit
    with as many iterations; a classifier's margin is in ``score``."""
    total = F.lit(0.0)
    for i, (tree, weight) in enumerate(zip(model.trees[:count], model.treeWeights)):
        rows = tree.setFeaturesCol(model.getFeaturesCol()).setPredictionCol(f"_tree_{i}").transform(rows)
        total += F.col(f"_tree_{i}") * weight
    if isinstance(model, GBTRegressionModel):
        return rows.withColumn("prediction", total)
    return rows.withColumn(score, total).withColumn("prediction", (total > 0).cast("double"))


def tune(candidate: Candidate, train: DataFrame, evaluator, folds: int = 2,
         parallelism: int = 4):
    """Cross-validate ``candidate`` over its grid on ``train`` (which carries ``fold``).

    Returns (fitted model, chosen parameters as text). A candidate without a grid is fitted
    once on all training rows. The folds are fitted side by side. Settings of boosted trees that
    differ only in the number of iterations share the longest fit.
    """
    est = candidate.build()
    inner = est.getClassifier() if isinstance(est, OneVsRest) else None
    maps = _grid(est, candidate.grid, inner) if candidate.grid else []
    if len(maps) <= 1:
        model = est.fit(train, maps[0]) if maps else est.fit(train)
        chosen = {p.name: v for p, v in (maps[0].items() if maps else [])}
        return model, chosen

    boosted = isinstance(est, (GBTClassifier, GBTRegressor))
    settings = [{p.name: v for p, v in m.items()} for m in maps]
    alike: dict[tuple, list[int]] = {}
    for i, setting in enumerate(settings):
        key = tuple((name, v) for name, v in setting.items() if not (boosted and name == "maxIter"))
        alike.setdefault(key, []).append(i)

    def scores(fold: int, members: list[int]) -> list[tuple[int, float]]:
        held_out = train.where(F.col("fold") == fold)
        longest = max(members, key=lambda i: settings[i].get("maxIter", 0))
        model = est.fit(train.where(F.col("fold") != fold), maps[longest])
        return [(i, evaluator.evaluate(
            model.transform(held_out) if i == longest
            else first_trees(model, held_out, settings[i]["maxIter"], candidate.score_col))) for i in members]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fits = [pool.submit(scores, fold, members) for members in alike.values() for fold in range(folds)]
        found = [score for fit in fits for score in fit.result()]
    sign = 1 if evaluator.isLargerBetter() else -1
    metrics = [sum(sign * m if m == m else float("-inf") for j, m in found if j == i) for i in range(len(maps))]
    best = max(range(len(metrics)), key=lambda i: metrics[i])
    return est.fit(train, maps[best]), settings[best]


def params_text(params: dict) -> str:
    return ", ".join(f"{k}={params[k]}" for k in sorted(params)) if params else "defaults"


def classifier_leaderboard(train: DataFrame, test: DataFrame, candidates: list[Candidate],
                           n_classes: int, positive: float = 1.0, label: str = "label",
                           parallelism: int = 2, threads: int = 8):
    """Tune and score every candidate; returns (rows, {name: fitted model}).

    Candidates are tuned concurrently (Spark schedules their jobs side by side). A candidate
    that cannot take the data (binary-only on multiclass labels, non-negative inputs with
    negative values) reports status n/a and no scores.
    """
    min_value = _min_feature(train)
    unusable = {"status": "n/a", "accuracy": None, "f1": None, "auc": None, "params": None,
                "param_map": {}}

    def one(cand: Candidate):
        if (cand.binary_only and n_classes > 2) or (cand.non_negative and min_value < 0):
            return {"classifier": cand.name, **unusable}, None
        try:
            return fit_and_score(cand)
        except Exception as err:
            if not _is_data_refusal(err):
                raise
            return {"classifier": cand.name, **unusable}, None

    def fit_and_score(cand: Candidate):
        if n_classes == 2:
            score = cand.score_col
            evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label)
        else:
            score = None
            evaluator = MulticlassClassificationEvaluator(labelCol=label, metricName="accuracy")
        model, chosen = tune(cand, train, evaluator, parallelism=parallelism)
        pred = model.transform(test)
        counts = confusion_counts(pred, label)
        summary = summary_metrics(counts)
        f1 = next((m["f1"] for m in per_class_metrics(counts) if m["class"] == positive), 0.0)
        auc = area_under_roc(pred, label, score) if score else None
        return {"classifier": cand.name, "status": "ok", "accuracy": summary["accuracy"],
                "f1": f1, "auc": auc, "params": params_text(chosen),
                "param_map": {k: str(v) for k, v in chosen.items()}}, model

    with ThreadPoolExecutor(max_workers=threads) as pool:
        results = list(pool.map(one, candidates))
    rows = [r for r, _ in results]
    models = {r["classifier"]: m for r, m in results if m is not None}
    return rows, models


def regressor_leaderboard(train: DataFrame, test: DataFrame, candidates: list[Candidate],
                          label: str = "label", parallelism: int = 2, threads: int = 8):
    """Tune every regressor by RMSE (concurrently) and score train and test; returns
    (rows, models)."""
    evaluator = RegressionEvaluator(labelCol=label, metricName="rmse")

    def one(cand: Candidate):
        model, chosen = tune(cand, train, evaluator, parallelism=parallelism)
        tr = regression_metrics(model.transform(train), label)
        te = regression_metrics(model.transform(test), label)
        return {"regressor": cand.name, "rmse_train": tr["rmse"], "rmse_test": te["rmse"],
                "r2_test": te["r2"], "params": params_text(chosen),
                "param_map": {k: str(v) for k, v in chosen.items()}}, model

    with ThreadPoolExecutor(max_workers=threads) as pool:
        results = list(pool.map(one, candidates))
    return [r for r, _ in results], {r["regressor"]: m for r, m in results}


def _is_data_refusal(err: Exception) -> bool:
    """True for MLlib's refusals of a training table (one class in a fold, too few rows)."""
    text = str(err)
    return "IllegalArgumentException" in type(err).__name__ or "requirement failed" in text \
        or "IllegalArgumentException" in text


def _min_feature(df: DataFrame, features: str = "features") -> float:
    from pyspark.ml.functions import vector_to_array
    row = df.select(F.array_min(vector_to_array(features)).alias("m")).agg(F.min("m")).first()
    return row[0] if row[0] is not None else 0.0
