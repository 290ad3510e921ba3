"""Scoring classifiers and regressors from prediction tables.

Confusion-based metrics come from one ``groupBy(label, prediction)`` aggregate whose output is at
most classes x classes rows. Area under the ROC curve uses MLlib's exact curve (``numBins=0``),
which sorts scores across the cluster; trapezoids over tied scores count ties as one half.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(pred: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> dict[tuple[float, float], int]:
    rows = pred.groupBy(F.col(label).cast("double").alias("l"),
                        F.col(prediction).cast("double").alias("p")).count().collect()
    return {(r["l"], r["p"]): r["count"] for r in rows}


def _ratio(a: float, b: float) -> float:
    return a / b if b else 0.0


def per_class_metrics(counts: dict[tuple[float, float], int],
                      classes: list[float] | None = None) -> list[dict]:
    """tp, fp, tn, fn, precision, recall, f1 and fpr per class, each class taken as positive."""
    total = sum(counts.values())
    labels = sorted({l for l, _ in counts} | {p for _, p in counts}) if classes is None else classes
    out = []
    for c in labels:
        tp = sum(v for (l, p), v in counts.items() if l == c and p == c)
        fp = sum(v for (l, p), v in counts.items() if l != c and p == c)
        fn = sum(v for (l, p), v in counts.items() if l == c and p != c)
        tn = total - tp - fp - fn
        precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
        f1 = _ratio(2 * precision * recall, precision + recall)
        out.append({"class": c, "tp": tp, "fp": fp, "tn": tn, "fn": fn, "precision": precision,
                    "recall": recall, "f1": f1, "fpr": _ratio(fp, fp + tn),
                    "support": tp + fn})
    return out


def summary_metrics(counts: dict[tuple[float, float], int],
                    classes: list[float] | None = None) -> dict[str, float]:
    """Accuracy and support-weighted precision, recall, F1 and false-positive rate."""
    total = sum(counts.values())
    per = per_class_metrics(counts, classes)
    correct = sum(v for (l, p), v in counts.items() if l == p)

    def weighted(key):
        return _ratio(sum(m[key] * m["support"] for m in per), total)

    return {"accuracy": _ratio(correct, total), "weighted_precision": weighted("precision"),
            "weighted_recall": weighted("recall"), "weighted_f1": weighted("f1"),
            "weighted_fpr": weighted("fpr")}


def area_under_roc(pred: DataFrame, label: str = "label", score: str = "score") -> float | None:
    """Exact area under the ROC curve of ``score`` (a double, or a vector's element 1)."""
    both = pred.agg(F.count_if(F.col(label) == 1).alias("pos"),
                    F.count_if(F.col(label) == 0).alias("neg")).first()
    if not both["pos"] or not both["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC", numBins=0)
    data = pred.select(F.col(label).cast("double").alias(label), score)
    return float(evaluator.evaluate(data))


def regression_metrics(pred: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> dict[str, float]:
    """n, RMSE, MAE and R squared in one aggregate pass."""
    err = F.col(prediction) - F.col(label)
    row = pred.agg(F.count(err).alias("n"), F.avg(err * err).alias("mse"),
                   F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("sse"),
                   F.var_pop(F.col(label)).alias("var"), F.count(F.col(label)).alias("m")).first()
    n = row["n"] or 0
    rmse = row["mse"] ** 0.5 if row["mse"] is not None else None
    sst = row["var"] * row["m"] if row["var"] is not None else None
    r2 = 1.0 - row["sse"] / sst if sst else None
    return {"n": n, "rmse": rmse, "mae": row["mae"], "r2": r2}


# ---------------------------------------------------------------- report tables

def binary_auc_report(scored: DataFrame, label: str = "label", score: str = "score",
                      prediction: str = "prediction") -> DataFrame:
    """One row: rows, positives, AUC of the score and AUC of the hard prediction."""
    spark = scored.sparkSession
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos")).first()
    data = scored.select(F.col(label).cast("double").alias(label),
                         F.col(score).cast("double").alias("_s"),
                         F.col(prediction).cast("double").alias("_p"))
    auc_s = area_under_roc(data, label, "_s")
    auc_p = area_under_roc(data, label, "_p")
    return spark.createDataFrame([(row["n"], row["pos"], auc_s, auc_p)],
                                 "n bigint, positives bigint, auc_score double, auc_prediction double")


def classification_metrics_table(scored: DataFrame, classes=(0.0, 1.0), label: str = "label",
                                 prediction: str = "prediction") -> DataFrame:
    """Accuracy and weighted precision, recall, F1 and false-positive rate as (metric, value)."""
    m = summary_metrics(confusion_counts(scored, label, prediction), list(classes))
    return scored.sparkSession.createDataFrame(list(m.items()), "metric string, value double")


def per_label_metrics_table(scored: DataFrame, classes=(0.0, 1.0), label: str = "label",
                            prediction: str = "prediction") -> DataFrame:
    """Per class: confusion counts, precision, recall, F1 and false-positive rate."""
    per = per_class_metrics(confusion_counts(scored, label, prediction), list(classes))
    rows = [(int(m["class"]), m["tp"], m["fp"], m["tn"], m["fn"], m["precision"], m["recall"],
             m["f1"], m["fpr"]) for m in per]
    return scored.sparkSession.createDataFrame(
        rows, "class int, tp bigint, fp bigint, tn bigint, fn bigint, precision double, "
              "recall double, f1 double, fpr double")


def flagged_review(scored: DataFrame, keep: list[str], label: str = "label",
                   prediction: str = "prediction", positive=1) -> DataFrame:
    """Rows predicted ``positive``, with whether the label agrees, for manual review."""
    return scored.where(F.col(prediction) == positive).select(
        *keep, (F.col(label) == positive).alias("correct"))


def mismatch_counts(scored: DataFrame, key: str, label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """Per (label, prediction) pair that disagree: rows and the smallest key, as candidates
    for reassignment."""
    return (scored.where(F.col(label) != F.col(prediction))
            .groupBy(label, prediction)
            .agg(F.count(F.lit(1)).alias("listings"), F.min(key).alias("sample_listing")))
