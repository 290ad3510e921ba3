"""Predicting a listing's room type from price, stay, review, availability and location.

All jobs use the current snapshot, keep the three room types, drop rows without a readable
price, and split train and test by a hash of listing_id. Every preparation step is fitted on
training rows only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, NaiveBayes,
                                       OneVsRest, RandomForestClassifier)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.hashing import key_fraction
from tabwright.functions.parsing import text_to_int
from tabwright.learning.evaluation import confusion_counts, summary_metrics
from tabwright.learning.stats import anova_f
from tabwright.learning.prep import fit_minmax, fit_skew_correction, fit_winsorize
from tabwright.plans._shared import reuse
from tabwright.plans.listings import ROOM_TYPES, current_listings
from tabwright.sources import read_table

NUMERIC = ["price", "minimum_nights", "number_of_reviews", "reviews_per_month",
           "availability_365", "latitude", "longitude"]
GROUP = "neighbourhood_group"
FEATURES = NUMERIC + [GROUP]


def labeled_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current_listings(read_table(spark, base_dir, "listings"),
                           ["room_type", GROUP, "price", "minimum_nights", "number_of_reviews",
                            "reviews_per_month", "availability_365", "latitude", "longitude"])
    rows = cur.where(F.col("room_type").isin(*ROOM_TYPES)).select(
        "listing_id", F.col("room_type").alias("label_text"), GROUP,
        text_to_int("price").cast("double").alias("price"),
        F.coalesce(text_to_int("minimum_nights"), F.lit(0)).cast("double").alias("minimum_nights"),
        F.coalesce(text_to_int("number_of_reviews"), F.lit(0)).cast("double")
        .alias("number_of_reviews"),
        F.coalesce("reviews_per_month", F.lit(0.0)).alias("reviews_per_month"),
        F.col("availability_365").cast("double").alias("availability_365"),
        "latitude", "longitude").where(F.col("price").isNotNull())
    return rows.withColumn("split", F.when(key_fraction("listing_id", "split") < 0.3, "test")
                           .otherwise("train"))


def _indexers():
    # A room type that only appears among test rows keeps its row (with an index of its own).
    label = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="frequencyDesc",
                          handleInvalid="keep")
    group = StringIndexer(inputCol=GROUP, outputCol=f"{GROUP}_idx", handleInvalid="keep")
    return label, group


def _data(spark, base_dir):
    def build():
        rows = labeled_listings(spark, base_dir)
        train_raw = rows.where(F.col("split") == "train")
        label, group = _indexers()
        fitted = Pipeline(stages=[label, group]).fit(train_raw)
        # Trees need a bin for each value of a nominal column; as a number, any count of groups works.
        prepare = lambda df: fitted.transform(df).withMetadata(f"{GROUP}_idx", {}).persist()
        train, test = prepare(train_raw), prepare(rows.where(F.col("split") == "test"))
        return train, test, fitted
    return reuse(read_table(spark, base_dir, "listings"), "room-data", build)


def room_type_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest room type for every test listing, with the predicted class probability."""
    train, test, fitted = _data(spark, base_dir)
    labels = fitted.stages[0].labels
    assemble = VectorAssembler(inputCols=NUMERIC + [f"{GROUP}_idx"], outputCol="features")
    forest = RandomForestClassifier(numTrees=50, maxDepth=8, seed=42)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    model = Pipeline(stages=[assemble, forest, back]).fit(train)
    out = model.transform(test)
    return out.select("listing_id", F.col("label_text").alias("label"),
                      F.col("predicted").alias("prediction"),
                      F.array_max(vector_to_array("probability")).alias("probability"))


def feature_ranking(train: DataFrame) -> list[tuple[str, float, float]]:
    """(feature, p-value, statistic) by dependence on the label, strongest first: ANOVA F for
    numeric features, chi-square for the indexed group."""
    anova = anova_f(train, NUMERIC, "label")
    grp = VectorAssembler(inputCols=[f"{GROUP}_idx"], outputCol="grp").transform(train)
    chi = ChiSquareTest.test(grp, "grp", "label", flatten=True).collect()
    ranked = [(r["feature"], r["p_value"], r["statistic"]) for r in anova]
    ranked += [(GROUP, r["pValue"], r["statistic"]) for r in chi]
    return sorted(ranked, key=lambda t: (-t[2], t[0]))


def room_type_feature_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy of a one-vs-rest logistic model on the top n ranked features, n = 1..8."""
    train, test, _ = _data(spark, base_dir)
    order = [f for f, _, _ in feature_ranking(train)]

    def one(n):
        cols = [f"{GROUP}_idx" if f == GROUP else f for f in order[:n]]
        pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"),
                                OneVsRest(classifier=LogisticRegression(maxIter=50),
                                          parallelism=3)])
        pred = pipe.fit(train).transform(test)
        return (n, order[:n], summary_metrics(confusion_counts(pred))["accuracy"])

    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = list(pool.map(one, range(1, len(order) + 1)))
    return spark.createDataFrame(rows, "n int, features array<string>, accuracy double")


def room_type_treatment_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy of four classifiers on raw features and on features clipped at training
    percentiles, skew-corrected and scaled to [0, 1] with training statistics."""
    train, test, _ = _data(spark, base_dir)
    winsor, _ = fit_winsorize(train, NUMERIC)
    clipped = winsor.transform(train)
    skew, _ = fit_skew_correction(clipped, NUMERIC)
    skewed = skew.transform(clipped)
    scale = fit_minmax(skewed, NUMERIC)
    treat = Pipeline(stages=[winsor, skew, scale]).fit(train)
    sets = {"raw": (train, test), "treated": (treat.transform(train), treat.transform(test))}
    assemble = VectorAssembler(inputCols=NUMERIC + [f"{GROUP}_idx"], outputCol="features")
    learners = {"logistic_regression": LogisticRegression(maxIter=100),
                "decision_tree": DecisionTreeClassifier(seed=42),
                "random_forest": RandomForestClassifier(seed=42),
                "naive_bayes": NaiveBayes()}
    jobs = []
    for tname, (tr, te) in sets.items():
        tr_v, te_v = assemble.transform(tr), assemble.transform(te)
        min_value = tr_v.select(F.array_min(vector_to_array("features")).alias("m")).agg(
            F.min("m")).first()[0]
        for lname, learner in learners.items():
            jobs.append((tname, lname, learner, tr_v, te_v, min_value))

    def one(job):
        tname, lname, learner, tr_v, te_v, min_value = job
        if lname == "naive_bayes" and min_value is not None and min_value < 0:
            return (tname, lname, "n/a", None)
        pred = learner.copy().fit(tr_v).transform(te_v)
        return (tname, lname, "ok", summary_metrics(confusion_counts(pred))["accuracy"])

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(one, jobs))
    return spark.createDataFrame(rows, "treatment string, classifier string, status string, "
                                       "accuracy double")
