"""Six months of card usage per holder: profiling, cleaning and segmentation."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.learning.clustering import (assign, elbow, fit_gaussian_mixture, fit_kmeans,
                                           likelihood_sweep, mixture_components, silhouette)
from tabwright.learning.prep import fit_mean_fill, fit_minmax, fit_skew_correction, fit_winsorize, q
from tabwright.learning.sweeps import cost_sweep
from tabwright.operators.profile import describe_numeric, missing_profile, numeric_columns
from tabwright.plans._shared import reuse
from tabwright.session import work_path
from tabwright.sources import read_table

FILL_COLUMNS = ["credit_limit", "minimum_payments"]
MONEY_COLUMNS = ["balance", "purchases", "oneoff_purchases", "installments_purchases",
                 "cash_advance", "credit_limit", "payments", "minimum_payments"]
SCALE_COLUMNS = ["balance", "purchases", "cash_advance", "credit_limit", "payments"]


def _cards(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "card_accounts")


def card_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) for every column, zeros included."""
    prof = missing_profile(_cards(spark, base_dir), nan_is_missing=True)
    return prof.select("column_name", "n_missing", "pct_missing")


def card_mean_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit limit and minimum payment with NULL or NaN replaced by the column mean."""
    cards = _cards(spark, base_dir).select("cust_id", *FILL_COLUMNS)
    stage, _ = fit_mean_fill(cards, FILL_COLUMNS, flag="filled")
    return stage.transform(cards)


def card_minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five behaviour columns rescaled to [0, 1] from their observed minimum and maximum."""
    cards = _cards(spark, base_dir).select("cust_id", *SCALE_COLUMNS)
    return fit_minmax(cards, SCALE_COLUMNS).transform(cards)


def card_winsorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money columns floored and capped at their exact 1st and 99th percentiles."""
    cards = _cards(spark, base_dir).select("cust_id", *MONEY_COLUMNS)
    stage, _ = fit_winsorize(cards, MONEY_COLUMNS)
    return stage.transform(cards)


def card_skew_correct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric column except tenure: skew, chosen treatment, clip bounds and mean after."""
    cards = _cards(spark, base_dir)
    columns = numeric_columns(cards, exclude=["tenure"])
    data = cards.select(*columns)
    stage, plans = fit_skew_correction(data, columns)
    treated = stage.transform(data)
    means = treated.agg(*[F.avg(F.col(q(c)).cast("double")).alias(f"m_{i}")
                          for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(p.column).alias("column_name"),
                     F.lit(p.skew).cast("double").alias("skew"),
                     F.lit(p.treatment).alias("treatment"),
                     F.lit(p.lo).cast("double").alias("lo"),
                     F.lit(p.hi).cast("double").alias("hi"),
                     F.col(f"m_{i}").alias("mean_after")) for i, p in enumerate(plans)]
    return means.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def numeric_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric column, in one pass."""
    cards = _cards(spark, base_dir)
    return describe_numeric(cards, numeric_columns(cards))


CARD_NUMERIC = ["balance", "balance_frequency", "purchases", "oneoff_purchases",
                "installments_purchases", "cash_advance", "purchases_frequency",
                "oneoff_purchases_frequency", "purchases_installments_frequency",
                "cash_advance_frequency", "cash_advance_trx", "purchases_trx", "credit_limit",
                "payments", "minimum_payments", "prc_full_payment", "tenure"]
CARD_ALL = ["cust_id"] + CARD_NUMERIC

CARD_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in CARD_NUMERIC and c not in
       ("cash_advance_trx", "purchases_trx", "tenure") else "")
    + f") AS n_missing, round(100.0 * count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in CARD_NUMERIC and c not in
       ("cash_advance_trx", "purchases_trx", "tenure") else "")
    + ") / count(*), 2) AS pct_missing FROM card_accounts" for c in CARD_ALL)

CARD_MEAN_FILL_SQL = """
WITH m AS (SELECT avg(credit_limit) FILTER (WHERE NOT isnan(credit_limit)) AS cl,
                  avg(minimum_payments) FILTER (WHERE NOT isnan(minimum_payments)) AS mp
           FROM card_accounts)
SELECT cust_id,
       CASE WHEN credit_limit IS NULL OR isnan(credit_limit) THEN coalesce(m.cl, credit_limit)
            ELSE credit_limit END AS credit_limit,
       CASE WHEN minimum_payments IS NULL OR isnan(minimum_payments)
            THEN coalesce(m.mp, minimum_payments) ELSE minimum_payments END AS minimum_payments,
       CAST((m.cl IS NOT NULL AND (credit_limit IS NULL OR isnan(credit_limit)))::INT
          + (m.mp IS NOT NULL AND (minimum_payments IS NULL OR isnan(minimum_payments)))::INT
          AS INTEGER) AS filled
FROM card_accounts, m
"""

CARD_MINMAX_SCALE_SQL = "WITH m AS (SELECT " + ", ".join(
    f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in SCALE_COLUMNS) + \
    " FROM card_accounts) SELECT cust_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.5 "
    f"ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in SCALE_COLUMNS) + \
    " FROM card_accounts, m"


def _exact_pct_sql(table: str, c: str, p: float) -> str:
    return (f"(SELECT {c} FROM (SELECT {c}, row_number() OVER (ORDER BY {c}) AS r, "
            f"count(*) OVER () AS n FROM {table} WHERE {c} IS NOT NULL) "
            f"WHERE r = greatest(1, CAST(ceil({p} * n) AS BIGINT)))")


CARD_WINSORIZE_SQL = "SELECT cust_id, " + ", ".join(
    f"CASE WHEN {c} < {_exact_pct_sql('card_accounts', c, 0.01)} THEN "
    f"{_exact_pct_sql('card_accounts', c, 0.01)} WHEN {c} > {_exact_pct_sql('card_accounts', c, 0.99)}"
    f" THEN {_exact_pct_sql('card_accounts', c, 0.99)} ELSE {c} END AS {c}"
    for c in MONEY_COLUMNS) + " FROM card_accounts"

NUMERIC_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM card_accounts" for c in CARD_NUMERIC)


# ---------------------------------------------------------------- segmentation

SEGMENTS = 15
SWEEP_KS = list(range(2, 50))
GMM_FEATURES = ["balance", "purchases", "credit_limit"]


def card_features(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """cust_id and a vector of the numeric columns in table order, NULL and NaN credit limit and
    minimum payment replaced by their means; persisted for repeated fits."""
    cards = _cards(spark, base_dir)
    columns = columns or numeric_columns(cards)
    data = cards.select("cust_id", *columns)
    fill = [c for c in FILL_COLUMNS if c in columns]
    stage, _ = fit_mean_fill(data, fill)
    filled = stage.transform(data)
    return VectorAssembler(inputCols=columns, outputCol="features",
                           handleInvalid="keep").transform(filled).select("cust_id", "features")


def _segmentation(spark, base_dir):

    def build():
        feats = card_features(spark, base_dir).persist()
        model = fit_kmeans(feats, SEGMENTS, seed=1)
        model.write().overwrite().save(work_path(spark, "card_kmeans"))
        centers = [list(c) for c in model.clusterCenters()]
        assigned = assign(feats, centers)
        path = work_path(spark, "card_segments")
        assigned.select("cust_id", F.col("cluster").cast("int"), "distance").write.parquet(path)
        return feats, centers, path
    return reuse(read_table(spark, base_dir, "card_accounts"), "card-segments", build)


def card_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each holder's k-means segment (k = 15) and squared distance to the segment center.

    The fitted model is saved and the assignment written as a Parquet table, read back here.
    """
    _, _, path = _segmentation(spark, base_dir)
    return spark.read.parquet(path)


def card_cluster_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted center of each segment, one row per segment and named column."""
    _, centers, _ = _segmentation(spark, base_dir)
    columns = numeric_columns(_cards(spark, base_dir))
    rows = [(k, c, float(v)) for k, center in enumerate(centers) for c, v in zip(columns, center)]
    return spark.createDataFrame(rows, "cluster int, column_name string, center double")


def card_cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment and numeric column: segment size and min, mean and max of raw values."""
    segments = card_segmentation(spark, base_dir).select("cust_id", "cluster")
    cards = _cards(spark, base_dir)
    columns = numeric_columns(cards)
    joined = cards.join(segments, "cust_id")
    aggs = [F.count(F.lit(1)).alias("size")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"min_{i}"), F.avg(x).alias(f"mean_{i}"), F.max(x).alias(f"max_{i}")]
    per = joined.groupBy("cluster").agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"min_{i}").alias("min"),
                     F.col(f"mean_{i}").alias("mean"), F.col(f"max_{i}").alias("max"))
            for i, c in enumerate(columns)]
    out = per.select("cluster", "size", F.explode(F.array(*rows)).alias("_r"))
    return out.select("cluster", "_r.column_name", "size", "_r.min", "_r.mean", "_r.max")


def card_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean silhouette of the segmentation under squared Euclidean distance."""
    feats, _, _ = _segmentation(spark, base_dir)
    assigned = feats.join(card_segmentation(spark, base_dir).select("cust_id", "cluster"),
                          "cust_id")
    value, k = silhouette(assigned)
    return spark.createDataFrame([(value, k)], "silhouette double, k int")


def _sweep(spark, base_dir, algorithm):

    def build():
        feats = card_features(spark, base_dir).persist()
        return cost_sweep(feats, SWEEP_KS, seed=1, algorithms=[algorithm])
    return reuse(read_table(spark, base_dir, "card_accounts"), f"card-sweep-{algorithm}", build)


def cluster_cost_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster squared error of k-means and bisecting k-means for k = 2..49, and the
    k-means minus bisecting difference at every fifth k. All fits share each pass over the rows."""
    rows = _sweep(spark, base_dir, "kmeans") + _sweep(spark, base_dir, "bisecting")
    by = {(r["algorithm"], r["k"]): r["cost"] for r in rows}
    out = []
    for r in rows:
        diff = None
        if r["k"] % 5 == 0:
            diff = by[("kmeans", r["k"])] - by[("bisecting", r["k"])]
        out.append((r["algorithm"], r["k"], r["cost"], r["clusters"], diff))
    return spark.createDataFrame(out, "algorithm string, k int, cost double, clusters int, "
                                      "diff double")


def choose_k_elbow(spark: SparkSession, base_dir: str) -> DataFrame:
    """The elbow of the k-means cost curve: the k maximizing 1 - x - y on scaled axes."""
    points = sorted((r["k"], r["cost"]) for r in _sweep(spark, base_dir, "kmeans"))
    k, cost = elbow(points)
    return spark.createDataFrame([(k, cost, len(points))], "k_elbow int, cost double, n_points int")


def card_gaussian_mixture(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five-component Gaussian mixture on balance, purchases and credit limit (mean-filled):
    each holder's likeliest component, its membership, the component weight and size."""
    feats = card_features(spark, base_dir, GMM_FEATURES)
    model = fit_gaussian_mixture(feats, k, seed=10, max_iter=10)
    probs = vector_to_array("probability")
    weights = F.array(*[F.lit(float(w)) for w in model.weights])
    scored = model.transform(feats).select(
        "cust_id", (F.array_position(probs, F.array_max(probs)) - 1).cast("int").alias("component"),
        F.array_max(probs).alias("probability"))
    scored = scored.withColumn("weight", F.element_at(weights, F.col("component") + 1))
    # One row per component after grouping: the window runs over k rows.
    sizes = scored.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return scored.join(F.broadcast(sizes), "component").select(
        "cust_id", "component", "probability", "weight", "size")


def card_mixture_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """What sets each soft segment apart: weight, means and covariances of the mixture's components."""
    feats = card_features(spark, base_dir, GMM_FEATURES)
    return mixture_components(fit_gaussian_mixture(feats, 5, seed=10, max_iter=10), GMM_FEATURES)


def gmm_likelihood_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log likelihood of mixtures with k = 2..49 components on the three GMM features."""
    feats = card_features(spark, base_dir, GMM_FEATURES).persist()
    rows = likelihood_sweep(feats, SWEEP_KS, seed=10, max_iter=10)
    feats.unpersist()
    return spark.createDataFrame([(r["k"], r["log_likelihood"], r["iterations"]) for r in rows],
                                 "k int, log_likelihood double, iterations int")
