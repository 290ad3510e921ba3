"""Clustering jobs on MLlib: k-means and Gaussian mixtures, plus an exact silhouette computed from
per-cluster statistics.

Centers are at most k x d numbers, so they travel inside the query plan as literals; every
per-row distance is then a JVM-side array expression and no row is ever paired with another.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_distance(x: Column, center: Column) -> Column:
    """Squared Euclidean distance between two equal-length double arrays."""
    return F.aggregate(F.zip_with(x, center, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                       lambda acc, v: acc + v)


def nearest_center(x: Column, centers: Sequence[Sequence[float]]) -> Column:
    """struct(distance, cluster) of the nearest center, ties to the lower cluster number."""
    cands = F.array(*[F.struct(squared_distance(x, F.array(*[F.lit(float(v)) for v in c]))
                               .alias("distance"), F.lit(i).alias("cluster"))
                      for i, c in enumerate(centers)])
    return F.array_min(cands)


def fit_kmeans(features: DataFrame, k: int, seed: int = 1, max_iter: int = 300, tol: float = 1e-6,
               col: str = "features"):
    """Lloyd iterations until no center moves more than ``tol`` (then assignments are stable
    and each center is the mean of its members), or ``max_iter``."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=col).fit(features)


def assign(features: DataFrame, centers, col: str = "features") -> DataFrame:
    """Add ``cluster`` and ``distance`` (squared, to the nearest center)."""
    near = nearest_center(vector_to_array(col), centers)
    return features.withColumn("_near", near).withColumn(
        "cluster", F.col("_near.cluster")).withColumn("distance", F.col("_near.distance")).drop("_near")


def elbow(points: Sequence[tuple[int, float]]) -> tuple[int, float] | None:
    """The k of a falling cost curve nearest the origin corner once both axes are scaled to
    [0, 1], that is the k maximizing 1 - x - y; ties to the smaller k."""
    if not points:
        return None
    ks = [k for k, _ in points]
    cs = [c for _, c in points]
    kx, cx = (min(ks), max(ks)), (min(cs), max(cs))

    def scaled(v, lo_hi):
        lo, hi = lo_hi
        return (v - lo) / (hi - lo) if hi > lo else 0.0

    best = max(points, key=lambda p: (1 - scaled(p[0], kx) - scaled(p[1], cx), -p[0]))
    return best


def cluster_stats(assigned: DataFrame, x: Column, dims: int):
    """Per cluster: size, mean vector and within-cluster sum of squared deviations."""
    sums = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(x[i]).alias(f"m{i}") for i in range(dims)]).collect()
    means = {r["cluster"]: [r[f"m{i}"] for i in range(dims)] for r in sums}
    sizes = {r["cluster"]: r["n"] for r in sums}
    order = sorted(means)
    mean_lit = F.array(*[F.array(*[F.lit(float(v)) for v in means[c]]) for c in order])
    pos = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("cluster"))
    own = F.element_at(mean_lit, pos.cast("int"))
    w = assigned.groupBy("cluster").agg(F.sum(squared_distance(x, own)).alias("w")).collect()
    within = {r["cluster"]: r["w"] for r in w}
    return order, sizes, means, within


def silhouette(assigned: DataFrame, col: str = "features") -> tuple[float, int]:
    """Exact mean silhouette under squared Euclidean distance.

    The mean squared distance from x to the members of cluster C is |x - mean_C|^2 + W_C / n_C,
    so a and b need only each cluster's size, mean and within-sum, not the pairs of points.
    """
    x = vector_to_array(col)
    dims = len(assigned.select(col).first()[0])
    order, sizes, means, within = cluster_stats(assigned, x, dims)
    per_cluster = []
    for c in order:
        d = squared_distance(x, F.array(*[F.lit(float(v)) for v in means[c]]))
        mean_sq = d + F.lit(within[c] / sizes[c])
        own = F.lit(float(sizes[c])) / F.lit(float(max(sizes[c] - 1, 1))) * mean_sq
        per_cluster.append((c, mean_sq, own))
    a = F.lit(None).cast("double")
    for c, _, own in per_cluster:
        a = F.when(F.col("cluster") == c, own).otherwise(a)
    b = F.lit(None).cast("double")
    for c, mean_sq, _ in per_cluster:
        cand = F.when(F.col("cluster") != c, mean_sq)
        b = F.least(b, cand) if b is not None else cand
    size = F.lit(None).cast("long")
    for c in order:
        size = F.when(F.col("cluster") == c, F.lit(sizes[c])).otherwise(size)
    s = F.when((size <= 1) | b.isNull(), F.lit(0.0)).otherwise(
        (b - a) / F.greatest(a, b))
    s = F.when(F.greatest(a, b) == 0, F.lit(0.0)).otherwise(s)
    value = assigned.select(s.alias("s")).agg(F.avg("s")).first()[0]
    return float(value), len(order)


def fit_gaussian_mixture(features: DataFrame, k: int, seed: int = 10, max_iter: int = 10,
                         col: str = "features"):
    return GaussianMixture(k=k, seed=seed, maxIter=max_iter, featuresCol=col,
                           tol=0.01).fit(features)


def mixture_components(model, names: Sequence[str]) -> DataFrame:
    """A fitted mixture as rows: per component and ordered pair of features, the component's weight,
    the two means and their covariance. ``names`` are the features in the order of the vector."""
    rows = []
    for i, (weight, part) in enumerate(zip(model.weights, model.gaussiansDF.collect())):
        mean, cov = part["mean"].toArray(), part["cov"].toArray()
        rows += [(i, a, b, float(weight), float(mean[x]), float(mean[y]), float(cov[x, y]))
                 for x, a in enumerate(names) for y, b in enumerate(names)]
    return model.gaussiansDF.sparkSession.createDataFrame(
        rows, "component int, feature_a string, feature_b string, weight double, mean_a double, "
              "mean_b double, covariance double")


def likelihood_sweep(features: DataFrame, ks: Sequence[int], seed: int = 10, max_iter: int = 10,
                     threads: int = 8, col: str = "features") -> list[dict]:
    def one(k):
        model = fit_gaussian_mixture(features, k, seed, max_iter, col)
        return {"k": k, "log_likelihood": float(model.summary.logLikelihood),
                "iterations": int(model.summary.numIter)}
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(one, ks))
