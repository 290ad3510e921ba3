"""Exact order statistics without sorting a whole column in one task.

``exact_percentiles`` finds, for each column and probability p, the value at 1-based position
ceil(p * n) among the column's sorted non-NULL values:

1. One aggregate gives n and two sketch quantiles per p, at p - 2e and p + 2e, where e is the
   sketch's rank error. The target rank lies between them.
2. A histogram of that band, with the values below and above it as two more bins, tells which bin
   holds the target. Bins are counted map-side, so no task sees more than one row per bin and task.
3. That bin is split again, until it holds a single value. A band that misses the target is
   widened the same way, to the side where it lies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bins that a band is split into each time.
BINS = 1024
_INF = float("inf")


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows for the non-NULL values of ``columns``, as double."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("double").alias("value")) for c in columns])
    return (df.select(F.explode(pairs).alias("_p")).select("_p.*")
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def exact_percentiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                      accuracy: int = 10000,
                      extra: dict[str, Callable[[Column], Column]] | None = None,
                      extra_out: dict[str, dict[str, object]] | None = None,
                      ) -> dict[tuple[str, float], float | None]:
    """{(column, p): value at position ceil(p * n)} over non-NULL values; None when n = 0.

    ``extra`` names further aggregates of each column's values (for example skewness) that
    ride along in the first pass; their results land in ``extra_out[column][name]``.
    """
    values = long_values(df, columns)
    eps = 1.0 / accuracy
    lows = [max(0.0, p - 2 * eps) for p in probs]
    highs = [min(1.0, p + 2 * eps) for p in probs]
    extra = extra or {}
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", lows, accuracy).alias("lo"),
        F.percentile_approx("value", highs, accuracy).alias("hi"),
        *[fn(F.col("value")).alias(f"x_{name}") for name, fn in extra.items()]).collect()
    if extra_out is not None:
        for row in stats:
            extra_out[row["column_name"]] = {name: row[f"x_{name}"] for name in extra}
    result: dict[tuple[str, float], float | None] = {(c, float(p)): None
                                                     for c in columns for p in probs}
    ranks = {(row["column_name"], float(p)): max(1, math.ceil(Fraction(str(p)) * row["n"]))
             for row in stats for p in probs}
    bands = [(row["column_name"], float(p), row["lo"][j], row["hi"][j])
             for row in stats for j, p in enumerate(probs)]
    while bands:
        picked = _bins_with_rank(values, bands, ranks)
        result |= {key: low for key, (low, high) in picked.items() if low == high}
        bands = [(*key, low, high) for key, (low, high) in picked.items() if low != high]
    return result


def _bins_with_rank(values: DataFrame, bands, ranks) -> dict[tuple[str, float], tuple[float, float]]:
    """Per (column, p): the smallest and largest value of the bin that holds its rank.

    Bins split the band evenly; its ends are values of the column, so every bin is narrower.
    """
    v, low, high = F.col("value"), F.col("lo"), F.col("hi")
    part = F.coalesce(F.try_divide(v / 4 - low / 4, high / 4 - low / 4), F.when(v > low, 1.0).otherwise(0.0))
    bucket = (F.when(v == -_INF, -2).when(v < low, -1).when(v == _INF, BINS + 1).when(v > high, BINS)
              .otherwise(F.least(F.floor(part * BINS), F.lit(BINS - 1)).cast("int")))
    # The table of bands has one row per (column, p): its size is fixed by the request.
    table = values.sparkSession.createDataFrame(bands, "column_name string, p double, lo double, hi double")
    rows = (values.join(F.broadcast(table), "column_name").groupBy("column_name", "p", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect())
    picked, seen = {}, {}
    for r in sorted(rows, key=lambda r: r["bucket"]):
        key = (r["column_name"], r["p"])
        seen[key] = seen.get(key, 0) + r["n"]
        if key not in picked and seen[key] >= ranks[key]:
            picked[key] = (r["low"], r["high"])
    return picked


def score_in_parts(df: DataFrame, columns: Sequence[str], parts: int = 5) -> dict[str, Column]:
    """Per column an expression for its score from 1 to ``parts``; NULL where the value is.

    A score is ``parts`` times the share of values that are equal or smaller, rounded up, so equal
    values score alike. Only the exact values where the score steps up are looked for; rows are
    neither sorted nor numbered.
    """
    steps = range(1, parts)
    at = exact_percentiles(df, columns, [s / parts for s in steps])
    known = [(c, s, at[c, s / parts]) for c in columns for s in steps if at[c, s / parts] is not None]
    counts = df.agg(*[F.count(c).alias(f"n_{c}") for c in columns],
                    *[F.count_if(F.col(c) <= v).alias(f"{c}_{s}") for c, s, v in known]).first()
    scores = {c: F.when(F.col(c).isNotNull(), F.lit(1)) for c in columns}
    for c, s, v in known:
        # The step's own value scores higher already if more than its share of values reach it.
        above = F.col(c) >= v if counts[f"{c}_{s}"] * parts > s * counts[f"n_{c}"] else F.col(c) > v
        scores[c] = scores[c] + above.cast("int")
    return scores


def grouped_lower_quantile(df: DataFrame, groups: Sequence[str], value: str, p: float,
                           out: str) -> DataFrame:
    """Per group, the value at position ceil(p * n) of its sorted non-NULL values.

    Meant for values with few distinct levels per group (days, codes): rows are first
    counted per (group, value), so a hot group shrinks to its histogram before the window.
    """
    groups = list(groups)
    hist = df.where(F.col(value).isNotNull()).groupBy(*groups, value).count()
    w_all = Window.partitionBy(*groups)
    w_cum = Window.partitionBy(*groups).orderBy(value)
    ranked = (hist.withColumn("_n", F.sum("count").over(w_all))
              .withColumn("_cum", F.sum("count").over(w_cum))
              .withColumn("_rank", F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(p)))))
    return (ranked.where((F.col("_cum") >= F.col("_rank"))
                         & (F.col("_cum") - F.col("count") < F.col("_rank")))
            .select(*groups, F.col(value).alias(out)))
