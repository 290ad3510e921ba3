"""Test statistics computed from grouped aggregates, with their tail probabilities.

Only the sufficient statistics (per-class counts, sums and sums of squares) come back to the
driver; the distribution functions below then work on a handful of numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def f_survival(f: float, d1: float, d2: float) -> float:
    """P(F > f) for an F distribution with (d1, d2) degrees of freedom."""
    if f is None or math.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    return regularized_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def anova_f(df: DataFrame, features: Sequence[str], label: str = "label") -> list[dict]:
    """One-way ANOVA F of each numeric feature across label classes, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.sum(x).alias(f"s{i}"), F.sum(x * x).alias(f"q{i}")]
    groups = df.groupBy(label).agg(*aggs).collect()
    k = len(groups)
    n = sum(g["n"] for g in groups)
    out = []
    for i, c in enumerate(features):
        total = sum(g[f"s{i}"] for g in groups)
        mean = total / n
        ssb = sum(g["n"] * (g[f"s{i}"] / g["n"] - mean) ** 2 for g in groups)
        ssw = sum(g[f"q{i}"] - g[f"s{i}"] ** 2 / g["n"] for g in groups)
        d1, d2 = k - 1, n - k
        if d1 <= 0 or d2 <= 0 or ssw <= 0:
            stat, p = (float("inf"), 0.0) if ssw <= 0 < ssb else (float("nan"), float("nan"))
        else:
            stat = (ssb / d1) / (ssw / d2)
            p = f_survival(stat, d1, d2)
        out.append({"feature": c, "statistic": stat, "p_value": p, "dof": d1})
    return out
