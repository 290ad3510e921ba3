"""Preparation steps learned from data and applied as plain, saveable pipeline stages.

Each ``fit_*`` function runs one aggregate pass (plus the exact-percentile passes where bounds
are needed) and returns a :class:`~pyspark.ml.feature.SQLTransformer` whose statement carries the
learned numbers as literals. The stage needs no Python on executors, stays inside whole-stage
code generation, and saves and loads with any :class:`~pyspark.ml.PipelineModel`.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.quantiles import exact_percentiles

MAX_EXP_ARG = math.log(sys.float_info.max)  # exp() of anything larger is not a finite double


def q(name: str) -> str:
    """Quote a column name for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def _lit(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


def _replace_stage(df_columns: Sequence[str], exprs: dict[str, str]) -> SQLTransformer:
    cols = ", ".join(f"{exprs[c]} AS {q(c)}" if c in exprs else q(c) for c in df_columns)
    return SQLTransformer(statement=f"SELECT {cols} FROM __THIS__")


def fit_mean_fill(df: DataFrame, columns: Sequence[str],
                  flag: str | None = None) -> tuple[SQLTransformer, dict[str, float | None]]:
    """Replace NULL and NaN by the column mean over usable values, as double.

    A column with no usable value is left as it is. ``flag`` names an optional int column
    counting the replaced values per row.
    """
    usable = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
              for c in columns}
    row = df.agg(*[F.avg(usable[c]).alias(c) for c in columns]).first()
    means = {c: row[c] for c in columns}
    exprs, flags = {}, []
    for c in columns:
        missing = f"({q(c)} IS NULL OR isnan(CAST({q(c)} AS DOUBLE)))"
        if means[c] is None:
            continue
        exprs[c] = f"CASE WHEN {missing} THEN {_lit(means[c])} ELSE CAST({q(c)} AS DOUBLE) END"
        flags.append(f"CAST({missing} AS INT)")
    cols = list(df.columns)
    stage = _replace_stage(cols, exprs)
    if flag:
        total = " + ".join(flags) if flags else "0"
        stage = SQLTransformer(statement=stage.getStatement().replace(
            " FROM __THIS__", f", CAST({total} AS INT) AS {q(flag)} FROM __THIS__"))
    return stage, means


def fit_minmax(df: DataFrame, columns: Sequence[str], low: float = 0.0,
               high: float = 1.0) -> SQLTransformer:
    """Rescale to [low, high] from observed min and max; a constant column maps to the midpoint."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{i}") for i, c in enumerate(columns)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{i}")
                   for i, c in enumerate(columns)]).first()
    exprs = {}
    for i, c in enumerate(columns):
        lo, hi = row[f"lo_{i}"], row[f"hi_{i}"]
        x = f"CAST({q(c)} AS DOUBLE)"
        if lo is None:
            exprs[c] = x
        elif hi == lo:
            exprs[c] = f"CASE WHEN {x} IS NULL THEN NULL ELSE {_lit((low + high) / 2)} END"
        else:
            exprs[c] = f"({x} - {_lit(lo)}) / {_lit(hi - lo)} * {_lit(high - low)} + {_lit(low)}"
    return _replace_stage(list(df.columns), exprs)


def percentile_bounds(df: DataFrame, columns: Sequence[str], low: float = 0.01,
                      high: float = 0.99, extra=None, extra_out=None
                      ) -> dict[str, tuple[float | None, float | None]]:
    """Exact ``low`` and ``high`` percentiles (value at position ceil(p * n)) per column;
    ``extra`` aggregates ride along in the same first pass (see ``exact_percentiles``)."""
    got = exact_percentiles(df, columns, [low, high], extra=extra, extra_out=extra_out)
    return {c: (got[(c, float(low))], got[(c, float(high))]) for c in columns}


def clip_sql(c: str, lo: float | None, hi: float | None) -> str:
    x = f"CAST({q(c)} AS DOUBLE)"
    if lo is None or hi is None:
        return x
    return f"CASE WHEN {x} < {_lit(lo)} THEN {_lit(lo)} WHEN {x} > {_lit(hi)} THEN {_lit(hi)} ELSE {x} END"


def fit_winsorize(df: DataFrame, columns: Sequence[str], low: float = 0.01,
                  high: float = 0.99) -> tuple[SQLTransformer, dict]:
    """Floor and cap each column at its exact ``low`` and ``high`` percentiles; NULL stays NULL."""
    bounds = percentile_bounds(df, columns, low, high)
    exprs = {c: clip_sql(c, *bounds[c]) for c in columns}
    return _replace_stage(list(df.columns), exprs), bounds


@dataclass
class SkewPlan:
    column: str
    skew: float | None
    treatment: str  # log, exp, none or skipped
    lo: float | None
    hi: float | None


def fit_skew_correction(df: DataFrame, columns: Sequence[str], threshold: float = 1.0,
                        low: float = 0.01, high: float = 0.99) -> tuple[SQLTransformer, list[SkewPlan]]:
    """Clip-and-transform strongly skewed columns; leave the rest unchanged and unclipped.

    Skew above ``threshold`` becomes ln(clip(x) + 1); below ``-threshold`` exp(clip(x)). A column
    whose transform would leave the finite domain (ln of a non-positive number, exp overflow)
    is left unchanged and reported as skipped.
    """
    moments: dict[str, dict] = {}
    # Skewness rides along with the percentile sketches: one scan for both.
    bounds = percentile_bounds(df, columns, low, high, extra={"skew": F.skewness},
                               extra_out=moments)
    plans, exprs = [], {}
    for c in columns:
        skew = moments.get(c, {}).get("skew")
        lo, hi = bounds[c]
        if skew is None or math.isnan(skew) or abs(skew) <= threshold or lo is None:
            plans.append(SkewPlan(c, skew, "none", lo, hi))
            continue
        if skew > threshold:
            if lo + 1.0 <= 0.0:
                plans.append(SkewPlan(c, skew, "skipped", lo, hi))
                continue
            exprs[c] = f"ln({clip_sql(c, lo, hi)} + 1.0)"
            plans.append(SkewPlan(c, skew, "log", lo, hi))
        else:
            if hi > MAX_EXP_ARG:
                plans.append(SkewPlan(c, skew, "skipped", lo, hi))
                continue
            exprs[c] = f"exp({clip_sql(c, lo, hi)})"
            plans.append(SkewPlan(c, skew, "exp", lo, hi))
    return _replace_stage(list(df.columns), exprs), plans
