"""Table profiles computed in one aggregate pass, however many columns there are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded half up to ``digits`` decimals, computed in decimal; 0 if whole is 0."""
    ratio = part.cast("decimal(38,0)") * F.lit(100) / whole.cast("decimal(38,0)")
    return F.when(whole > 0, F.round(ratio, digits).cast("double")).otherwise(F.lit(0.0))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def _long_form(one_row: DataFrame, names: Sequence[str], fields: dict[str, str],
               keep: Sequence[str] = ()) -> DataFrame:
    """Turn a one-row table of per-column results ``<field>_<i>`` into one row per column."""
    structs = [F.struct(F.lit(n).alias("column_name"), F.lit(i + 1).alias("column_position"),
                        *[F.col(f"{f}_{i}").alias(f) for f in fields])
               for i, n in enumerate(names)]
    return (one_row.select(*keep, F.explode(F.array(*structs)).alias("_s"))
            .select(*keep, "_s.*"))


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None,
                    nan_is_missing: bool = True, only_missing: bool = False) -> DataFrame:
    """Missing count and percent per column: NULL, or NaN in float and double columns.

    Columns: column_name, column_position, n_missing, pct_missing.
    """
    columns = list(columns or df.columns)
    floating = {f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        cond = F.col(c).isNull()
        if nan_is_missing and c in floating:
            cond = cond | F.isnan(F.col(c))
        aggs.append(F.count_if(cond).alias(f"n_missing_{i}"))
    out = _long_form(df.agg(*aggs), columns, {"n_missing": "bigint"}, keep=["_rows"])
    out = out.withColumn("pct_missing", percent(F.col("n_missing"), F.col("_rows")))
    if only_missing:
        out = out.where(F.col("n_missing") > 0)
    return out.drop("_rows")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max per column as doubles, NULL ignored."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{i}"), F.avg(x).alias(f"mean_{i}"),
                 F.stddev_samp(x).alias(f"stddev_{i}"), F.min(x).alias(f"min_{i}"),
                 F.max(x).alias(f"max_{i}")]
    fields = {"n": "bigint", "mean": "double", "stddev": "double", "min": "double",
              "max": "double"}
    return _long_form(df.agg(*aggs), columns, fields).drop("column_position")


def non_null_count(columns: Sequence[str]) -> Column:
    """Number of non-NULL values among ``columns`` in a row."""
    return sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))


def drop_impact(df: DataFrame, columns: Sequence[str], thresh: int,
                subset: Sequence[str]) -> DataFrame:
    """Rows kept and lost under the four drop policies any, all, thresh_<n> and subset."""
    filled = non_null_count(columns)
    subset_ok = F.lit(True)
    for c in subset:
        subset_ok = subset_ok & F.col(c).isNotNull()
    one = df.select(filled.alias("_filled"), subset_ok.alias("_subset")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_filled") == len(columns)).alias("k_any"),
        F.count_if(F.col("_filled") > 0).alias("k_all"),
        F.count_if(F.col("_filled") >= thresh).alias("k_thresh"),
        F.count_if(F.col("_subset")).alias("k_subset"))
    policies = [("any", "k_any"), ("all", "k_all"), (f"thresh_{thresh}", "k_thresh"),
                ("subset", "k_subset")]
    rows = one.select("rows", F.explode(F.array(*[
        F.struct(F.lit(p).alias("policy"), F.col(k).alias("kept")) for p, k in policies
    ])).alias("_s")).select("rows", "_s.*")
    lost = F.col("rows") - F.col("kept")
    return rows.select("policy", "kept", lost.alias("lost"),
                       F.when(F.col("rows") > 0, lost / F.col("rows")).otherwise(0.0)
                       .alias("lost_share"))
