"""Concrete mixture tests: moments, correlations, quantiles and strength regression."""

from __future__ import annotations

from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.hashing import key_fraction
from tabwright.learning import models as reg
from tabwright.learning.evaluation import regression_metrics
from tabwright.learning.models import with_folds
from tabwright.learning.prep import fit_skew_correction
from tabwright.learning.runs import Run, log_runs
from tabwright.operators.profile import numeric_columns
from tabwright.operators.quantiles import exact_percentiles
from tabwright.plans._shared import fingerprint, reuse
from tabwright.session import work_path
from tabwright.sources import read_table

INPUTS = ["cement", "slag", "flyash", "water", "superplasticizer", "coarseaggregate",
          "fineaggregate", "age"]
LABEL = "csMPa"
ALL = INPUTS + [LABEL]
BANDS = [(0.20, "very weak"), (0.40, "weak"), (0.60, "moderate"), (0.80, "strong")]


def _mixes(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "mixes")


def complete_mixes(df: DataFrame) -> DataFrame:
    """Rows with every input and the label present; duplicates kept."""
    return df.na.drop(subset=ALL)


def correlation(x, y):
    """Pearson correlation over rows that have both values; NULL when either is constant."""
    both = x.isNotNull() & y.isNotNull()
    spread = F.stddev_pop(F.when(both, x)) * F.stddev_pop(F.when(both, y))
    return F.try_divide(F.covar_pop(x, y), spread)


def mix_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per input: population skewness, and covariance and correlation with strength, one pass."""
    m = _mixes(spark, base_dir)
    y = F.col(LABEL).cast("double")
    aggs = []
    for i, c in enumerate(INPUTS):
        x = F.col(c).cast("double")
        aggs += [F.skewness(x).alias(f"skewness_{i}"), F.covar_pop(x, y).alias(f"covar_pop_{i}"),
                 F.covar_samp(x, y).alias(f"covar_samp_{i}"), correlation(x, y).alias(f"corr_{i}")]
    one = m.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     *[F.col(f"{s}_{i}").alias(s) for s in
                       ("skewness", "covar_pop", "covar_samp", "corr")])
            for i, c in enumerate(INPUTS)]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def correlation_band(r):
    """Strength band of a correlation by its absolute value; NULL for NULL."""
    a = F.abs(r)
    band = F.when(r.isNull(), F.lit(None).cast("string"))
    for bound, name in BANDS:
        band = band.when(a < bound, name)
    return band.otherwise("very strong")


def mix_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of the nine columns over complete rows, with a band.

    The 36 distinct pairs come from one aggregate pass; the matrix is mirrored from them.
    """
    m = complete_mixes(_mixes(spark, base_dir))
    pairs = [(a, b) for i, a in enumerate(ALL) for b in ALL[i + 1:]]
    one = m.agg(*[correlation(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}")
                  for a, b in pairs],
                *[F.stddev_pop(F.col(c).cast("double")).alias(f"sd__{c}") for c in ALL])
    cells = []
    for a, b in product(ALL, ALL):
        if a == b:
            r = F.when(F.col(f"sd__{a}") > 0, F.lit(1.0))
        else:
            r = F.col(f"{a}__{b}") if f"{a}__{b}" in one.columns else F.col(f"{b}__{a}")
        cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
    long = one.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")
    return long.withColumn("band", correlation_band(F.col("r")))


def numeric_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per column: count, exact min and max, and quartiles within rank error n / ``accuracy``.

    The quartiles come from mergeable sketches, so the pass is one aggregate at any size.
    """
    m = _mixes(spark, base_dir)
    aggs = []
    for i, c in enumerate(ALL):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{i}"), F.min(x).alias(f"min_{i}"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"qs_{i}"),
                 F.max(x).alias(f"max_{i}")]
    one = m.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("n"),
                     F.col(f"min_{i}").alias("min"), F.col(f"qs_{i}")[0].alias("p25"),
                     F.col(f"qs_{i}")[1].alias("p50"), F.col(f"qs_{i}")[2].alias("p75"),
                     F.col(f"max_{i}").alias("max")) for i, c in enumerate(ALL)]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def _pop_skew_sql(c: str) -> str:
    return (f"(SELECT CASE WHEN avg(power(x - mu, 2)) > 0 THEN avg(power(x - mu, 3)) / "
            f"power(avg(power(x - mu, 2)), 1.5) END FROM (SELECT CAST({c} AS DOUBLE) AS x, "
            f"avg(CAST({c} AS DOUBLE)) OVER () AS mu FROM mixes WHERE {c} IS NOT NULL))")


MIX_MOMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_pop_skew_sql(c)} AS skewness, covar_pop({c}, csMPa) AS covar_pop,"
    f" covar_samp({c}, csMPa) AS covar_samp, corr({c}, csMPa) AS corr FROM mixes" for c in INPUTS)

_COMPLETE_SQL = "SELECT * FROM mixes WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in ALL)

MIX_CORRELATION_MATRIX_SQL = f"""
WITH m AS ({_COMPLETE_SQL}),
p AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + (f"CASE WHEN stddev_pop({a}) > 0 THEN 1.0 END" if a == b else f"corr({a}, {b})")
    + " AS r FROM m" for a in ALL for b in ALL)})
SELECT col_a, col_b, r,
  CASE WHEN r IS NULL THEN NULL WHEN abs(r) < 0.2 THEN 'very weak' WHEN abs(r) < 0.4 THEN 'weak'
       WHEN abs(r) < 0.6 THEN 'moderate' WHEN abs(r) < 0.8 THEN 'strong' ELSE 'very strong' END AS band
FROM p
"""


# ---------------------------------------------------------------- strength regression

AGES = [1, 3, 7, 14, 28, 56, 90, 180, 365]


def _assembled(df: DataFrame, inputs=INPUTS, keep=("mix_id",)):
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(df).select(
        *keep, "features", F.col(LABEL).cast("double").alias("label"))


def _ols(spark, base_dir):
    """Ordinary least squares of strength on the eight inputs over complete rows (cached)."""

    def build():
        data = _assembled(complete_mixes(_mixes(spark, base_dir))).persist()
        model = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0,
                                 fitIntercept=True, standardization=False).fit(data)
        return data, model
    return reuse(read_table(spark, base_dir, "mixes"), "mix-ols", build)


def linear_strength_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients, standard errors, t values and p-values of the least-squares fit; the
    intercept comes last. All NULL when the inputs are collinear (the fit is not unique)."""
    _, model = _ols(spark, base_dir)
    terms = INPUTS + ["intercept"]
    try:
        s = model.summary
        coefs = list(model.coefficients) + [model.intercept]
        rows = list(zip(terms, coefs, s.coefficientStandardErrors, s.tValues, s.pValues))
    except Exception:
        rows = [(t, None, None, None, None) for t in terms]
    return spark.createDataFrame(
        [(t, *[None if v is None else float(v) for v in vals]) for t, *vals in rows],
        "term string, coefficient double, std_error double, t_value double, p_value double")


def linear_strength_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, MAE and R squared of the least-squares fit on its own rows."""
    data, model = _ols(spark, base_dir)
    m = regression_metrics(model.transform(data))
    return spark.createDataFrame([(m["n"], m["rmse"], m["mae"], m["r2"])],
                                 "n bigint, rmse double, mae double, r2 double")


def strength_residual_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of residuals and percent residuals."""
    data, model = _ols(spark, base_dir)
    res = model.transform(data).select(
        (F.col("prediction") - F.col("label")).alias("residual"),
        F.when(F.col("label") != 0, 100 * (F.col("prediction") - F.col("label")) / F.col("label"))
        .alias("pct"))
    stats = [("count", F.count), ("mean", F.avg), ("stddev", F.stddev_samp), ("min", F.min),
             ("max", F.max)]
    one = res.agg(*[fn(c).cast("double").alias(f"{name}_{c}") for name, fn in stats
                    for c in ("residual", "pct")])
    rows = [F.struct(F.lit(name).alias("statistic"), F.col(f"{name}_residual").alias("residual"),
                     F.col(f"{name}_pct").alias("pct")) for name, _ in stats]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def strength_what_if_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted strength of the typical mixture (lower medians) at curing ages 1 to 365."""
    _, model = _ols(spark, base_dir)
    rows = complete_mixes(_mixes(spark, base_dir))
    others = [c for c in INPUTS if c != "age"]
    med = exact_percentiles(rows, others, [0.5])
    coefs = dict(zip(INPUTS, model.coefficients))
    base = model.intercept + sum(coefs[c] * med[(c, 0.5)] for c in others)
    grid = spark.createDataFrame([(a,) for a in AGES], "age int")
    pred = grid.select("age", (F.lit(base) + F.lit(coefs["age"]) * F.col("age")).alias("prediction"))
    w = Window.orderBy(F.desc("prediction"), F.asc("age"))
    return pred.withColumn("rank", F.row_number().over(w).cast("int"))


def strength_pipeline():
    """ln(age + 1) and the seven materials, assembled, into ordinary least squares."""
    prep = SQLTransformer(statement="SELECT *, ln(age + 1.0) AS age_ln FROM __THIS__")
    cols = [c for c in INPUTS if c != "age"] + ["age_ln"]
    assemble = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    ols = LinearRegression(labelCol=LABEL, solver="normal", regParam=0.0, standardization=False)
    return Pipeline(stages=[prep, assemble, ols])


def strength_batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every distinct mixture with the saved and reloaded preparation and model."""
    mixes = _mixes(spark, base_dir)
    train = complete_mixes(mixes).withColumn(LABEL, F.col(LABEL).cast("double"))
    path = work_path(spark, "strength_model")
    strength_pipeline().fit(train).write().overwrite().save(path)
    rows = mixes.select("mix_id", *INPUTS).distinct()
    scored = PipelineModel.load(path).transform(rows)
    pred = F.col("prediction")
    return scored.select("mix_id", "age", F.when(~F.isnan(pred), pred).alias("prediction"))


def mix_regression_prep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skew-treated inputs and the strength label, one vector per complete row; the fitted
    preparation (clip, log or exp, assemble) is saved."""
    rows = complete_mixes(_mixes(spark, base_dir))
    skew_stage, _ = fit_skew_correction(rows, INPUTS)
    assemble = VectorAssembler(inputCols=INPUTS, outputCol="features")
    prep = PipelineModel(stages=[skew_stage, assemble])
    prep.write().overwrite().save(work_path(spark, "mix_regression_prep"))
    out = prep.transform(rows)
    return out.select("mix_id", vector_to_array("features").alias("features"),
                      F.col(LABEL).cast("double").alias("label"))


def _strength_split(spark, base_dir):
    rows = complete_mixes(_mixes(spark, base_dir)).dropDuplicates()
    rows = with_folds(rows.withColumn("split", F.when(key_fraction("mix_id", "split") < 0.3, "test")
                                      .otherwise("train")), "mix_id")
    return rows


def strength_training_data(spark: SparkSession, base_dir: str):
    """(train, test, preparation) on prepared features; cached."""
    rows = _strength_split(spark, base_dir)
    prep = PipelineModel(stages=strength_pipeline().getStages()[:2])
    cols = ["mix_id", "fold", "features", F.col(LABEL).cast("double").alias("label")]
    # Trees draw and add up rows by partition, so a few more than needed are left as they are.
    train, test = (reg.for_many_fits(prep.transform(rows.where(F.col("split") == part)).select(*cols), waves=2)
                   for part in ("train", "test"))
    return train, test, prep


def _strength_board(spark, base_dir, again=False):
    def build():
        train, test, prep = strength_training_data(spark, base_dir)
        board, fitted = reg.regressor_leaderboard(train, test, reg.regressor_candidates())
        log_runs(spark, work_path(spark, "run_log", fresh=False), "strength_regressor",
                 [Run(r["regressor"], reg.SEED, "70/30 by mix_id", r["param_map"],
                      {"rmse": r["rmse_test"], "rmse_train": r["rmse_train"], "r2": r["r2_test"]})
                  for r in board], primary_metric="rmse", greater_is_better=False,
                 source=fingerprint(read_table(spark, base_dir, "mixes")))
        best = min(board, key=lambda r: (r["rmse_test"], r["regressor"]))
        PipelineModel(stages=[prep, fitted[best["regressor"]]]).write().overwrite().save(
            work_path(spark, "strength_best_model"))
        return board, train, test
    return reuse(read_table(spark, base_dir, "mixes"), "strength-board", build, again)


def strength_regressor_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear, tree, forest and boosted regressors tuned by 2-fold cross-validation; held-out error.

    Each call fits anew and adds its runs to the run log."""
    board, _, _ = _strength_board(spark, base_dir, again=True)
    return spark.createDataFrame(
        [(r["regressor"], r["rmse_train"], r["rmse_test"], r["r2_test"], r["params"]) for r in board],
        "regressor string, rmse_train double, rmse_test double, r2_test double, params string")


def strength_feature_importance(spark: SparkSession, base_dir: str, keep: int = 4) -> DataFrame:
    """Random-forest importances of the eight raw inputs, ranked; the top ``keep`` selected."""
    rows = _strength_split(spark, base_dir).where(F.col("split") == "train")
    data = _assembled(rows)
    model = RandomForestRegressor(numTrees=20, seed=42).fit(data)
    imp = model.featureImportances.toArray()
    df = spark.createDataFrame([(c, float(v)) for c, v in zip(INPUTS, imp)],
                               "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "selected", F.col("rank") <= keep)
