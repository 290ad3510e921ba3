"""The experiment run log: one row per model fit, appended to a Parquet table.

The table is partitioned by experiment and only ever appended to, so re-running an experiment
adds runs and never rewrites earlier ones. Each run records algorithm, seed, split, the chosen
parameters, metrics and status, names its primary metric so the best run can be found, and the
content that it was fitted on, as runs on different data don't compare.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN_SCHEMA = ("run_id string, algorithm string, seed bigint, split string, "
              "params map<string,string>, metrics map<string,double>, status string, "
              "primary_metric string, greater_is_better boolean, logged_at timestamp_ntz, "
              "source string, experiment string")


@dataclass
class Run:
    algorithm: str
    seed: int | None
    split: str
    params: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, float] = field(default_factory=dict)
    status: str = "finished"


def log_runs(spark: SparkSession, log_dir: str, experiment: str, runs: list[Run],
             primary_metric: str, greater_is_better: bool, source: str | None = None) -> list[str]:
    """Append ``runs`` under ``experiment``; returns their new run ids.

    ``source`` names the content of the table they were fitted on."""
    now = dt.datetime.now()
    rows, ids = [], []
    for r in runs:
        run_id = uuid.uuid4().hex
        ids.append(run_id)
        metrics = {k: float(v) for k, v in r.metrics.items() if v is not None}
        rows.append((run_id, r.algorithm, r.seed, r.split, {k: str(v) for k, v in r.params.items()},
                     metrics, r.status, primary_metric, greater_is_better, now, source, experiment))
    if rows:
        (spark.createDataFrame(rows, RUN_SCHEMA).write.mode("append")
         .partitionBy("experiment").parquet(log_dir))
    return ids


def read_runs(spark: SparkSession, log_dir: str, sources: list[str] | None = None) -> DataFrame:
    """Runs (on ``sources`` only, if given) with ``best`` set on the single best finished one per
    experiment and source."""
    runs = spark.read.schema(RUN_SCHEMA).parquet(log_dir)
    if sources is not None:
        runs = runs.where(F.col("source").isin(sources))
    value = F.col("metrics")[F.col("primary_metric")]
    key = F.when(F.col("greater_is_better"), -value).otherwise(value)
    usable = (F.col("status") == "finished") & value.isNotNull()
    w = Window.partitionBy("experiment", "source").orderBy(F.when(usable, 0).otherwise(1), key, "run_id")
    ranked = runs.withColumn("best", (F.row_number().over(w) == 1) & usable)
    return ranked.select("experiment", "run_id", "algorithm", "seed", "split", "params",
                         "metrics", "status", "best")
