"""The experiment run log across the model leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.learning.runs import read_runs
from tabwright.plans import jobs, mixes
from tabwright.plans._shared import fingerprint
from tabwright.session import work_path
from tabwright.sources import read_table


def experiment_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run both leaderboards once more, and return every run logged so far on these tables' content.

    The best run per experiment is flagged. Fits are appended to the log, never rewritten."""
    jobs.fraud_classifier_leaderboard(spark, base_dir)
    mixes.strength_regressor_leaderboard(spark, base_dir)
    sources = [fingerprint(read_table(spark, base_dir, t)) for t in ("job_ads", "mixes")]
    return read_runs(spark, work_path(spark, jobs.RUN_LOG, fresh=False), sources)
