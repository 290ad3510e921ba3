"""Loading the raw Parquet tables a job receives."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabwright.session import work_path


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def keep_by_key(df: DataFrame, key: str, buckets: int, name: str) -> DataFrame:
    """Store ``df`` in the work folder, dealt to ``buckets`` by ``key``, and return the stored table.

    Grouping it by the key, or joining it to another table on the key, then doesn't move its rows; only
    the other table is shuffled. It pays for a large table that is looked up again and again. Choose as
    many buckets as keep one within a task's memory.
    """
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (df.write.bucketBy(buckets, key).sortBy(key).option("path", work_path(df.sparkSession, name)).saveAsTable(table))
    return df.sparkSession.table(table)
