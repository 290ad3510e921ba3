"""Compaction of per-batch sink folders.

A streaming sink here is a folder of ``batch=<id>`` parts. Readers merge all parts, which grows
with the number of micro-batches. ``compact`` merges every part up to a batch id into one base
folder named after that id; readers then combine the newest base with the parts after it. Bases
are written once and recorded in a ``committed`` table only after they are complete, and parts
are never deleted by this code, so a reader never sees a half-written base and a reader that
started before a compaction still sees a consistent set.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def committed_bases(spark: SparkSession, base_root: str) -> list[int]:
    """Batch ids of the bases whose writing finished (recorded after each base is written)."""
    try:
        marks = spark.read.parquet(f"{base_root}/committed").select("upto").collect()
    except Exception:
        return []
    return sorted({r["upto"] for r in marks})


def read_merged(spark: SparkSession, sink_dir: str, base_root: str | None,
                merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All rows of the sink merged with ``merge``: the newest base plus later batch parts."""
    parts = spark.read.parquet(sink_dir)
    ids = committed_bases(spark, base_root) if base_root else []
    if not ids:
        return merge(parts.drop("batch"))
    upto = ids[-1]
    base = spark.read.parquet(f"{base_root}/upto={upto}")
    newer = parts.where(F.col("batch") > upto).drop("batch")
    return merge(base.unionByName(newer))


def compact(spark: SparkSession, sink_dir: str, base_root: str, upto: int,
            merge: Callable[[DataFrame], DataFrame]) -> str:
    """Write the merge of every part with batch id <= ``upto`` (and the previous base) as a new
    base; returns its path."""
    ids = [i for i in committed_bases(spark, base_root) if i <= upto]
    parts = spark.read.parquet(sink_dir).where(F.col("batch") <= upto)
    if ids:
        prev = ids[-1]
        parts = parts.where(F.col("batch") > prev).drop("batch").unionByName(
            spark.read.parquet(f"{base_root}/upto={prev}"))
    else:
        parts = parts.drop("batch")
    path = f"{base_root}/upto={upto}"
    merge(parts).write.mode("overwrite").parquet(path)
    spark.createDataFrame([(upto,)], "upto long").write.mode("append").parquet(
        f"{base_root}/committed")
    return path
