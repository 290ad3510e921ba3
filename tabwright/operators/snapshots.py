"""A current-state table kept by merging batches of keyed rows.

Each merge writes a new version folder from the previous version and the batch, so no job
reads and overwrites the same files and every version cuts the lineage. The merge is a
max/min/distinct over the union, which is idempotent and order-free: replaying a batch, or
applying batches in another order, yields the same table.

A version holds two tables: ``latest`` (one row per key, the row greatest by the order
columns, plus the first time seen) and ``seen`` (distinct key and time pairs), so the count
of distinct times per key never needs a per-key array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.dedupe import latest_per_key


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, key: str, time_col: str,
                 version: int | None = None):
        """Open the table below ``root`` at its newest complete version, or at ``version``."""
        self.spark, self.root, self.key, self.time_col = spark, root.rstrip("/"), key, time_col
        self.version = self._newest() if version is None else version

    def _newest(self) -> int:
        """Versions are numbered without gaps, and ``seen`` is the last part written of each."""
        sc, version = self.spark.sparkContext, 0
        path = sc._jvm.org.apache.hadoop.fs.Path
        files = path(self.root).getFileSystem(sc._jsc.hadoopConfiguration())
        while files.exists(path(f"{self._path(version + 1, 'seen')}/_SUCCESS")):
            version += 1
        return version

    def _path(self, version: int, part: str) -> str:
        return f"{self.root}/v{version:06d}/{part}"

    def latest(self) -> DataFrame | None:
        if self.version == 0:
            return None
        return self.spark.read.parquet(self._path(self.version, "latest"))

    def seen(self) -> DataFrame | None:
        if self.version == 0:
            return None
        return self.spark.read.parquet(self._path(self.version, "seen"))

    def apply(self, batch: DataFrame, order: Sequence[str] | None = None) -> int:
        """Merge ``batch`` (same columns as the table, without first_seen) into a new version."""
        order = list(order or [self.time_col])
        rows = batch.withColumn("first_seen", F.col(self.time_col))
        times = batch.select(self.key, self.time_col)
        prev_latest, prev_seen = self.latest(), self.seen()
        if prev_latest is not None:
            rows = prev_latest.unionByName(rows)
            times = prev_seen.unionByName(times)
        first = rows.groupBy(self.key).agg(F.min("first_seen").alias("_first"))
        best = latest_per_key(rows.drop("first_seen"), [self.key], order)
        merged = best.join(first, self.key).withColumnRenamed("_first", "first_seen")
        nxt = self.version + 1
        merged.write.mode("overwrite").parquet(self._path(nxt, "latest"))
        times.distinct().write.mode("overwrite").parquet(self._path(nxt, "seen"))
        self.version = nxt
        return nxt

    def current(self) -> DataFrame:
        """One row per key with first_seen and the number of distinct times seen."""
        counts = self.seen().groupBy(self.key).agg(F.count(F.lit(1)).alias("scrapes"))
        return self.latest().join(counts, self.key)
