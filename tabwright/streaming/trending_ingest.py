"""Streaming ingest of trending snapshots into a table with one current row per video and day.

Each micro-batch types its rows, sends rows without a readable trending day to a quarantine
sink, and writes, for every (video, day, capture time), the greatest captured values to a
folder named by its batch id. A replayed batch rewrites the same folder. The current table is
the max-merge of all batch outputs: per (video, day) the row with the latest capture time
(greatest values on ties) and the number of distinct capture times. Max-merge is idempotent
and order-free, so late rows count like any other and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabwright.functions.parsing import text_to_long, yy_dd_mm_to_date
from tabwright.operators.dedupe import latest_per_key
from tabwright.streaming import compaction

KEY = ["video_id", "trending_day"]
COUNTS = ["views", "likes", "dislikes", "comment_count"]
VALUES = COUNTS + ["channel_title"]


def typed(batch: DataFrame) -> DataFrame:
    return batch.select("video_id", yy_dd_mm_to_date("trending_date").alias("trending_day"),
                        "channel_title", *[text_to_long(c).alias(c) for c in COUNTS],
                        "captured_at", "trending_date")


def start(spark: SparkSession, source_dir: str, schema: StructType, sink_dir: str,
          quarantine_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Process every file now in ``source_dir`` and stop (``availableNow``)."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = typed(batch).persist()
        (rows.where(F.col("trending_day").isNull()).write.mode("overwrite")
         .parquet(f"{quarantine_dir}/batch={batch_id}"))
        good = rows.where(F.col("trending_day").isNotNull()).select(*KEY, "captured_at", *VALUES)
        latest_per_key(good, KEY + ["captured_at"], VALUES).write.mode("overwrite").parquet(
            f"{sink_dir}/batch={batch_id}")
        rows.unpersist()

    return (stream.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def merge_versions(parts: DataFrame) -> DataFrame:
    """The greatest values per (video, day, capture time); idempotent, so merges compose."""
    return latest_per_key(parts.select(*KEY, "captured_at", *VALUES), KEY + ["captured_at"], VALUES)


def compact(spark: SparkSession, sink_dir: str, base_root: str, upto: int) -> str:
    """Merge the sink's batches up to ``upto`` into a base that readers start from."""
    return compaction.compact(spark, sink_dir, base_root, upto, merge_versions)


def current_table(spark: SparkSession, sink_dir: str, base_root: str | None = None) -> DataFrame:
    """One row per (video, day): the latest capture's values and the number of capture times."""
    versions = compaction.read_merged(spark, sink_dir, base_root, merge_versions)
    counts = versions.groupBy(*KEY).agg(F.count(F.lit(1)).alias("versions"))
    latest = latest_per_key(versions, KEY, ["captured_at"] + VALUES)
    return latest.join(counts, KEY).select(*KEY, "channel_title", *COUNTS, "captured_at",
                                           "versions")


def batch_equivalent(trending: DataFrame) -> DataFrame:
    """The same table computed in one batch job over the whole input."""
    good = typed(trending).where(F.col("trending_day").isNotNull()).select(
        *KEY, "captured_at", *VALUES)
    versions = latest_per_key(good, KEY + ["captured_at"], VALUES)
    counts = versions.groupBy(*KEY).agg(F.count(F.lit(1)).alias("versions"))
    latest = latest_per_key(versions, KEY, ["captured_at"] + VALUES)
    return latest.join(counts, KEY).select(*KEY, "channel_title", *COUNTS, "captured_at",
                                           "versions")
