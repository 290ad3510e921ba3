"""Hourly tweet and account counts per recoded party over a stream, tolerating late rows.

Each micro-batch compares its rows with the newest posting time seen in earlier batches
(read from the job's own progress table): rows more than the allowed lateness behind it go to
a late side output; the others are written, deduplicated by tweet id, as
(party, window start, tweet id, handle) to a folder named by the batch id, together with the
batch's newest posting time. A replayed batch sees the same earlier batches and rewrites the
same folders. Window counts are exact distinct counts over everything written, so windows
stay open for any row inside the lateness bound.

Why not Spark's windowed state: an exact distinct count per window would keep every tweet id
and handle of the hour in one state entry (one task), and chaining deduplication with the
aggregation is only supported in append mode, which withholds every window until the watermark
passes it. Here the distinct counts are ordinary distributed aggregations over deduplicated
rows, and ``compaction`` keeps the number of parts read bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabwright.plans.tweets import party_clean
from tabwright.streaming import compaction

WINDOW = "1 hour"


def _newest_before(spark: SparkSession, progress_dir: str, batch_id: int):
    try:
        prog = spark.read.parquet(progress_dir)
    except Exception:
        return None
    return prog.where(F.col("batch") < batch_id).agg(F.max("newest")).first()[0]


def start(spark: SparkSession, source_dir: str, schema: StructType, sink_dir: str,
          late_dir: str, progress_dir: str, checkpoint_dir: str,
          lateness: dt.timedelta = dt.timedelta(days=4), files_per_batch: int = 1) -> StreamingQuery:
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        newest = _newest_before(spark, progress_dir, batch_id)
        cutoff = (F.lit((newest - lateness).isoformat(sep=" ")).cast("timestamp_ntz")
                  if newest else None)
        is_late = (F.col("posted_at") < cutoff) if newest else F.lit(False)
        rows.where(is_late).write.mode("overwrite").parquet(f"{late_dir}/batch={batch_id}")
        kept = rows.where(~is_late).select(
            party_clean().alias("party_clean"),
            F.window("posted_at", WINDOW).start.cast("timestamp_ntz").alias("window_start"),
            "tweet_id", "handle").dropDuplicates(["tweet_id"])
        kept.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")
        top = rows.agg(F.max("posted_at")).first()[0]
        newest_now = max(t for t in (newest, top) if t is not None) if (newest or top) else None
        spark.createDataFrame([(newest_now,)], "newest timestamp_ntz").write.mode(
            "overwrite").parquet(f"{progress_dir}/batch={batch_id}")
        rows.unpersist()

    return (stream.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def merge_rows(parts: DataFrame) -> DataFrame:
    """Distinct (party, window, tweet, account) rows; idempotent, so merges compose."""
    return parts.select("party_clean", "window_start", "tweet_id", "handle").distinct()


def compact(spark: SparkSession, sink_dir: str, base_root: str, upto: int) -> str:
    """Merge the sink's batches up to ``upto`` into a base that readers start from."""
    return compaction.compact(spark, sink_dir, base_root, upto, merge_rows)


def window_counts(spark: SparkSession, sink_dir: str, base_root: str | None = None) -> DataFrame:
    """Per (party, hour window): distinct tweets and distinct accounts."""
    rows = compaction.read_merged(spark, sink_dir, base_root, merge_rows)
    return rows.groupBy("party_clean", "window_start").agg(
        F.count_distinct("tweet_id").alias("tweets"), F.count_distinct("handle").alias("handles"))


def batch_equivalent(tweets: DataFrame) -> DataFrame:
    rows = tweets.select(party_clean().alias("party_clean"),
                         F.window("posted_at", WINDOW).start.cast("timestamp_ntz").alias("window_start"),
                         "tweet_id", "handle")
    return rows.groupBy("party_clean", "window_start").agg(
        F.count_distinct("tweet_id").alias("tweets"), F.count_distinct("handle").alias("handles"))
