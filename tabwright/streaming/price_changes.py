"""Price change events per listing from a stream of scrapes, with per-listing state.

``applyInPandasWithState`` keeps, for each listing, the time and price text of its latest
scrape across micro-batches. Listings share their calls by hash bucket, as a call for each would cost
far more than its few scrapes. Each batch's scrapes of a listing are ordered by time (copies of
a scrape collapse), compared with the previous one (the stored one first), and every
difference, NULL compared as a value, is emitted. Scrapes not newer than the stored one are
replays and are ignored. The Parquet file sink and the state store share the checkpoint, so a
restart resumes without duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

OUTPUT = "listing_id long, scraped_at timestamp_ntz, old_price string, new_price string"
#: Per listing of a bucket its id, and the time (microseconds) and price text of its latest scrape.
STATE = "listing array<string>, last_at array<long>, last_price array<string>"


def start(spark: SparkSession, source_dir: str, schema: StructType, sink_dir: str,
          checkpoint_dir: str, files_per_batch: int = 1, buckets: int = 4096) -> StreamingQuery:
    """Stream the changes to ``sink_dir``. A checkpoint is bound to its number of ``buckets``."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir).select(F.pmod(F.hash("listing_id"), F.lit(buckets)).alias("bucket"),
                                          F.col("listing_id").cast("string").alias("listing"), "scraped_at", "price"))

    # Defined here so that it travels to the Python workers by value, with no package import.
    def _changes(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        last = {listing: (at, price) for listing, at, price in zip(*state.get)} if state.exists else {}
        scrapes = {}
        for batch in batches:
            times = batch["scraped_at"].astype("datetime64[us]").astype("int64")
            for listing, at, price in zip(batch["listing"].tolist(), times.tolist(), batch["price"].tolist()):
                scrapes.setdefault((at, listing), price if isinstance(price, str) else None)
        out = []
        for at, listing in sorted(scrapes, key=lambda scrape: scrape[0]):
            price = scrapes[at, listing]
            if listing in last:
                last_at, last_price = last[listing]
                if at <= last_at:
                    continue
                if price != last_price:
                    out.append((None if listing is None else int(listing), at, last_price, price))
            last[listing] = at, price
        state.update(([*last], [at for at, _ in last.values()], [price for _, price in last.values()]))
        if out:
            listings, times, old, new = zip(*out)
            yield pd.DataFrame({"listing_id": pd.array(listings, "Int64"), "scraped_at": pd.to_datetime(times, unit="us"),
                                "old_price": old, "new_price": new})

    changes = stream.groupBy("bucket").applyInPandasWithState(
        _changes, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)
    return (changes.writeStream.format("parquet").option("path", sink_dir)
            .option("checkpointLocation", checkpoint_dir).outputMode("append")
            .trigger(availableNow=True).start())


def batch_equivalent(listings: DataFrame) -> DataFrame:
    """The same events computed in one batch job over the whole table."""
    from pyspark.sql import Window
    scrapes = listings.select("listing_id", "scraped_at", "price").dropDuplicates(
        ["listing_id", "scraped_at"])
    w = Window.partitionBy("listing_id").orderBy("scraped_at")
    prev = scrapes.withColumn("old_price", F.lag("price").over(w)).withColumn(
        "_n", F.row_number().over(w))
    return prev.where((F.col("_n") > 1) & ~F.col("old_price").eqNullSafe(F.col("price"))).select(
        "listing_id", "scraped_at", "old_price", F.col("price").alias("new_price"))
