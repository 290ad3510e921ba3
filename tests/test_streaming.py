"""Streaming jobs and the snapshot table on small rows built here, including replays,
out-of-order batches, late rows and a restart from the checkpoint."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tabwright.operators.snapshots import SnapshotTable
from tabwright.streaming import price_changes, trending_ingest, tweet_windows

TWEETS = "tweet_id long, party string, handle string, tweet string, posted_at timestamp_ntz"


def _drop(spark, rows, schema, folder, name, when):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.rename(os.path.join(path + ".tmp", part), path)
    os.utime(path, (when, when))


def test_tweet_windows_late_rows_and_restart(spark, tmp_path):
    src, out = str(tmp_path / "src"), tmp_path
    os.makedirs(src)
    t0 = dt.datetime(2024, 3, 10, 12, 0)
    # Invented posts, made up for the test.
    first = [(1, "Democrat", "a", "x", t0), (2, "Republican", "b", "y", t0 + dt.timedelta(minutes=5)),
             (2, "Republican", "b", "y", t0 + dt.timedelta(minutes=5))]
    second = [(3, "democrat", "c", "z", t0 + dt.timedelta(days=6)),
              (4, "Democrat", "a", "w", t0 + dt.timedelta(days=3)),
              (5, None, "d", "v", t0 - dt.timedelta(hours=1))]
    third = [(6, "Democrat", "e", "u", t0 + dt.timedelta(days=1))]
    _drop(spark, first, TWEETS, src, "p0.parquet", 1_700_000_000)
    _drop(spark, second, TWEETS, src, "p1.parquet", 1_700_000_001)
    dirs = {k: str(out / k) for k in ("sink", "late", "progress", "ckpt")}
    schema = spark.createDataFrame([], TWEETS).schema

    def run():
        tweet_windows.start(spark, src, schema, dirs["sink"], dirs["late"], dirs["progress"],
                            dirs["ckpt"]).awaitTermination()
    run()
    run()  # a restart with nothing new changes nothing
    _drop(spark, third, TWEETS, src, "p2.parquet", 1_700_000_002)
    run()
    got = {(r["party_clean"], r["window_start"]): (r["tweets"], r["handles"])
           for r in tweet_windows.window_counts(spark, dirs["sink"]).collect()}
    hour = t0.replace(minute=0)
    assert got[("Democrat", hour)] == (1, 1)
    assert got[("Republican", hour)] == (1, 1)
    assert got[("Other", hour + dt.timedelta(days=6))] == (1, 1)
    assert got[("Democrat", hour + dt.timedelta(days=3))] == (1, 1)
    assert got[("Other", hour - dt.timedelta(hours=1))] == (1, 1)
    # Row 6 is five days behind the newest time seen before its batch: it goes to the side output.
    late = spark.read.parquet(dirs["late"]).select("tweet_id").collect()
    assert [r[0] for r in late] == [6]
    assert ("Democrat", hour + dt.timedelta(days=1)) not in got


def test_price_changes_with_state_and_replays(spark, tmp_path):
    schema = "listing_id long, scraped_at timestamp_ntz, price string"
    src = str(tmp_path / "src")
    os.makedirs(src)
    t = dt.datetime(2024, 1, 1)
    d = dt.timedelta(days=1)
    # Invented scrapes, made up for the test; the second file replays one earlier scrape.
    _drop(spark, [(1, t, "10"), (1, t + d, "10"), (2, t, None)], schema, src, "a.parquet", 1_700_000_000)
    _drop(spark, [(1, t + 2 * d, "12"), (1, t + d, "10"), (2, t + d, "5"), (2, t + 2 * d, None)],
          schema, src, "b.parquet", 1_700_000_001)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    sch = spark.createDataFrame([], schema).schema
    price_changes.start(spark, src, sch, sink, ckpt).awaitTermination()
    price_changes.start(spark, src, sch, sink, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    assert got == [(1, t + 2 * d, "10", "12"), (2, t + d, None, "5"), (2, t + 2 * d, "5", None)]


def test_price_changes_of_listings_that_share_a_bucket(spark, tmp_path):
    schema = "listing_id long, scraped_at timestamp_ntz, price string"
    src, sink, ckpt = (str(tmp_path / n) for n in ("src", "sink", "ckpt"))
    os.makedirs(src)
    t, d = dt.datetime(2024, 1, 1), dt.timedelta(days=1)
    # Invented scrapes, made up for the test.
    _drop(spark, [(i, t, str(i)) for i in range(20)], schema, src, "a.parquet", 1_700_000_000)
    _drop(spark, [(i, t + d, str(i - i % 2)) for i in range(20)], schema, src, "b.parquet", 1_700_000_001)
    price_changes.start(spark, src, spark.createDataFrame([], schema).schema, sink, ckpt, buckets=3).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    assert got == [(i, t + d, str(i), str(i - 1)) for i in range(1, 20, 2)]


def test_trending_current_table_keeps_latest_capture(spark, tmp_path):
    schema = ("video_id string, trending_date string, channel_title string, views string, "
              "likes string, dislikes string, comment_count string, captured_at timestamp_ntz")
    src = str(tmp_path / "src")
    os.makedirs(src)
    t = dt.datetime(2024, 5, 13, 10)
    # Invented captures, made up for the test; "bad" is an unreadable day.
    rows1 = [("v", "24.13.05", "c", "10", "1", "0", "0", t), ("v", "bad", "c", "1", "1", "1", "1", t)]
    rows2 = [("v", "24.13.05", "c", "30", "2", "0", "1", t + dt.timedelta(hours=5)),
             ("v", "24.13.05", "c", "20", "9", "0", "1", t + dt.timedelta(hours=5)),
             ("v", "24.13.05", "c", " 5", "1", "0", "0", t)]
    _drop(spark, rows1, schema, src, "a.parquet", 1_700_000_000)
    _drop(spark, rows2, schema, src, "b.parquet", 1_700_000_001)
    sink, quarantine, ckpt = (str(tmp_path / n) for n in ("sink", "q", "ckpt"))
    sch = spark.createDataFrame([], schema).schema
    trending_ingest.start(spark, src, sch, sink, quarantine, ckpt).awaitTermination()
    row = trending_ingest.current_table(spark, sink).first()
    assert (row["views"], row["likes"], row["versions"]) == (30, 2, 2)
    assert spark.read.parquet(quarantine).count() == 1


def test_snapshot_table_is_idempotent_and_order_free(spark, tmp_path):
    schema = "listing_id long, price int, scraped_at timestamp_ntz"
    t = dt.datetime(2024, 1, 1)
    # Invented scrapes, made up for the test.
    b1 = spark.createDataFrame([(1, 10, t), (2, 5, t)], schema)
    b2 = spark.createDataFrame([(1, 12, t + dt.timedelta(days=1)), (1, 12, t + dt.timedelta(days=1))], schema)
    b3 = spark.createDataFrame([(2, 7, t + dt.timedelta(days=2)), (3, None, t)], schema)
    results = []
    for i, order in enumerate([[b1, b2, b3], [b3, b1, b2, b2, b1]]):
        table = SnapshotTable(spark, str(tmp_path / f"t{i}"), "listing_id", "scraped_at")
        for b in order:
            table.apply(b)
        results.append(sorted(tuple(r) for r in table.current().orderBy("listing_id").collect()))
    assert results[0] == results[1]
    by_id = {r[0]: r for r in results[0]}
    assert by_id[1][1:] == (12, t + dt.timedelta(days=1), t, 2)
    assert by_id[2][1:] == (7, t + dt.timedelta(days=2), t, 2)
    assert by_id[3][1:] == (None, t, t, 1)


def test_compaction_keeps_results(spark, tmp_path):
    schema = ("video_id string, trending_date string, channel_title string, views string, "
              "likes string, dislikes string, comment_count string, captured_at timestamp_ntz")
    src = str(tmp_path / "src")
    os.makedirs(src)
    t = dt.datetime(2024, 5, 13, 10)
    # Invented captures, made up for the test.
    for i in range(4):
        rows = [("v", "24.13.05", "c", str(10 * i), "1", "0", "0", t + dt.timedelta(hours=i)),
                ("w", "24.14.05", "d", "5", "1", "0", "0", t)]
        _drop(spark, rows, schema, src, f"p{i}.parquet", 1_700_000_000 + i)
    sink, quarantine, ckpt = (str(tmp_path / n) for n in ("sink", "q", "ckpt"))
    sch = spark.createDataFrame([], schema).schema
    trending_ingest.start(spark, src, sch, sink, quarantine, ckpt).awaitTermination()
    before = sorted(tuple(r) for r in trending_ingest.current_table(spark, sink).collect())
    bases = str(tmp_path / "bases")
    trending_ingest.compact(spark, sink, bases, 1)
    trending_ingest.compact(spark, sink, bases, 2)
    after = sorted(tuple(r) for r in trending_ingest.current_table(spark, sink, bases).collect())
    assert before == after
    from tabwright.streaming.compaction import committed_bases
    assert committed_bases(spark, bases) == [1, 2]
    base_rows = spark.read.parquet(bases + "/upto=2").count()
    assert base_rows == 4  # v at three capture times and w once, merged from batches 0 to 2
    assert [r for r in after if r[0] == "v"][0][-1] == 4
