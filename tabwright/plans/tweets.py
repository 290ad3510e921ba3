"""Posts by political accounts: party labels with typos, links, hashtags and mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.text import strip_links, tags
from tabwright.operators.fuzzy import dictionary_matches
from tabwright.sources import read_table

PARTIES = ["Democrat", "Republican"]
PARTY_DICTIONARY = ["Democrat", "Republican", "Independent"]

# DuckDB: the party recode.
PARTY_CLEAN_SQL = ("CASE WHEN party = 'Democrat' THEN 'Democrat' WHEN party = 'Republican' "
                   "THEN 'Republican' ELSE 'Other' END")


def party_clean(c: str = "party"):
    """Democrat or Republican when the value is exactly that text, else Other (NULL included)."""
    return F.when(F.col(c).isin(*PARTIES), F.col(c)).otherwise(F.lit("Other"))


def _unique_tweets(spark, base_dir) -> DataFrame:
    # Rows sharing a tweet_id are copies, so one row per id is one row per distinct row.
    return read_table(spark, base_dir, "tweets").dropDuplicates(["tweet_id"])


def party_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per raw party value (NULL included) and their share of all rows.

    The denominator is the table's row count, answered from Parquet footers, so no global
    window gathers the (possibly many) distinct labels into one task.
    """
    tweets = read_table(spark, base_dir, "tweets")
    total = tweets.count()
    counts = tweets.groupBy("party").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.lit(float(total)) if total else F.lit(None))


PARTY_VALUE_COUNTS_SQL = """
SELECT party, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM tweets GROUP BY party
"""


def tweet_text_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tweet: recoded party, text without links, hashtags and mentions."""
    t = _unique_tweets(spark, base_dir)
    return t.select("tweet_id", "handle", party_clean().alias("party_clean"),
                    strip_links("tweet").alias("clean_text"),
                    tags("tweet", "#").alias("hashtags"), tags("tweet", "@").alias("mentions"))


_LINK_SQL = ("(?:https?|ftp)://[A-Za-z0-9_-]+(?:\\.[A-Za-z0-9_-]+)+"
             "(?:[A-Za-z0-9.,@?^=%&:/~+#-]*[A-Za-z0-9@?^=%&/~+#-])?")

TWEET_TEXT_CLEANUP_SQL = f"""
SELECT DISTINCT tweet_id, handle, {PARTY_CLEAN_SQL} AS party_clean,
       regexp_replace(tweet, '{_LINK_SQL}', '', 'g') AS clean_text,
       regexp_extract_all(tweet, '#([\\p{{L}}\\p{{Nd}}_]+)', 1) AS hashtags,
       regexp_extract_all(tweet, '@([\\p{{L}}\\p{{Nd}}_]+)', 1) AS mentions
FROM tweets
"""


def hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recoded party and lower-cased hashtag: uses, distinct tweets and distinct accounts."""
    t = _unique_tweets(spark, base_dir).select(
        "tweet_id", "handle", party_clean().alias("party_clean"),
        F.explode(tags("tweet", "#")).alias("tag"))
    return t.groupBy("party_clean", F.lower("tag").alias("hashtag")).agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("tweet_id").alias("tweets"),
        F.count_distinct("handle").alias("handles"))


HASHTAG_COUNTS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM tweets),
h AS (SELECT tweet_id, handle, {PARTY_CLEAN_SQL} AS party_clean,
             unnest(regexp_extract_all(tweet, '#([\\p{{L}}\\p{{Nd}}_]+)', 1)) AS tag FROM t)
SELECT party_clean, lower(tag) AS hashtag, count(*) AS uses, count(DISTINCT tweet_id) AS tweets,
       count(DISTINCT handle) AS handles
FROM h GROUP BY party_clean, lower(tag)
"""


def party_fuzzy_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw party values matched to the party dictionary at edit distance below 5."""
    values = read_table(spark, base_dir, "tweets").select("party").where(
        F.col("party").isNotNull()).distinct()
    return dictionary_matches(values, "party", PARTY_DICTIONARY, max_distance=5)


PARTY_FUZZY_MATCH_SQL = """
WITH v AS (SELECT DISTINCT party FROM tweets WHERE party IS NOT NULL),
d AS (SELECT unnest(['Democrat', 'Republican', 'Independent']) AS word),
p AS (SELECT party, word AS match, CAST(levenshtein(party, word) AS INTEGER) AS distance
      FROM v, d WHERE levenshtein(party, word) < 5),
b AS (SELECT *, row_number() OVER (PARTITION BY party ORDER BY distance, match) = 1 AS best FROM p)
SELECT party, match, distance, best FROM b
UNION ALL
SELECT party, NULL, NULL, false FROM v WHERE party NOT IN (SELECT party FROM p)
"""
