"""Matching free text to a dictionary by edit distance.

A small dictionary is held in the query plan, so each value is scored against every word as a
projection: no join, no shuffle, and no pairing of input rows with each other. A catalogue of any size
is joined over an index of word segments. Apply both to distinct values first; repeated inputs then
cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that still go into the query plan.
MAX_DICTIONARY = 100


def dictionary_matches(df: DataFrame, value_col: str, words: Sequence[str],
                       max_distance: int = 5) -> DataFrame:
    """Pair each value with every word at edit distance below ``max_distance``.

    A value with no such word gets one row with NULL match and distance. ``best`` marks the
    closest word per value, ties to the smaller word. Distances count characters and are
    case-sensitive.
    """
    words = sorted(set(words))
    value = F.col(value_col)
    if len(words) > MAX_DICTIONARY:
        catalogue = df.sparkSession.createDataFrame([(w,) for w in words], "match string")
        near = near_words(df.select(value).distinct(), catalogue, max_distance)
        first = near.groupBy(value_col).agg(F.min(F.struct("distance", "match")).alias("_first"))
        out = df.join(near.join(first, value_col), value_col, "left")
        best = F.struct("distance", "match") == F.col("_first")
        return out.select(value, "match", "distance", F.coalesce(best, F.lit(False)).alias("best"))
    scored = F.array(*[F.struct(F.levenshtein(value, F.lit(w)).alias("distance"),
                                F.lit(w).alias("match")) for w in words])
    near = F.filter(scored, lambda s: s["distance"] < max_distance)
    out = df.select(value, near.alias("_near")).select(
        value, F.array_min("_near").alias("_best"), F.explode_outer("_near").alias("_s"))
    return out.select(
        value, F.col("_s.match").alias("match"), F.col("_s.distance").alias("distance"),
        F.coalesce(F.col("_s") == F.col("_best"), F.lit(False)).alias("best"))


def near_words(values: DataFrame, catalogue: DataFrame, max_distance: int = 5) -> DataFrame:
    """All pairs of a value and a catalogue word at edit distance below ``max_distance``.

    Both inputs have one column of distinct texts; NULL has no match. Each word is cut into
    ``max_distance`` segments of about equal length. Fewer edits than that leave one segment intact, moved
    by no more places than there are edits, so a value meets only those words that share a segment
    near its place. Pairs that meet are then measured.
    """
    value, word = values.columns[0], catalogue.columns[0]
    segments = range(max_distance)
    size = F.length(word)
    start = lambda i, n: F.floor(n * i / max_distance).cast("int")
    cut = [F.struct(size.alias("size"), F.lit(i).alias("segment"),
                    F.substring(F.col(word), start(i, size) + 1, start(i + 1, size) - start(i, size)).alias("part")) for i in segments]
    indexed = catalogue.where(F.col(word).isNotNull()).select(word, F.explode(F.array(*cut)).alias("key"))
    keys = []
    for longer in range(1 - max_distance, max_distance):
        n = F.length(value) - longer
        for i in segments:
            # With i edits at most before the segment or the rest after it, it can have moved this far.
            after = max_distance - 1 - i
            for moved in range(max(-i, longer - after), min(i, longer + after) + 1):
                at, width = start(i, n) + moved, start(i + 1, n) - start(i, n)
                fits = (n >= 0) & (at >= 0) & (at + width <= F.length(value))
                keys.append(F.when(fits, F.struct(n.alias("size"), F.lit(i).alias("segment"), F.substring(F.col(value), at + 1, width).alias("part"))))
    asked = values.where(F.col(value).isNotNull()).select(value, F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("key"))
    met = asked.join(indexed, "key").select(value, word).distinct()
    return (met.withColumn("distance", F.levenshtein(value, word, max_distance - 1)).where("distance >= 0"))
