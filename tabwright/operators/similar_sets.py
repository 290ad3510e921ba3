"""Pairs of sets that share most of their elements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_sets(sets: DataFrame, share: float) -> DataFrame:
    """All pairs of sets whose common elements are at least ``share`` of the elements of both.

    ``sets`` has one column of distinct arrays without repeated elements. Returns that column and
    ``other``, in both orders, each set with itself included; empty sets are in no pair.

    Elements are ordered from rare to frequent. Two sets that are similar enough then share one of the
    first few elements of each, so only sets that meet over such an element are compared: a frequent
    element brings together just the sets that have hardly anything else.
    """
    name = sets.columns[0]
    rows = sets.select(F.col(name).alias("own")).where(F.size("own") > 0)
    elements = rows.select("own", F.explode("own").alias("element"))
    frequency = elements.groupBy("element").agg(F.count(F.lit(1)).alias("n"))
    ordered = (elements.join(frequency, "element").groupBy("own")
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "element"))), lambda x: x["element"]).alias("sorted")))
    # One element less than the smallest number that a similar set must share may be missing.
    first = F.size("sorted") - F.ceil(F.size("sorted") * share - 1e-9).cast("int") + 1
    keys = ordered.select("own", F.explode(F.slice("sorted", F.lit(1), first)).alias("element"))
    met = keys.join(keys.select(F.col("own").alias("other"), "element"), "element").select("own", "other").distinct()
    common = F.size(F.array_intersect("own", "other"))
    both = F.size("own") + F.size("other") - common
    return met.where(common >= both * share - 1e-9).select(F.col("own").alias(name), "other")
