"""Frequent itemsets, association rules and sequential patterns with MLlib's miners.

FP-growth and PrefixSpan are distributed: baskets are projected per item and mined in parallel.
Items must be unique within a basket; itemsets and antecedents are returned sorted by code
point so that results compare independently of the miner's internal order.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_fpgrowth(baskets: DataFrame, items: str = "items", min_support: float = 0.3,
                 min_confidence: float = 0.1) -> FPGrowthModel:
    return FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence).fit(
        baskets.select(items))


def itemsets(model: FPGrowthModel, n: int) -> DataFrame:
    """Frequent itemsets: sorted items, frequency, support and rank by frequency."""
    from pyspark.sql import Window
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq")
    w = Window.orderBy(F.desc("freq"), F.array_join("items", ","))
    return sets.select("items", "freq", (F.col("freq") / F.lit(n)).alias("support"),
                       F.row_number().over(w).cast("int").alias("rank"))


def rules(model: FPGrowthModel) -> DataFrame:
    """Association rules with one consequent: antecedent (sorted), consequent, confidence,
    lift and support."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"), "confidence", "lift", "support")


def recommend(model: FPGrowthModel, baskets: DataFrame, items: str = "items") -> DataFrame:
    """Per distinct basket: how many rows hold it and the sorted, distinct consequents of the
    rules it matches but does not contain. The rule set is shipped to every task once."""
    distinct = baskets.groupBy(items).agg(F.count(F.lit(1)).alias("baskets"))
    out = model.transform(distinct)
    return out.select(items, "baskets",
                      F.array_sort(F.array_distinct("prediction")).alias("recommended"))


def sequential_patterns(sequences: DataFrame, col: str = "sequence", min_support: float = 0.3,
                        max_length: int = 10) -> DataFrame:
    """Frequent sequences: itemsets sorted inside, frequency."""
    found = PrefixSpan(minSupport=min_support, maxPatternLength=max_length,
                       sequenceCol=col).findFrequentSequentialPatterns(sequences.select(col))
    return found.select(F.transform("sequence", lambda s: F.array_sort(s)).alias("sequence"),
                        "freq")
