"""Answers to a 50-item personality questionnaire, recoded into baskets and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.learning import patterns
from tabwright.operators.profile import percent
from tabwright.sources import read_table

VERT_ITEMS = ["EXT1", "EXT5", "EXT7", "EXT9"]
MOOD_ITEM = "EST2"
MIN_SUPPORT = 0.3
MIN_CONFIDENCE = 0.1


def _any_in(cols, values):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c).isin(*values), F.lit(False))
    return cond


def vert():
    """extrovert when any of EXT1, EXT5, EXT7, EXT9 is 4 or 5; else introvert when any is 1 or 2;
    else neutrovert. Skipped (0) and NULL answers match no rule."""
    return (F.when(_any_in(VERT_ITEMS, [4, 5]), "extrovert")
            .when(_any_in(VERT_ITEMS, [1, 2]), "introvert").otherwise("neutrovert"))


def mood():
    """chill when EST2 is 4 or 5, highstrung when 1 or 2, else neutral."""
    return (F.when(_any_in([MOOD_ITEM], [4, 5]), "chill")
            .when(_any_in([MOOD_ITEM], [1, 2]), "highstrung").otherwise("neutral"))


def baskets(quiz: DataFrame) -> DataFrame:
    return quiz.select("respondent_id", vert().alias("vert"), mood().alias("mood")).withColumn(
        "items", F.array("mood", "vert"))


def personality_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per respondent: extroversion and mood categories and the basket [mood, vert]."""
    return baskets(read_table(spark, base_dir, "quiz_answers"))


def _model(spark, base_dir):
    b = baskets(read_table(spark, base_dir, "quiz_answers")).select("items").persist()
    return b, patterns.fit_fpgrowth(b, min_support=MIN_SUPPORT, min_confidence=MIN_CONFIDENCE)


def personality_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Itemsets in at least 30% of baskets, ranked by frequency."""
    b, model = _model(spark, base_dir)
    return patterns.itemsets(model, b.count())


def personality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules with confidence at least 0.1 from itemsets of support at least 0.3."""
    _, model = _model(spark, base_dir)
    return patterns.rules(model)


def sequences(quiz: DataFrame) -> DataFrame:
    """Five ordered itemsets per respondent: pair j = {odd=EXT(2j-1), even=EXT(2j)}; skipped or
    NULL answers are left out and empty itemsets dropped."""
    def item(prefix, c):
        return F.when(F.col(c).isNotNull() & (F.col(c) != 0),
                      F.concat(F.lit(f"{prefix}="), F.col(c).cast("string")))
    pairs = [F.array_compact(F.array(item("odd", f"EXT{2 * j - 1}"), item("even", f"EXT{2 * j}")))
             for j in range(1, 6)]
    seq = F.filter(F.array(*pairs), lambda s: F.size(s) > 0)
    return quiz.select("respondent_id", seq.alias("sequence"))


def personality_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequential patterns of paired extroversion answers in at least 30% of respondents."""
    seqs = sequences(read_table(spark, base_dir, "quiz_answers")).persist()
    n = seqs.count()
    found = patterns.sequential_patterns(seqs, min_support=MIN_SUPPORT, max_length=10)
    return found.select("sequence", "freq", percent(F.col("freq"), F.lit(n)).alias("pct"),
                        F.transform("sequence", lambda s: F.size(s)).alias("sizes"))


_BASKETS_SQL = """
SELECT respondent_id,
  CASE WHEN EXT1 IN (4,5) OR EXT5 IN (4,5) OR EXT7 IN (4,5) OR EXT9 IN (4,5) THEN 'extrovert'
       WHEN EXT1 IN (1,2) OR EXT5 IN (1,2) OR EXT7 IN (1,2) OR EXT9 IN (1,2) THEN 'introvert'
       ELSE 'neutrovert' END AS vert,
  CASE WHEN EST2 IN (4,5) THEN 'chill' WHEN EST2 IN (1,2) THEN 'highstrung' ELSE 'neutral' END
    AS mood
FROM quiz_answers
"""

PERSONALITY_BASKETS_SQL = f"SELECT respondent_id, vert, mood, [mood, vert] AS items FROM ({_BASKETS_SQL})"

PERSONALITY_ITEMSETS_SQL = f"""
WITH b AS ({_BASKETS_SQL}), n AS (SELECT count(*) AS n FROM b),
s AS (SELECT [mood] AS items FROM b UNION ALL SELECT [vert] FROM b
      UNION ALL SELECT list_sort([mood, vert]) FROM b),
f AS (SELECT items, count(*) AS freq FROM s GROUP BY items)
SELECT items, freq, freq / n AS support,
       CAST(row_number() OVER (ORDER BY freq DESC, array_to_string(items, ',')) AS INTEGER) AS rank
FROM f, n WHERE freq >= 0.3 * n
"""

PERSONALITY_RULES_SQL = f"""
WITH b AS ({_BASKETS_SQL}), n AS (SELECT count(*) AS n FROM b),
single AS (SELECT item, count(*) AS freq FROM (SELECT mood AS item FROM b UNION ALL
                                               SELECT vert FROM b) GROUP BY item),
pair AS (SELECT mood, vert, count(*) AS freq FROM b GROUP BY mood, vert),
r AS (SELECT [p.mood] AS antecedent, p.vert AS consequent, p.freq / a.freq AS confidence,
             p.freq / a.freq / (c.freq / n) AS lift, p.freq / n AS support
      FROM pair p, n, single a, single c
      WHERE a.item = p.mood AND c.item = p.vert AND p.freq >= 0.3 * n AND a.freq >= 0.3 * n
        AND c.freq >= 0.3 * n
      UNION ALL
      SELECT [p.vert], p.mood, p.freq / a.freq, p.freq / a.freq / (c.freq / n), p.freq / n
      FROM pair p, n, single a, single c
      WHERE a.item = p.vert AND c.item = p.mood AND p.freq >= 0.3 * n AND a.freq >= 0.3 * n
        AND c.freq >= 0.3 * n)
SELECT * FROM r WHERE confidence >= 0.1
"""
