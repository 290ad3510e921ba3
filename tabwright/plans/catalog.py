"""Whole-table profiles across the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.sources import read_table

RAW_TABLES = ["trending", "tweets", "listings", "restaurants", "job_ads", "mixes",
              "card_accounts", "recipes", "quiz_answers", "sections", "instructors", "teachings"]

# Learning tables checked for negative inputs, with the id and label columns left out.
LEARNING_TABLES = {"card_accounts": ["cust_id"], "mixes": ["mix_id", "csMPa"],
                   "job_ads": ["job_id", "fraudulent"]}
_INPUT_TYPES = (T.IntegerType, T.LongType, T.DoubleType)


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per table and column: position, SQL type name, table rows and column count.

    Row counts of all tables come from one job (a union of per-table counts, answered from
    Parquet footers); names and types come from the schemas.
    """
    tables = {t: read_table(spark, base_dir, t) for t in RAW_TABLES}
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n")
        for t, df in tables.items()]).collect()
    rows_of = {r["t"]: r["n"] for r in counts}
    rows = []
    for t, df in tables.items():
        fields = df.schema.fields
        for i, f in enumerate(fields, start=1):
            rows.append((t, f.name, i, f.dataType.simpleString(), rows_of[t], len(fields)))
    return spark.createDataFrame(rows, "table_name string, column_name string, column_position int, "
                                       "data_type string, table_rows bigint, table_columns int")


def negative_value_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest value over each learning table's numeric inputs and the column holding it."""
    parts = []
    for t, excluded in LEARNING_TABLES.items():
        df = read_table(spark, base_dir, t)
        cols = [f.name for f in df.schema.fields
                if isinstance(f.dataType, _INPUT_TYPES) and f.name not in excluded]
        mins = F.array(*[F.struct(F.min(F.col(c).cast("double")).alias("v"),
                                  F.lit(i).alias("pos"), F.lit(c).alias("name"))
                         for i, c in enumerate(cols)])
        best = F.array_min(F.filter(mins, lambda s: s["v"].isNotNull()))
        parts.append(df.agg(best.alias("b")).select(
            F.lit(t).alias("table_name"), F.col("b.v").alias("min_value"),
            F.col("b.name").alias("min_column")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("non_negative", F.col("min_value") >= 0)


NEGATIVE_VALUE_CHECK_SQL = """
WITH c AS (
  SELECT 'card_accounts' AS table_name, unnest([
    {'v': min(balance)::DOUBLE, 'p': 0, 'n': 'balance'},
    {'v': min(balance_frequency)::DOUBLE, 'p': 1, 'n': 'balance_frequency'},
    {'v': min(purchases)::DOUBLE, 'p': 2, 'n': 'purchases'},
    {'v': min(oneoff_purchases)::DOUBLE, 'p': 3, 'n': 'oneoff_purchases'},
    {'v': min(installments_purchases)::DOUBLE, 'p': 4, 'n': 'installments_purchases'},
    {'v': min(cash_advance)::DOUBLE, 'p': 5, 'n': 'cash_advance'},
    {'v': min(purchases_frequency)::DOUBLE, 'p': 6, 'n': 'purchases_frequency'},
    {'v': min(oneoff_purchases_frequency)::DOUBLE, 'p': 7, 'n': 'oneoff_purchases_frequency'},
    {'v': min(purchases_installments_frequency)::DOUBLE, 'p': 8, 'n': 'purchases_installments_frequency'},
    {'v': min(cash_advance_frequency)::DOUBLE, 'p': 9, 'n': 'cash_advance_frequency'},
    {'v': min(cash_advance_trx)::DOUBLE, 'p': 10, 'n': 'cash_advance_trx'},
    {'v': min(purchases_trx)::DOUBLE, 'p': 11, 'n': 'purchases_trx'},
    {'v': min(credit_limit)::DOUBLE, 'p': 12, 'n': 'credit_limit'},
    {'v': min(payments)::DOUBLE, 'p': 13, 'n': 'payments'},
    {'v': min(minimum_payments)::DOUBLE, 'p': 14, 'n': 'minimum_payments'},
    {'v': min(prc_full_payment)::DOUBLE, 'p': 15, 'n': 'prc_full_payment'},
    {'v': min(tenure)::DOUBLE, 'p': 16, 'n': 'tenure'}]) AS s FROM card_accounts
  UNION ALL
  SELECT 'mixes', unnest([
    {'v': min(cement)::DOUBLE, 'p': 0, 'n': 'cement'}, {'v': min(slag)::DOUBLE, 'p': 1, 'n': 'slag'},
    {'v': min(flyash)::DOUBLE, 'p': 2, 'n': 'flyash'}, {'v': min(water)::DOUBLE, 'p': 3, 'n': 'water'},
    {'v': min(superplasticizer)::DOUBLE, 'p': 4, 'n': 'superplasticizer'},
    {'v': min(coarseaggregate)::DOUBLE, 'p': 5, 'n': 'coarseaggregate'},
    {'v': min(fineaggregate)::DOUBLE, 'p': 6, 'n': 'fineaggregate'},
    {'v': min(age)::DOUBLE, 'p': 7, 'n': 'age'}]) FROM mixes
  UNION ALL
  SELECT 'job_ads', unnest([
    {'v': min(telecommuting)::DOUBLE, 'p': 0, 'n': 'telecommuting'},
    {'v': min(has_company_logo)::DOUBLE, 'p': 1, 'n': 'has_company_logo'},
    {'v': min(has_questions)::DOUBLE, 'p': 2, 'n': 'has_questions'}]) FROM job_ads),
r AS (SELECT table_name, s.v AS v, s.n AS n,
             row_number() OVER (PARTITION BY table_name ORDER BY s.v, s.p) AS rn
      FROM c WHERE s.v IS NOT NULL)
SELECT table_name, v AS min_value, n AS min_column, v >= 0 AS non_negative FROM r WHERE rn = 1
"""
