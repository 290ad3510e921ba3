"""Customers and their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.quantiles import score_in_parts
from tabwright.session import work_path
from tabwright.sources import read_table
from tabwright.sources.tables import keep_by_key


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they ordered.

    Orders shrink to one row per customer before they meet the customers, of whom all are kept.
    """
    price = F.when(~F.isnan("o_totalprice"), F.col("o_totalprice"))
    per = read_table(spark, base_dir, "orders").groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.round(price, 2).try_cast("decimal(28,2)")).alias("spend"),
        F.max(F.to_date("o_orderdate")).alias("last_order"))
    customers = read_table(spark, base_dir, "customer").select("c_custkey")
    path = work_path(spark, "customer_orders")
    (per.join(customers, F.col("o_custkey") == F.col("c_custkey"), "right")
     .select("c_custkey", F.coalesce("orders", F.lit(0)).alias("orders"), "spend", "last_order").write.parquet(path))
    found = spark.read.parquet(path).withColumns({
        "r": F.unix_date("last_order"), "f": F.when(F.col("orders") > 0, F.col("orders")), "m": F.col("spend").cast("double")})
    scores = score_in_parts(found, ["r", "f", "m"])
    return found.select("c_custkey", "orders", F.col("spend").cast("decimal(38,2)").alias("spend"), "last_order",
                        *[score.alias(f"{c}_score") for c, score in scores.items()])


CUSTOMER_RFM_SCORES_SQL = """
WITH o AS (
  SELECT o_custkey, count(*) AS orders, max(o_orderdate)::DATE AS last_order,
         sum(CASE WHEN NOT isnan(o_totalprice) THEN round(o_totalprice, 2)::DECIMAL(28,2) END)::DECIMAL(38,2) AS spend
  FROM orders GROUP BY 1),
c AS (SELECT c_custkey, coalesce(orders, 0) AS orders, spend, last_order FROM customer LEFT JOIN o ON o_custkey = c_custkey)
SELECT *,
  CASE WHEN last_order IS NOT NULL THEN ceil(round(5 * cume_dist() OVER (PARTITION BY last_order IS NULL ORDER BY last_order), 9))::INTEGER END AS r_score,
  CASE WHEN orders > 0 THEN ceil(round(5 * cume_dist() OVER (PARTITION BY orders = 0 ORDER BY orders), 9))::INTEGER END AS f_score,
  CASE WHEN spend IS NOT NULL THEN ceil(round(5 * cume_dist() OVER (PARTITION BY spend IS NULL ORDER BY spend), 9))::INTEGER END AS m_score
FROM c
"""


def lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with its number of lines and their value; orders without lines are kept.

    ``lines`` is stored by order, so its rows stay where they are: only orders are shuffled.
    """
    per = lines.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("value"))
    return per.join(orders.select("o_orderkey", "o_orderstatus"), F.col("l_orderkey") == F.col("o_orderkey"), "right").select(
        "o_orderkey", "o_orderstatus", F.coalesce("lines", F.lit(0)).alias("lines"), "value")


def order_line_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check orders against their lines: per order the number of lines and their discounted value."""
    lines = read_table(spark, base_dir, "lineitem").select("l_orderkey", "l_extendedprice", "l_discount")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return lines_with_orders(keep_by_key(lines, "l_orderkey", buckets, "lines"), read_table(spark, base_dir, "orders"))


ORDER_LINE_VALUES_SQL = """
WITH l AS (
  SELECT l_orderkey, count(*) AS lines, sum(l_extendedprice * (1 - l_discount)) AS value
  FROM lineitem GROUP BY 1)
SELECT o_orderkey, o_orderstatus, coalesce(lines, 0) AS lines, value FROM orders LEFT JOIN l ON l_orderkey = o_orderkey
"""
