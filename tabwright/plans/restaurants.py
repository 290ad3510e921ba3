"""Restaurant directory rows, one per restaurant and listing category, with many gaps."""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.parsing import text_to_double
from tabwright.learning import patterns
from tabwright.operators.profile import drop_impact, missing_profile
from tabwright.operators.similar_sets import similar_sets
from tabwright.sources import read_table

COLUMNS = ["url", "name", "online_order", "book_table", "rate", "votes", "phone", "location",
           "rest_type", "dish_liked", "cuisines", "approx_cost", "reviews_list", "listed_in_type",
           "listed_in_city"]
REQUIRED = ["rate", "approx_cost", "cuisines"]
MIN_FILLED = 12


def rating(c: str = "rate"):
    """The number before the first ``/`` of a rating such as ``4.1 /5``; NEW, - and junk are NULL."""
    return text_to_double(F.substring_index(F.col(c), "/", 1))


def cost_for_two(c: str = "approx_cost"):
    """Cost text with thousands commas, such as ``1,200``, as int; else NULL."""
    return F.trim(F.regexp_replace(F.col(c), ",", "")).try_cast("int")


RATING_SQL = "TRY_CAST(TRY_CAST(trim(split_part(rate, '/', 1)) AS DECIMAL(38,9)) AS DOUBLE)"
COST_SQL = "TRY_CAST(trim(replace(approx_cost, ',', '')) AS INTEGER)"


def restaurant_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count and percent for each column with at least one NULL; one aggregate pass."""
    r = read_table(spark, base_dir, "restaurants")
    prof = missing_profile(r, nan_is_missing=False, only_missing=True)
    return prof.select("column_name", F.col("n_missing").alias("n_null"),
                       F.col("pct_missing").alias("pct_null"))


RESTAURANT_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null, "
    f"round(100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*), 2) AS pct_null "
    f"FROM restaurants HAVING n_null > 0" for c in COLUMNS)


def restaurant_drop_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept and lost under the any, all, thresh_12 and subset drop policies, in one pass."""
    r = read_table(spark, base_dir, "restaurants")
    return drop_impact(r, COLUMNS, MIN_FILLED, REQUIRED)


_FILLED_SQL = " + ".join(f"(\"{c}\" IS NOT NULL)::INT" for c in COLUMNS)

RESTAURANT_DROP_IMPACT_SQL = f"""
WITH f AS (SELECT {_FILLED_SQL} AS filled,
                  rate IS NOT NULL AND approx_cost IS NOT NULL AND cuisines IS NOT NULL AS ok
           FROM restaurants),
k AS (SELECT 'any' AS policy, count(*) FILTER (WHERE filled = 15) AS kept, count(*) AS n FROM f
      UNION ALL SELECT 'all', count(*) FILTER (WHERE filled > 0), count(*) FROM f
      UNION ALL SELECT 'thresh_12', count(*) FILTER (WHERE filled >= 12), count(*) FROM f
      UNION ALL SELECT 'subset', count(*) FILTER (WHERE ok), count(*) FROM f)
SELECT policy, kept, n - kept AS lost, CASE WHEN n > 0 THEN (n - kept) / n ELSE 0 END AS lost_share
FROM k
"""


def restaurant_rating_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rating and cost, a NEW flag and a cuisine list (Unknown when missing), per row."""
    r = read_table(spark, base_dir, "restaurants")
    pieces = F.filter(F.transform(F.split("cuisines", ","), lambda x: F.trim(x)),
                      lambda x: x != F.lit(""))
    cuisines = F.when(F.col("cuisines").isNull(), F.array(F.lit("Unknown"))).otherwise(pieces)
    return r.select("url", "listed_in_type", rating().alias("rating"),
                    F.coalesce(F.trim("rate") == "NEW", F.lit(False)).alias("is_new"),
                    cost_for_two().alias("cost_for_two"), "votes",
                    cuisines.alias("cuisine_list"))


RESTAURANT_RATING_CLEAN_SQL = f"""
SELECT url, listed_in_type, {RATING_SQL} AS rating, coalesce(trim(rate) = 'NEW', false) AS is_new,
       {COST_SQL} AS cost_for_two, votes,
       CASE WHEN cuisines IS NULL THEN ['Unknown']
            ELSE [y FOR y IN [trim(x) FOR x IN string_split(cuisines, ',')] IF y <> ''] END
         AS cuisine_list
FROM restaurants
"""


def restaurant_usable_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with rating, cost and cuisines present and at least 12 of 15 fields filled."""
    r = read_table(spark, base_dir, "restaurants")
    kept = r.na.drop(subset=REQUIRED).na.drop(thresh=MIN_FILLED, subset=COLUMNS)
    return kept.select("url", "name", "rate", "approx_cost", "cuisines", "rest_type",
                       "listed_in_city")


RESTAURANT_USABLE_ROWS_SQL = f"""
SELECT url, name, rate, approx_cost, cuisines, rest_type, listed_in_city FROM restaurants
WHERE rate IS NOT NULL AND approx_cost IS NOT NULL AND cuisines IS NOT NULL
  AND {_FILLED_SQL} >= 12
"""


def city_cost_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing city: entries, priced entries, mean cost for two and the mean as text."""
    r = read_table(spark, base_dir, "restaurants").select("listed_in_city",
                                                          cost_for_two().alias("cost"))
    per = r.groupBy("listed_in_city").agg(F.count(F.lit(1)).alias("entries"),
                                          F.count("cost").alias("priced"),
                                          F.avg("cost").alias("mean_cost"))
    return per.withColumn("mean_cost_text", F.format_number("mean_cost", 2))


CITY_COST_REPORT_SQL = f"""
WITH r AS (SELECT listed_in_city, {COST_SQL} AS cost FROM restaurants),
p AS (SELECT listed_in_city, count(*) AS entries, count(cost) AS priced, avg(cost) AS mean_cost
      FROM r GROUP BY listed_in_city)
SELECT *, CASE WHEN mean_cost IS NOT NULL THEN format('{{:,.2f}}', mean_cost) END AS mean_cost_text
FROM p
"""

# One SQL stage over a placeholder table, reusable on any table with these columns.
ONLINE_CITY_STAGE = """
SELECT listed_in_city, count(*) AS entries, count(DISTINCT url) AS restaurants,
       avg(votes) AS mean_votes, max(votes) AS max_votes
FROM __THIS__ WHERE online_order = 'Yes' GROUP BY listed_in_city
"""


def online_city_stage() -> SQLTransformer:
    """A pipeline stage: per city, online-ordering entries, restaurants and vote statistics."""
    return SQLTransformer(statement=ONLINE_CITY_STAGE)


def restaurant_city_sql_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reusable online-ordering SQL stage applied to the restaurant table."""
    return online_city_stage().transform(read_table(spark, base_dir, "restaurants"))


RESTAURANT_CITY_SQL_STAGE_SQL = ONLINE_CITY_STAGE.replace("__THIS__", "restaurants")


# ---------------------------------------------------------------- attribute baskets

def basket_items():
    """Distinct, code-point-sorted items of a restaurant row: type, cost band, rating band and
    online ordering, each present only when its source is usable."""
    cost, rate = cost_for_two(), rating()
    cost_band = (F.when(cost < 400, "cost=under 400").when(cost <= 800, "cost=400-800")
                 .when(cost > 800, "cost=800+"))
    rate_band = (F.when(rate < 3.5, "rating=under 3.5").when(rate <= 4.0, "rating=3.5-4.0")
                 .when(rate > 4.0, "rating=4.0+"))
    parts = F.array(F.concat(F.lit("type="), F.col("rest_type")), cost_band, rate_band,
                    F.concat(F.lit("online="), F.col("online_order")))
    return F.array_sort(F.array_distinct(F.array_compact(parts)))


def restaurant_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One basket of banded attributes per restaurant row."""
    r = read_table(spark, base_dir, "restaurants")
    return r.select("url", "listed_in_type", basket_items().alias("items"))


def _basket_model(spark, base_dir):
    b = restaurant_baskets(spark, base_dir).select("items").persist()
    return b, patterns.fit_fpgrowth(b, min_support=0.2, min_confidence=0.1)


def restaurant_basket_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Association rules among attribute bands: support at least 0.2, confidence at least 0.1."""
    _, model = _basket_model(spark, base_dir)
    return patterns.rules(model)


def restaurant_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each distinct basket, the consequents of matching rules that it lacks."""
    b, model = _basket_model(spark, base_dir)
    return patterns.recommend(model, b)


RESTAURANT_BASKETS_SQL = f"""
WITH r AS (SELECT url, listed_in_type, rest_type, online_order, {COST_SQL} AS cost,
                  {RATING_SQL} AS rt FROM restaurants)
SELECT url, listed_in_type, list_sort(list_distinct(list_filter([
  'type=' || rest_type,
  CASE WHEN cost < 400 THEN 'cost=under 400' WHEN cost <= 800 THEN 'cost=400-800'
       WHEN cost > 800 THEN 'cost=800+' END,
  CASE WHEN rt < 3.5 THEN 'rating=under 3.5' WHEN rt <= 4.0 THEN 'rating=3.5-4.0'
       WHEN rt > 4.0 THEN 'rating=4.0+' END,
  'online=' || online_order], lambda x: x IS NOT NULL))) AS items
FROM r
"""


# ---------------------------------------------------------------- cuisines

def restaurant_cuisine_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing city and cuisine (from the comma list, trimmed): entries, distinct
    restaurants, rated entries, mean rating and entries flagged as new."""
    r = read_table(spark, base_dir, "restaurants").where(F.col("cuisines").isNotNull())
    pieces = F.filter(F.transform(F.split("cuisines", ","), lambda x: F.trim(x)),
                      lambda x: x != F.lit(""))
    rows = r.select("listed_in_city", "url", rating().alias("rating"),
                    F.coalesce(F.trim("rate") == "NEW", F.lit(False)).alias("is_new"),
                    F.explode(F.array_distinct(pieces)).alias("cuisine"))
    return rows.groupBy("listed_in_city", "cuisine").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("url").alias("restaurants"),
        F.count("rating").alias("rated"), F.avg("rating").alias("mean_rating"),
        F.count_if("is_new").alias("new_entries"))


RESTAURANT_CUISINE_RATINGS_SQL = f"""
WITH r AS (SELECT listed_in_city, url, {RATING_SQL} AS rating,
                  coalesce(trim(rate) = 'NEW', false) AS is_new,
                  list_distinct([y FOR y IN [trim(x) FOR x IN string_split(cuisines, ',')] IF y <> ''])
                    AS cs
           FROM restaurants WHERE cuisines IS NOT NULL),
e AS (SELECT listed_in_city, url, rating, is_new, unnest(cs) AS cuisine FROM r)
SELECT listed_in_city, cuisine, count(*) AS entries, count(DISTINCT url) AS restaurants,
       count(rating) AS rated, avg(rating) AS mean_rating,
       count(*) FILTER (WHERE is_new) AS new_entries
FROM e GROUP BY listed_in_city, cuisine
"""


def listed(c: str):
    """The pieces of a comma-separated list, trimmed; empty ones are dropped."""
    return F.array_remove(F.transform(F.split(F.coalesce(F.col(c), F.lit("")), ","), lambda x: F.trim(x)), "")


def restaurant_city_rivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each restaurant's rivals: others in its city that share at least half of all cuisines of both.

    Restaurants with equal cuisines are counted together, and lists of cuisines are compared once for all
    cities. Per city and list, the two restaurants with most votes are enough to name a rival to each.
    """
    r = read_table(spark, base_dir, "restaurants").select("url", "listed_in_city", "votes", F.array_distinct(listed("cuisines")).alias("cuisines"))
    merged = r.groupBy("url").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("cuisines")))).alias("cuisines"), F.max("votes").alias("votes"))
    places = r.select("listed_in_city", "url").distinct().join(merged, "url")
    best = Window.partitionBy("listed_in_city", "cuisines").orderBy(F.desc("votes"), "url")
    first_two = places.withColumn("n", F.row_number().over(best)).where("n <= 2")
    totals = (places.groupBy("listed_in_city", "cuisines").agg(F.count(F.lit(1)).alias("restaurants"))
              .join(first_two.groupBy("listed_in_city", "cuisines").agg(F.collect_list(F.struct((-F.col("votes")).alias("order"), "url")).alias("top")),
                    ["listed_in_city", "cuisines"]))
    pairs = similar_sets(totals.select("cuisines").distinct(), 0.5)
    others = totals.withColumnRenamed("cuisines", "other")
    met = (totals.select("listed_in_city", "cuisines").join(pairs, "cuisines").join(others, ["listed_in_city", "other"])
           .groupBy("listed_in_city", "cuisines")
           .agg(F.sum("restaurants").alias("n"), F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, 2).alias("top")))
    rivals = F.filter("top", lambda x: x["url"] != F.col("url"))
    return places.join(met, ["listed_in_city", "cuisines"], "left").select(
        "listed_in_city", "url", F.size("cuisines").alias("n_cuisines"), F.coalesce(F.col("n") - 1, F.lit(0)).alias("rivals"),
        F.get(rivals, F.lit(0))["url"].alias("top_rival"))


RESTAURANT_CITY_RIVALS_SQL = """
WITH p AS (SELECT url, listed_in_city, votes, unnest(string_split(coalesce(cuisines, '') || ',', ',')) AS piece FROM restaurants),
u AS (SELECT url, max(votes) AS votes, coalesce(list(DISTINCT trim(piece)) FILTER (WHERE trim(piece) <> ''), []) AS cs FROM p GROUP BY url),
m AS (SELECT DISTINCT listed_in_city, url, u.votes, u.cs FROM restaurants r JOIN u USING (url)),
j AS (
  SELECT a.listed_in_city, a.url, count(*) AS rivals, first(b.url ORDER BY b.votes DESC, b.url) AS top_rival
  FROM m a JOIN m b ON a.listed_in_city = b.listed_in_city AND a.url <> b.url
   AND len(a.cs) > 0 AND 2 * len(list_intersect(a.cs, b.cs)) >= len(list_distinct(list_concat(a.cs, b.cs)))
  GROUP BY 1, 2)
SELECT listed_in_city, url, CAST(len(cs) AS INTEGER) AS n_cuisines, coalesce(rivals, 0) AS rivals, top_rival
FROM m LEFT JOIN j USING (listed_in_city, url)
"""

#: Readable by every session of the application, under ``global_temp``.
DISHES_VIEW = "liked_dishes"


def publish_dishes(restaurants: DataFrame) -> None:
    """Publish who is liked for which dish in which city as a view that all sessions share."""
    dishes = F.explode(F.transform(listed("dish_liked"), lambda x: F.lower(x))).alias("dish")
    restaurants.select("listed_in_city", "url", dishes).distinct().createOrReplaceGlobalTempView(DISHES_VIEW)


# Spark SQL over the shared view. Places are counted over the different numbers of restaurants.
DISH_POPULARITY_SPARK_SQL = f"""
WITH d AS (SELECT listed_in_city, dish, count(DISTINCT url) AS restaurants FROM global_temp.{DISHES_VIEW} GROUP BY ALL),
c AS (SELECT listed_in_city, count(DISTINCT url) AS total FROM global_temp.{DISHES_VIEW} GROUP BY ALL),
p AS (SELECT listed_in_city, restaurants, 1 + sum(count(*)) OVER (PARTITION BY listed_in_city ORDER BY restaurants DESC)
             - count(*) AS place FROM d GROUP BY listed_in_city, restaurants)
SELECT listed_in_city, dish, restaurants, restaurants / total AS share, CAST(place AS INT) AS place
FROM d JOIN c USING (listed_in_city) JOIN p USING (listed_in_city, restaurants)
"""


def dish_popularity_shared(spark: SparkSession, base_dir: str) -> DataFrame:
    """How popular each liked dish is per city, reported by a second session from a shared view."""
    publish_dishes(read_table(spark, base_dir, "restaurants"))
    return spark.newSession().sql(DISH_POPULARITY_SPARK_SQL)


DISH_POPULARITY_SHARED_SQL = """
WITH p AS (SELECT listed_in_city, url, lower(trim(unnest(string_split(dish_liked, ',')))) AS dish FROM restaurants),
d AS (SELECT DISTINCT * FROM p WHERE dish <> ''),
t AS (SELECT listed_in_city, count(DISTINCT url) AS total FROM d GROUP BY 1)
SELECT listed_in_city, dish, count(*) AS restaurants, count(*) / any_value(total) AS share,
       CAST(rank() OVER (PARTITION BY listed_in_city ORDER BY count(*) DESC) AS INTEGER) AS place
FROM d JOIN t USING (listed_in_city) GROUP BY listed_in_city, dish
"""
