"""Reading delivered text files with declared schemas, quarantining rows that fail validation.

Every reader declares its schema, so no inference pass runs over the input, and reads in
PERMISSIVE mode: a field that does not parse becomes NULL and the row is judged by the
validation rules, never silently dropped. Accepted and quarantined rows together are the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.parsing import text_to_int

#: Text as delivered: a missing field is NULL and a quoted empty one is empty, which Spark tells apart
#: only if NULL has a text of its own; spaces at the edges stay.
AS_DELIVERED = {"header": True, "nullValue": "\\N", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: The same for writing, where NULL becomes a missing field.
FOR_DELIVERY = AS_DELIVERED | {"nullValue": ""}

LISTING_GROUPS = ["Northside", "Harbor", "Old Town", "Eastfield", "Riverbend"]
ROOM_TYPES = ["Entire home/apt", "Private room", "Shared room"]

LISTINGS_CSV_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("host_id", T.LongType()), T.StructField("host_name", T.StringType()),
    T.StructField("neighbourhood_group", T.StringType()),
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("room_type", T.StringType()), T.StructField("price", T.StringType()),
    T.StructField("minimum_nights", T.StringType()),
    T.StructField("number_of_reviews", T.StringType()),
    T.StructField("last_review", T.StringType()),
    T.StructField("reviews_per_month", T.DoubleType()),
    T.StructField("availability_365", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

QUIZ_ITEMS = [f"{trait}{i}" for trait in ("EXT", "EST", "AGR", "CSN", "OPN") for i in range(1, 11)]
QUIZ_TSV_SCHEMA = T.StructType(
    [T.StructField("respondent_id", T.LongType()), T.StructField("dateload", T.TimestampNTZType()),
     T.StructField("country", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in QUIZ_ITEMS])

RECIPES_JSON_SCHEMA = T.StructType([
    T.StructField("recipe_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("ingredients", T.ArrayType(T.StringType())),
    T.StructField("method", T.ArrayType(T.StringType())),
])


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV of listings read with the declared schema; the header is never data.

    Quoted names may hold line breaks, so files are read whole (``multiLine``); parallelism
    comes from the number of delivered files, which producers should keep moderate in size.
    """
    return (spark.read.schema(LISTINGS_CSV_SCHEMA).options(**AS_DELIVERED)
            .option("mode", "PERMISSIVE").option("multiLine", True)
            .csv(path))


def type_listings(raw: DataFrame) -> DataFrame:
    """Typed listing columns and an ``_ok`` flag for rows that pass validation."""
    last = F.col("last_review")
    typed = raw.select(
        "listing_id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
        "latitude", "longitude", "room_type", text_to_int("price").alias("price"),
        text_to_int("minimum_nights").alias("minimum_nights"),
        text_to_int("number_of_reviews").alias("number_of_reviews"),
        F.when(last.rlike(r"^\d{4}-\d{2}-\d{2}$"), last.try_cast("date")).alias("last_review"),
        "reviews_per_month", text_to_int("availability_365").alias("availability_365"),
        "scraped_at")
    ok = (F.coalesce(F.col("neighbourhood_group").isin(*LISTING_GROUPS), F.lit(False))
          & F.coalesce(F.col("room_type").isin(*ROOM_TYPES), F.lit(False))
          & F.col("price").isNotNull())
    return typed.withColumn("_ok", ok)


def ingest_listings_csv(spark: SparkSession, csv_path: str, out_path: str,
                        quarantine_path: str) -> dict[str, int]:
    """Type and validate delivered listings; write accepted rows as Parquet and the rest to a
    quarantine folder (as delivered text). Returns input, accepted and quarantined counts."""
    typed = type_listings(read_listings_csv(spark, csv_path))
    typed.where("_ok").drop("_ok").write.mode("overwrite").parquet(out_path)
    bad_ids = typed.where(~F.col("_ok")).drop("_ok")
    bad_ids.write.mode("overwrite").parquet(quarantine_path)
    counts = {"input": read_listings_csv(spark, csv_path).count(), "accepted": spark.read.parquet(out_path).count(),
              "quarantined": spark.read.parquet(quarantine_path).count()}
    return counts


def read_quiz_tsv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(QUIZ_TSV_SCHEMA).option("header", True).option("sep", "\t")
            .option("mode", "PERMISSIVE").csv(path))


def ingest_quiz_tsv(spark: SparkSession, tsv_path: str, out_path: str,
                    quarantine_path: str) -> DataFrame:
    """Validate answer codes (0 skipped, 1 to 5 answered); respondents with any other value,
    NULL or text go to quarantine. Kept rows, all items included, are written as Parquet.
    Returns per kept respondent: id, load time, country (NONE as NULL), answered, skipped."""
    raw = read_quiz_tsv(spark, tsv_path)
    valid = F.lit(True)
    answered = F.lit(0)
    skipped = F.lit(0)
    for c in QUIZ_ITEMS:
        x = F.col(c)
        valid = valid & F.coalesce(x.between(0, 5), F.lit(False))
        answered = answered + F.when(x.between(1, 5), 1).otherwise(0)
        skipped = skipped + F.when(x == 0, 1).otherwise(0)
    checked = raw.withColumn("_ok", valid)
    checked.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(quarantine_path)
    kept = checked.where("_ok").drop("_ok").withColumn(
        "country", F.when(F.col("country") != "NONE", F.col("country")))
    kept.write.mode("overwrite").parquet(out_path)
    stored = spark.read.parquet(out_path)
    return stored.select("respondent_id", "dateload", "country", answered.cast("int").alias("answered"),
                         skipped.cast("int").alias("skipped"))


def read_recipes_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines of recipes through the declared schema (missing fields are NULL)."""
    return spark.read.schema(RECIPES_JSON_SCHEMA).option("mode", "PERMISSIVE").json(path)


def recipe_list_sizes(recipes: DataFrame) -> DataFrame:
    """Per recipe: id, name, author, ingredient and step counts, and whether it has a description."""
    def n(c):
        return F.when(F.col(c).isNotNull(), F.size(c)).cast("int")
    has = F.coalesce(F.trim("description") != "", F.lit(False))
    return recipes.select("recipe_id", "name", "author", n("ingredients").alias("n_ingredients"),
                          n("method").alias("n_steps"), has.alias("has_description"))


def load_csv_folder(spark: SparkSession, folder: str, shared: bool = False) -> dict[str, DataFrame]:
    """Every ``*.csv`` file in ``folder`` as a table named after the file, all columns as text
    (codes keep leading zeros), each registered as a temporary view of that name; with
    ``shared`` the views go to ``global_temp`` and are visible to every session of the
    application.

    Files are discovered with the ``binaryFile`` source selecting only paths, so file contents
    are not read during discovery.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
               .load(folder).select("path"))
    tables = {}
    for row in listing.collect():
        path = row["path"]
        name = path.rstrip("/").rsplit("/", 1)[-1][: -len(".csv")]
        df = spark.read.options(**AS_DELIVERED).option("inferSchema", False).csv(path)
        if shared:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
        tables[name] = df
    return tables


def catalog_summary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per loaded table: rows, columns and rows whose subject or room code starts with 0."""
    from functools import reduce
    parts = []
    for name, df in sorted(tables.items()):
        codes = [c for c in ("subject_code", "room_code") if c in df.columns]
        zero = F.lit(None).cast("bigint")
        if codes:
            cond = F.lit(False)
            for c in codes:
                cond = cond | F.coalesce(F.col(c).startswith("0"), F.lit(False))
            zero = F.count_if(cond)
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.count(F.lit(1)).alias("row_count"),
                            F.lit(len(df.columns)).alias("column_count"),
                            zero.alias("zero_led")))
    return reduce(DataFrame.unionByName, parts)
