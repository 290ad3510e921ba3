"""Deliveries whose fields and columns change over time, read without a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines as one column ``line`` that keeps every field as delivered, whatever its form.

    Each value carries its own type (Spark's VARIANT), so no pass infers a schema, and a form that
    occurs in a single line is kept like any other.
    """
    return spark.read.option("singleVariantColumn", "line").json(path)


def field_report(lines: DataFrame) -> DataFrame:
    """``field``, ``kind`` and ``lines``: every top-level field, each kind of value, and how many lines hold it."""
    fields = lines.lateralJoin(lines.sparkSession.tvf.variant_explode(F.col("line").outer()))
    return (fields.select(F.col("key").alias("field"), F.schema_of_variant("value").alias("kind"))
            .groupBy("field", "kind").agg(F.count(F.lit(1)).alias("lines")))


def text_of(value: Column, inner: str) -> Column:
    """The text of a value that is a text itself or an object which holds it in its field ``inner``."""
    return F.coalesce(F.try_variant_get(value, f"$.{inner}", "string"), F.try_variant_get(value, "$", "string"))


def read_folders(spark: SparkSession, folders: Sequence[str], expected: T.StructType | None = None) -> DataFrame:
    """A list of Parquet folders as one table with the columns of all of them, and ``folder``.

    A column that a folder lacks is NULL in its rows. ``folder`` is the name of a row's folder, without
    ``<name>=`` before it. Columns of ``expected`` exist even if no folder has them.
    """
    merged = spark.read.option("mergeSchema", True).parquet(*folders)
    merged = merged.withColumn("folder", F.regexp_extract("_metadata.file_path", r"/(?:[^/=]+=)?([^/]+)/[^/]+$", 1))
    if expected is None:
        return merged
    return spark.createDataFrame([], expected).unionByName(merged, allowMissingColumns=True)
