"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, base_dir)``, where ``docs`` is what the
step before kept, and all but the last return rows of the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.exact_dedup import drop_exact_copies
from tabwright.llm.frames import save
from tabwright.llm.jobs import held_out, tokenizer_file
from tabwright.llm.packing import WORDS, pack_documents
from tabwright.llm.quality import features, learn_quality
from tabwright.llm.repeats import remove_repeats
from tabwright.llm.simhash import drop_near_copies
from tabwright.sources import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are likelier than not to be junk, by the labels given for some of them."""
    featured = save(docs.where(~held_out(5, 0)).select("doc_id", features("text").alias("features")), "features")
    model = learn_quality(featured, read_table(spark, base_dir, "labels"))
    return docs.where(model.column(features(F.col("text"))) >= 0.3)


def drop_equal(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of all documents whose texts are equal but for the case of A to Z."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    return remove_repeats(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file(WORDS))


STAGES = [("quality classifier", keep_good), ("exact dedup", drop_equal), ("simhash near-dedup", drop_similar),
          ("substring dedup", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written before the next reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
