"""Exact duplicates found by comparing recipes of content-defined chunks."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.frames import save

#: A chunk ends where its text says so: at the first full stop or line end after 1,024 characters
#: (or after 8,192 characters without one).
CHUNKS = r"(?s).{1024}[^.\n]{0,7168}.?|.+"


def fold_case(text: Column) -> Column:
    """Lower-case A to Z and no other letter; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _recipes(docs: DataFrame, key: str, text: str, seed: int) -> DataFrame:
    """Per row its key, its text's digest, and number and digest of each of its chunks in order."""
    chunks = F.regexp_extract_all("folded", F.lit(CHUNKS), F.lit(0))
    return docs.select(F.col(f"`{key}`").alias("id"), fold_case(F.col(f"`{text}`")).alias("folded")).select(
        "id", F.sha2("folded", 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.struct(
            F.xxhash64(F.lit(seed), c).alias("a"), F.xxhash64(c, F.lit(seed)).alias("b"),
            F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks"))


def _ambiguous(recipes: DataFrame) -> bool:
    """Whether two chunks with different digests share an identifier."""
    chunks = recipes.select(F.inline("chunks")).distinct()
    return not chunks.groupBy("a", "b").count().where("count > 1").isEmpty()


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group rows whose texts are equal apart from the case of A to Z; one key of each group stays.

    Returns a row per input row: ``key``, ``keep_id`` (the group's largest key, which stays),
    ``group_size`` (rows), ``kept`` and ``text_sha256`` (of the case-folded text in UTF-8).

    A text is cut into chunks at places that its content defines, each distinct chunk gets a
    128-bit identifier, and texts are equal when their ordered lists of identifiers are. The
    identifiers are verified against the digests of all chunks first: were two different chunks to
    share one, all would be drawn anew. Texts are read once and never shuffled. Groups are counted
    map-side and joined back, which adaptive execution can split, so that a text which fills a third
    of the table isn't a single task's work.

    Null texts count as empty, and empty texts are equal. Repeated rows all count, and all rows
    with the group's largest key stay. A null key never wins against another; in a group of null
    keys only, every row stays. An empty table gives an empty result; other columns are ignored.
    """
    seed = 0
    while _ambiguous(recipes := save(_recipes(docs, key, text, seed), "recipes")):
        seed += 1
    rows = recipes.select("id", "text_sha256", F.flatten(
        F.transform("chunks", lambda c: F.array(c["a"], c["b"]))).alias("recipe"))
    groups = rows.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        F.col("id").alias(key), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that ``exact_copies`` doesn't keep."""
    gone = exact_copies(docs, key, text).where("NOT kept").select(F.col(key).alias("_id"), "text_sha256").distinct()
    digest = F.sha2(fold_case(docs[f"`{text}`"]), 256)
    return docs.join(gone, docs[f"`{key}`"].eqNullSafe(gone["_id"]) & (digest == gone["text_sha256"]), "left_anti")
