"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.session import work_path


def save(df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` once to the cluster's shared work folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id`` and ``text`` (null: empty), with all other columns in the struct ``rest``.

    Names inside ``rest`` cannot clash with the columns that an operator adds.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (key, text)]
    return docs.select(F.col(f"`{key}`").alias("id"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                       F.struct(F.lit(0).alias("_"), *rest).alias("rest"))


def unpack(df: DataFrame, docs: DataFrame, key: str, text: str, added: Iterable[str]) -> DataFrame:
    """Undo ``pack`` and append the columns ``added``; they replace input columns of their name."""
    added = list(added)
    names = {key: F.col("id"), text: F.col("text")}
    old = [names.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns if c not in added]
    return df.select(*old, *added)


def small_batches(batches: Iterable[pa.RecordBatch], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that none holds much more than ``limit`` bytes (one row at least)."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * limit / max(batch.get_total_buffer_size(), limit)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def even_batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Join and cut Arrow batches to about ``size`` bytes each; only the last may be much smaller."""
    held, held_bytes = [], 0
    for batch in small_batches(batches, size):
        held, held_bytes = [*held, batch], held_bytes + batch.nbytes
        if held_bytes >= size * 3 // 4:
            yield pa.concat_batches(held)
            held, held_bytes = [], 0
    if held:
        yield pa.concat_batches(held)
