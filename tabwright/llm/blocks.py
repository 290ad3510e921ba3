"""Documents in blocks, and questions that blocks put to a table of 64-bit keys.

A question such as "does this passage occur elsewhere?" needs every other document. Instead of a row
per passage, each block of documents sends its sorted distinct keys to shards, one binary value per
shard; a shard sees all blocks' keys of one range of values and answers each block. There are four
times as many blocks as shards, because every block sends a value to every shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUESTIONS = "block long, shard long, keys binary, count long, vals binary"


def in_blocks(packed: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Add ``block`` to rows with ``id`` and ``text``: about ``size`` bytes of text in each, in smaller
    blocks if there were fewer than two for each shuffle partition. Also returns their number."""
    total = packed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(math.ceil(total / size), 2 * parts)
    return packed.select(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).alias("block"), "*"), blocks


def shrink(values: np.ndarray) -> bytes:
    """Whole numbers as one byte each, followed by those that need more; or as eight bytes each if many do."""
    values = values.ravel()
    large = (values < -128) | (values >= 127)
    if 2 * large.sum() > len(values):
        return b"\x08" + values.astype("<i8").tobytes()
    return b"\x01" + np.where(large, 127, values).astype("i1").tobytes() + values[large].astype("<i8").tobytes()


def stretch(data: bytes, count: int) -> np.ndarray:
    """Undo ``shrink`` for ``count`` numbers."""
    if data[0] == 8:
        return np.frombuffer(data, "<i8", offset=1).astype(np.int64)
    values = np.frombuffer(data, "i1", count, offset=1).astype(np.int64)
    values[values == 127] = np.frombuffer(data, "<i8", offset=1 + count)
    return values


def lay(keys: np.ndarray) -> bytes:
    """Keys as all first bytes, all second bytes and so on, which compresses well when they ascend."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def lift(data: bytes) -> np.ndarray:
    """Undo ``lay``."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def ask(block: int, keys: np.ndarray, vals: np.ndarray, shards: int) -> pa.Table:
    """The questions of one block: ascending ``keys``, and ``vals`` with a row of longs per key."""
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    full = [s for s in range(shards) if cuts[s] < cuts[s + 1]]
    return pa.table({
        "block": pa.array([block] * len(full), pa.int64()), "shard": pa.array(full, pa.int64()),
        "keys": pa.array([lay(keys[cuts[s]:cuts[s + 1]]) for s in full], pa.binary()),
        "count": pa.array([cuts[s + 1] - cuts[s] for s in full], pa.int64()),
        "vals": pa.array([shrink(vals[cuts[s]:cuts[s + 1]]) for s in full], pa.binary())})


def answer(questions: DataFrame, rule: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple],
           width: int = 1, with_keys: bool = True) -> DataFrame:
    """Let each shard answer all blocks; returns rows of the same form, with the keys answered if asked.

    Questions have ``width`` values each, answers have one.

    ``rule(groups, starts, vals)`` gets the questions ordered by key: each one's key number, the first
    position of each key, and the values; it returns which questions to answer, and the answers.
    """
    def run(table: pa.Table) -> pa.Table:
        keys = [lift(x.as_py()) for x in table["keys"]]
        vals = np.concatenate([stretch(x.as_py(), width * len(k)).reshape(len(k), width) for k, x in zip(keys, table["vals"])])
        ends, keys = np.cumsum([len(k) for k in keys]), np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
        told, found = rule(np.cumsum(new) - 1, np.flatnonzero(new), vals[order])
        back = np.empty(len(keys), np.int64)
        back[order] = np.where(told, np.cumsum(told) - 1, -1)
        rows = [part[part >= 0] for part in np.split(back, ends[:-1])]
        asked = [k[b >= 0] for k, b in zip(np.split(keys, ends[:-1]), np.split(back, ends[:-1]))]
        return pa.table({"block": table["block"], "shard": table["shard"],
                         "keys": pa.array([lay(k) if with_keys else b"" for k in asked], pa.binary()),
                         "count": pa.array([len(k) for k in asked], pa.int64()),
                         "vals": pa.array([shrink(found[r]) for r in rows], pa.binary())})

    return questions.groupBy("shard").applyInArrow(run, QUESTIONS)


def totals_by_key(groups: np.ndarray, starts: np.ndarray, vals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A rule for ``answer``: all blocks' counts of a key, summed."""
    return np.ones(len(groups), bool), np.add.reduceat(vals[:, 0], starts)[groups]


def read_answers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys in ascending order and their values, from the answers of all shards to one block."""
    rows = table.sort_by("shard").select(["keys", "count", "vals"]).to_pylist()
    return (np.concatenate([np.zeros(0, np.uint64), *(lift(r["keys"]) for r in rows)]),
            np.concatenate([np.zeros(0, np.int64), *(stretch(r["vals"], r["count"]) for r in rows)]))
