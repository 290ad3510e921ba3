"""Passages that repeat an earlier document, found through anchors at difference-cover positions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabwright.llm.blocks import QUESTIONS, answer, ask, in_blocks, read_answers
from tabwright.llm.frames import pack, unpack
from tabwright.llm.words import hash_windows, hash_words, split_words

#: Perfect difference covers by period: every distance modulo the period lies between two elements.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Stands for "several documents" among document keys.
SEVERAL = np.iinfo(np.int64).min


class Passages:
    """Words of a block's documents, with each word's place in its document and hashes of windows."""

    def __init__(self, docs: pa.Table, window: int):
        self.words, self.at = split_words(docs["text"].combine_chunks())
        self.hashes, self.window = hash_words(self.words), window
        self.sizes = np.diff(self.at)
        self.place = np.arange(len(self.words)) - np.repeat(self.at[:-1], self.sizes)
        self.left = np.repeat(self.sizes, self.sizes) - self.place
        ids = pc.fill_null(docs["id"].combine_chunks().cast(pa.int64()), SEVERAL + 1).to_numpy()
        self.ids = np.repeat(ids, self.sizes)
        self.period = max(p for p in COVERS if p == 1 or p <= window * 2 // 3)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the cover that start a run of ``window - period + 1`` words, and its hash.

        Two equal windows at any places share an anchor at the same distance from their starts.
        """
        width = self.window - self.period + 1
        at = np.flatnonzero((self.left >= width) & np.isin(self.place % self.period, COVERS[self.period]))
        return at, hash_windows(self.hashes, width)[at]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.left >= self.window)
        return at, hash_windows(self.hashes, self.window)[at]


def _distinct(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending distinct keys with the smallest and the largest document of each."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[starts], *(f.reduceat(ids, starts) if len(keys) else ids for f in (np.minimum, np.maximum))


def _in_several(groups, starts, vals):
    low, high = (f.reduceat(vals[:, 0], starts) for f in (np.minimum, np.maximum))
    told = ((low != high) | (low == SEVERAL))[groups]
    return told, np.zeros(told.sum(), np.int64)


def _earlier(groups, starts, vals):
    first = np.minimum.reduceat(vals[:, 0], starts)[groups]
    told = first < vals[:, 1]
    return told, first[told]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50,
                   block_bytes: int = 4 << 20) -> DataFrame:
    """Remove passages of at least ``window`` words that also start in a document of a smaller key.

    Returns ``docs`` with the passages cut from ``text``, and ``n_words`` and ``n_removed`` (words
    before, words cut). A word goes if any window of ``window`` consecutive words that covers it
    occurs in a document of a smaller key; windows are judged on the input. Repeats within one
    document stay. Kept words of a changed text are joined by one space; other texts are unchanged.

    First, only anchors are compared: shorter windows at positions that belong to a difference cover
    modulo its period, a fifth of all positions. Any two equal windows contain one anchor at the same
    place. Only windows around an anchor that several documents share are then hashed in full and
    compared. Blocks of documents exchange distinct hashes, so a passage that a third of all documents
    share costs each block one hash. ``block_bytes`` of text are held in a task at once.

    Null texts come back as empty texts without words. A null key counts as smaller than any other.
    Rows of equal keys don't remove from each other. Keys must be whole numbers.
    """
    blocks, count = in_blocks(pack(docs, key, text), block_bytes)
    shards = max(1, count // 4)

    def anchors(table: pa.Table) -> pa.Table:
        passages = Passages(table, window)
        at, keys = passages.anchors()
        keys, low, high = _distinct(keys, passages.ids[at])
        return ask(table["block"][0].as_py(), keys, np.where(low == high, low, SEVERAL), shards)

    def windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        shared, _ = read_answers(shared)
        if not (len(shared) and len(table)):
            return ask(0, shared[:0], shared[:0], shards)
        passages = Passages(table, window)
        at, keys = passages.anchors()
        found = np.zeros(len(passages.words) + passages.period, np.int64)
        found[at[np.isin(keys, shared)]] = 1
        found = np.concatenate([[0], np.cumsum(found)])
        at, keys = passages.windows()
        near = found[at + passages.period] > found[at]
        keys, low, high = _distinct(keys[near], passages.ids[at[near]])
        return ask(table["block"][0].as_py(), keys, np.stack([low, high], axis=1), shards)

    def cut(table: pa.Table, repeated: pa.Table) -> pa.Table:
        passages = Passages(table, window)
        repeated, first = read_answers(repeated)
        edge = np.zeros(len(passages.words) + 1, np.int64)
        if len(repeated):
            at, keys = passages.windows()
            slot = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
            at = at[(repeated[slot] == keys) & (first[slot] < passages.ids[at])]
            edge[at] += 1
            edge[at + window] -= 1
        gone = np.cumsum(edge)[:-1] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[passages.at])
        left = np.concatenate([[0], np.cumsum(passages.sizes - removed)])
        texts = table["text"].combine_chunks()
        if removed.any():
            kept = pa.ListArray.from_arrays(left.astype(np.int32), passages.words.filter(pa.array(~gone)).cast(pa.string()))
            texts = pc.if_else(pa.array(removed > 0), pc.binary_join(kept, " ").cast(texts.type), texts)
        return pa.table({"id": table["id"], "text": texts, "rest": table["rest"],
                         "n_words": passages.sizes, "n_removed": removed})

    shared = answer(blocks.groupBy("block").applyInArrow(anchors, QUESTIONS), _in_several)
    grouped = blocks.groupBy("block")
    repeated = answer(grouped.cogroup(shared.groupBy("block")).applyInArrow(windows, QUESTIONS), _earlier, width=2)
    schema = T.StructType([*blocks.drop("block").schema, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    out = grouped.cogroup(repeated.groupBy("block")).applyInArrow(cut, schema)
    return unpack(out, docs, key, text, ["n_words", "n_removed"])
