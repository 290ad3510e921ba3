"""SimHash fingerprints of texts and groups of fingerprints that differ in a few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.components import Forest, connected_components
from tabwright.llm.frames import save, small_batches
from tabwright.llm.meetings import meet
from tabwright.llm.words import as_list, split_words

#: Members of a bucket that are compared as one block; larger buckets are compared in pairs of blocks.
BLOCK = 2048
#: Reference fingerprints whose distances to every member are tabulated before pairs are compared.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 8, dtype=np.uint64)
#: The bits of each byte value.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(words: list[str], width: int) -> int:
    """64 bits, each set if it is set in over half of the hashes of all ``width``-word shingles.

    Repeated shingles count each time; fewer words are one shingle, no words give zero.
    """
    if not words:
        return 0
    shingles = map(" ".join, zip(*(words[i:] for i in range(width)))) if len(words) > width else [" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    by_byte = hashes.astype(">u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int.from_bytes(np.packbits(ones.ravel() * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """``id`` and ``fp`` (the fingerprint's 64 bits as a signed long) of every row."""
    def run(batches):
        for batch in small_batches(batches):
            words, at = split_words(pc.ascii_lower(batch["text"]))
            words = as_list(words)
            fps = np.array([fingerprint(words[i:j], width) for i, j in zip(at[:-1], at[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(fps.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def _buckets(fp: Column, bits: int) -> Column:
    """The values of all bit ranges that some pair of fingerprints ``bits`` apart can share.

    Of ``bits + 2`` ranges, differing bits touch at most ``bits``, so at least two ranges are equal.
    """
    n = bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    masks = [sum(1 << b for b in range(i, j)) for i, j in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(*[F.struct(F.lit(k).alias("ranges"), fp.bitwiseAND(F.lit(signed(masks[i] | masks[j]))).alias("value"))
                     for k, (i, j) in enumerate(combinations(range(n), 2))])


def link_block(fps: np.ndarray, runs: np.ndarray, bits: int) -> np.ndarray:
    """Union fingerprints of equal ``runs`` value at most ``bits`` apart; returns each one's root.

    The table of distances to the pivots decides first: a pair is dropped once a pivot's distances
    differ by more than ``bits``, which by the triangle inequality no linked pair can do. Members are
    ordered by their distance to the first pivot, so that pairs too far apart end the search.
    """
    table = np.bitwise_count(fps[:, None] ^ PIVOTS).astype(np.int16)
    order = np.lexsort((table[:, 0], runs))
    fps, runs, table, forest = fps[order], runs[order], table[order], Forest(len(fps))
    left, step = np.arange(len(fps)), 1
    while len(left := left[left + step < len(fps)]):
        right = left + step
        near = (runs[left] == runs[right]) & (table[right, 0] - table[left, 0] <= bits)
        left = left[near]
        kept = left[(np.abs(table[left] - table[left + step]) <= bits).all(axis=1)]
        kept = kept[np.bitwise_count(fps[kept] ^ fps[kept + step]) <= bits]
        forest.link(kept, kept + step)
        step += 1
    root = np.empty(len(fps), np.int64)
    root[order] = order[forest.root]
    return root


def near_fingerprints(fps: DataFrame, bits: int) -> DataFrame:
    """``node`` and ``component`` for every node whose ``fp`` is within ``bits`` of another's.

    ``fps`` has distinct fingerprints ``fp`` with an orderable ``node`` each.
    """
    members = fps.select("node", "fp", F.inline(_buckets(F.col("fp"), bits)))
    pairs = meet(members, ["ranges", "value"], "fp", BLOCK).select("node", "fp", "run")
    cells = max(64, fps.count() * 15 // 20_000)

    def run(table: pa.Table) -> pa.Table:
        root = link_block(table["fp"].to_numpy().view(np.uint64), table["run"].to_numpy(), bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        node = table["node"].combine_chunks()
        return pa.table({"a": node.take(pa.array(linked)), "b": node.take(pa.array(root[linked]))})

    kind = fps.schema["node"].dataType.simpleString()
    links = (pairs.withColumn("cell", F.pmod("run", F.lit(cells))).groupBy("cell")
             .applyInArrow(run, f"a {kind}, b {kind}"))
    return connected_components(links)


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   width: int = 4, bits: int = 4) -> DataFrame:
    """Group near copies: texts whose SimHash fingerprints are linked by at most ``bits`` bits.

    Returns a row per input row: ``key``, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id`` (the smallest key reachable over links, the row's own included).

    Words are compared without the case of A to Z, in shingles of ``width`` words. Equal
    fingerprints are collapsed first. Distinct ones meet in buckets that between them hold every
    pair ``bits`` apart, and within a bucket a table of distances to reference fingerprints discards
    pairs before they are compared. A bucket returns a forest, never all of its pairs, and large
    buckets are split into blocks that meet pairwise in different tasks.

    Null and empty texts have fingerprint zero and are linked like any other. Null keys never name a
    component unless no linked row has a key. Repeated rows are repeated in the result.
    """
    marked = save(fingerprints(docs, key, text, width), "fingerprints")
    nodes = save(marked.groupBy("fp").agg(F.min("id").alias("node")), "distinct-fingerprints")
    joined = near_fingerprints(nodes.where("node IS NOT NULL"), bits)
    nodes = nodes.join(joined, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(nodes, "fp").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     width: int = 4, bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of ``simhash_groups``, the one of the smallest key.

    Rows of equal keys but different texts are told apart; of those in one group, one stays. Rows equal
    in both stay or go together. A null key counts as the smallest.
    """
    row = F.struct(F.col(f"`{key}`").alias("key"), F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("text"))
    named = docs.select(row.alias("row"), F.col(f"`{text}`").alias("text"))
    gone = simhash_groups(named, "row", "text", width, bits).where("row != component_id").select(F.col("row").alias("_gone")).distinct()
    return docs.join(gone, row == F.col("_gone"), "left_anti")
