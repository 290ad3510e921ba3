"""Near-duplicate embeddings found in sorted passes over random projections."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.llm.components import Forest, connected_components
from tabwright.llm.frames import save, small_batches
from tabwright.llm.meetings import meet

#: Vectors that are compared with each other in one window; longer runs are split into blocks of this size.
BLOCK = 4096
#: Vectors on each side of one matrix product.
TILE = 256
#: Numbers of leading projection signs that may bring vectors together.
DEPTHS = range(4, 32, 2)
#: Comparisons that take as long as moving one vector to another task, and as starting another run.
MOVE, START = 2048, 8192
#: Passes made at once, so that the shuffled copies of the table don't grow with the number of passes.
WAVE = 8


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of length one in double precision; shorter ones are padded with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(sizes), max(1, sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _to_bytes(lists: pa.Array, dtype: str) -> pa.Array:
    """Lists of numbers as bytes, which Spark moves much faster."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    ends = (lists.offsets.to_numpy() - lists.offsets[0].as_py()) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])


def _from_bytes(data: pa.Array, dtype: str) -> pa.Array:
    """Undo ``_to_bytes`` for lists that aren't all empty."""
    ends = np.frombuffer(data.buffers()[1], np.int32)[data.offset:data.offset + len(data) + 1]
    size = np.dtype(dtype).itemsize
    values = np.frombuffer(data.buffers()[2], dtype, (ends[-1] - ends[0]) // size, ends[0])
    return pa.ListArray.from_arrays(pa.array((ends - ends[0]) // size), pa.array(values))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _signs(vectors: pa.Array, passes: int, depth: int) -> np.ndarray:
    """Per vector and pass, the signs of ``depth`` random projections as one number."""
    rows = unit_rows(vectors)
    planes = np.random.default_rng(0).standard_normal((rows.shape[1], passes * depth))
    return (rows @ planes > 0).reshape(len(rows), passes, depth) @ (1 << np.arange(depth - 1, -1, -1))


def passes_needed(cosine: float, depth: int, missed: float) -> int:
    """Passes after which two vectors of this similarity never shared ``depth`` signs with chance ``missed``."""
    together = (1 - math.acos(min(1.0, max(-1.0, cosine))) / math.pi) ** depth
    return 1 if together == 1 else math.ceil(math.log(missed) / math.log1p(-together))


def _plan_passes(nodes: DataFrame, cosine: float, missed: float) -> tuple[int, int]:
    """The cheapest number of leading signs, by the lengths of the runs they leave, and its passes."""
    deepest = DEPTHS[-1]

    def project(batches):
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(_signs(batch["v"], 1, deepest)[:, 0])], ["label", "code"])

    codes = nodes.select("label", "v").mapInArrow(project, f"label {nodes.schema['label'].dataType.simpleString()}, code long")
    depths = F.explode(F.array(*map(F.lit, DEPTHS))).alias("depth")
    runs = (codes.select("label", "code", depths)
            .groupBy("label", "depth", F.expr(f"shiftright(code, {deepest} - depth)").alias("code")).count())
    work = runs.groupBy("depth").agg(F.sum(F.col("count").cast("double") * (F.col("count") + MOVE) + START).alias("work")).collect()
    cost = {r["depth"]: r["work"] * passes_needed(cosine, r["depth"], missed) for r in work}
    depth = min(cost, key=lambda d: (cost[d], d), default=DEPTHS[0])
    return depth, passes_needed(cosine, depth, missed)


def _whole_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join and cut batches ordered by ``run`` so that no run is split."""
    held = []
    for batch in small_batches(batches):
        run = batch["run"].to_numpy()
        if not len(run):
            continue
        cut = int(np.searchsorted(run, run[-1]))
        if cut or (held and held[-1]["run"][-1].as_py() != run[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _compare(rows: np.ndarray, codes: np.ndarray, copies: np.ndarray, split: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector of a run: the first one that it is linked with over links of the run, and its number of links.

    The first ``split`` vectors are compared with the others, or all with each other if there are no
    others. ``codes`` are the signs of earlier passes: pairs that met there are left out.
    """
    forest, others = Forest(len(rows)), np.zeros(len(rows), np.int64)
    within, rough = split == len(rows), rows.astype(np.float32)
    for i in range(0, split, TILE):
        a = slice(i, min(i + TILE, split))
        for j in range(i if within else split, len(rows), TILE):
            b = slice(j, j + TILE)
            # Single precision is off by far less than the margin, and rules out most tiles.
            if i != j and (rough[a] @ rough[b].T).max() < cosine - 1e-4:
                continue
            near = rows[a] @ rows[b].T >= cosine
            if i == j:
                near = np.triu(near, 1)
            if not near.any():
                continue
            for earlier in codes.T:
                near &= earlier[a][:, None] != earlier[b]
            others[a] += near @ copies[b]
            others[b] += copies[a] @ near
            # One link of each vector first: it leaves few pairs that aren't united yet.
            x = np.flatnonzero(near.any(axis=1))
            forest.link(x + i, near[x].argmax(axis=1) + j)
            x, y = np.nonzero(near & (forest.root[a][:, None] != forest.root[b]))
            forest.link(x + i, y + j)
    return forest.root, others


def _links(coded: DataFrame, dtype: str, passes: range, cosine: float) -> DataFrame:
    """Links first found in these passes: ``node``, ``other`` (linked with it over links of a run), ``links``."""
    def compare(batches):
        for table in _whole_runs(batches):
            run, block, alone = (table[c].to_numpy() for c in ("run", "block", "alone"))
            turn, copies = table["pass"].to_numpy(), table["copies"].to_numpy()
            rows = unit_rows(_from_bytes(table["numbers"].combine_chunks(), dtype))
            codes = _from_bytes(table["signs"].combine_chunks(), "i4").flatten().to_numpy().reshape(len(rows), -1)
            root, others = np.arange(len(rows)), np.zeros(len(rows), np.int64)
            edges = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1], [True]]))
            for k in np.flatnonzero(np.diff(edges) > 1):
                start, end = edges[k], edges[k + 1]
                split = end - start if alone[start] else int((block[start:end] == block[start]).sum())
                if alone[start] or split < end - start:
                    root[start:end], others[start:end] = _compare(
                        rows[start:end], codes[start:end, :turn[start]], copies[start:end], split, cosine)
                    root[start:end] += start
            found, node = pa.array(np.flatnonzero(others)), table["node"].combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [node.take(found), node.take(pa.array(root).take(found)), pa.array(others).take(found)], ["node", "other", "links"])

    members = (coded.select("label", "node", "copies", "numbers", "signs", F.posexplode(F.slice("codes", passes.start + 1, len(passes))).alias("turn", "code"))
               .withColumn("pass", F.col("turn") + passes.start))
    met = meet(members, ["label", "turn", "code"], "node", BLOCK)
    kind = coded.schema["node"].dataType.simpleString()
    return (met.repartition("run").sortWithinPartitions("run", "block")
            .mapInArrow(compare, f"node {kind}, other {kind}, links long"))


def vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                  cosine: float = 0.98, missed: float = 1e-9) -> DataFrame:
    """Group vectors of one label that are linked by a cosine similarity of at least ``cosine``.

    Returns a row per input row: ``key``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest key reachable over links, the row's own included) and ``kept``
    (whether that is the row's own key).

    Equal vectors are collapsed first. In each pass, vectors are ordered by the signs of random
    projections, and all vectors of a run with equal signs are compared: in one window if the run is
    short, otherwise in blocks of which each two meet. A pair counts in the first pass that brings it
    together, so links are counted once however many passes there are. The number of signs follows from
    the lengths of the runs, and the number of passes from the signs: a pair of exactly the similarity
    ``cosine`` is missed by all passes with chance ``missed``, closer ones more rarely, however large or
    dense the table is.

    Rows whose label is null, and vectors that are null, empty, zero, or hold a null or non-finite
    number, are linked with nothing. Shorter vectors count as padded with zeros. Repeated rows are
    links of each other if their vectors can be linked.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").alias("v"), F.col(f"`{label}`").alias("label"))
    nodes = save(rows.where(F.col("label").isNotNull() & _usable(F.col("v"))).groupBy("label", "v")
                 .agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    depth, passes = _plan_passes(nodes, cosine, missed)

    dtype = "f4" if nodes.schema["v"].dataType.elementType == T.FloatType() else "f8"

    def add_signs(batches):
        for batch in small_batches(batches):
            codes = _signs(batch["v"], passes, depth).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, passes, dtype=np.int32)), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch["label"], batch["node"], batch["copies"], _to_bytes(batch["v"], dtype), _to_bytes(lists, "i4"), lists],
                ["label", "node", "copies", "numbers", "signs", "codes"])

    kind = {f.name: f.dataType.simpleString() for f in nodes.schema}
    coded = save(nodes.mapInArrow(add_signs, f"label {kind['label']}, node {kind['node']}, copies long, "
                                             "numbers binary, signs binary, codes array<int>"), "signs")
    links = reduce(DataFrame.union, [save(_links(coded, dtype, range(i, min(i + WAVE, passes)), cosine), "vector_links")
                                     for i in range(0, passes, WAVE)])
    linked = connected_components(links.select("node", "other")).join(links.groupBy("node").agg(F.sum("links").alias("links")), "node")
    nodes = nodes.join(linked, "node", "left").select(
        "label", "v", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = rows.join(nodes, ["label", "v"], "left").withColumn("component_id", F.coalesce("component", "id"))
    return found.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
