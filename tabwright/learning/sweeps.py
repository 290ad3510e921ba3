"""k-means and bisecting k-means for many numbers of clusters, where all fits share each pass over the rows.

Rows are kept as blocks of doubles. A pass deals them to all tasks, each of which adds up its rows per
center of every fit; Spark sums these totals center by center, and only the sums reach the session's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
#: Passes that settle the two halves of a cluster.
SPLIT_ROUNDS = 20


def _blocks(features: DataFrame, col: str) -> DataFrame:
    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.column(0).slice(start, BLOCK_ROWS).flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["block"])

    tasks = max(features.sparkSession.sparkContext.defaultParallelism, features.rdd.getNumPartitions())
    return features.select(vector_to_array(col)).repartition(tasks).mapInArrow(pack, "block binary").persist()


def _totals(blocks: DataFrame, dims: int, shape: tuple[int, int], add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of ``add(rows)``, a matrix of ``shape``."""
    cells, width = shape
    names = [f"t{i}" for i in range(width)]

    def run(batches):
        totals = np.zeros(shape)
        for batch in batches:
            for block in batch.column(0):
                totals += add(np.frombuffer(block.as_buffer()).reshape(-1, dims))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells)), *map(pa.array, totals.T)], ["cell", *names])

    parts = blocks.mapInArrow(run, f"cell long, {', '.join(f'{n} double' for n in names)}")
    sums = parts.groupBy("cell").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    totals = np.zeros(shape)
    totals[sums["cell"].to_numpy()] = np.column_stack([sums[n].to_numpy() for n in names])
    return totals


def _nearest(rows: np.ndarray, centers: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each fit and row, the number of the nearest of the fit's centers (of several, the first).

    ``centers`` holds the fits' centers one after the other, up to each of ``ends``."""
    lengths = (centers ** 2).sum(axis=1) / 2
    points, planes = np.column_stack([rows, np.ones(len(rows))]).T, np.column_stack([centers, -lengths])
    unclear = not np.isfinite(rows.sum() + centers.sum())

    def nearest(a, b):
        # One fit at a time, so that its numbers stay in the processor's cache.
        closeness = planes[a:b] @ points
        if unclear:
            closeness[np.isnan(closeness)] = -np.inf
        # Earlier centers count more, so the largest count is that of the first of the nearest.
        counts = np.arange(b - a, 0, -1, dtype=np.min_scalar_type(b - a))[:, None]
        return b - ((closeness == closeness.max(axis=0)) * counts).max(axis=0).astype(np.int64)

    return np.stack([nearest(a, b) for a, b in zip([0, *ends], ends)])


def _sums(rows: np.ndarray, cell: np.ndarray, cells: int) -> np.ndarray:
    """Per cell the sum of its rows and, last, their number; ``cell`` has a line for each fit."""
    flat = cell.ravel()
    sums = [np.bincount(flat, np.tile(x, len(cell)), cells) for x in rows.T]
    return np.column_stack([*sums, np.bincount(flat, minlength=cells)])


def _kmeans(blocks: DataFrame, starts: list[np.ndarray], max_iter: int, tol: float) -> list[np.ndarray]:
    """Lloyd iterations of every fit until none of its centers moves more than ``tol``, or ``max_iter``."""
    fits, moving, dims = list(starts), list(range(len(starts))), starts[0].shape[1]
    for _ in range(max_iter):
        if not moving:
            break
        centers, ends = np.vstack([fits[i] for i in moving]), np.cumsum([len(fits[i]) for i in moving])
        totals = _totals(blocks, dims, (len(centers), dims + 1),
                         lambda rows: _sums(rows, _nearest(rows, centers, ends), len(centers)))
        counts = totals[:, -1:]
        moved = np.where(counts > 0, totals[:, :-1] / np.maximum(counts, 1), centers)
        far = ((moved - centers) ** 2).sum(axis=1) > tol ** 2
        for i, new in zip(moving, np.split(moved, ends[:-1])):
            fits[i] = new
        moving = [i for i, part in zip(moving, np.split(far, ends[:-1])) if part.any()]
    return fits


def _bisecting(blocks: DataFrame, dims: int, ks: Sequence[int], seed: int) -> list[np.ndarray]:
    """The centers of a bisecting k-means for each of ``ks``.

    Clusters are split level by level, of each level the largest first, until there are enough. So the fit
    for a smaller k consists of the first splits of the fit for the largest one, and only that is made.
    """
    centers, sizes, costs, child, splits = [np.zeros(dims)], [0.0], [0.0], [-1], []

    def settle(nodes):
        """Move ``nodes`` to the mean of the rows that reach them through the splits."""
        normal, offset, first = np.zeros((len(centers), dims)), np.zeros(len(centers)), np.array(child)
        for i in splits:
            a, b = centers[child[i]], centers[child[i] + 1]
            if a is None or b is None:
                offset[i] = -1 if a is None else 0
            else:
                normal[i], offset[i] = b - a, (b @ b - a @ a) / 2

        def add(rows):
            node = np.zeros(len(rows), np.int64)
            while (inner := first[node] >= 0).any():
                second = np.einsum("ij,ij->i", rows, normal[node]) > offset[node]
                node = np.where(inner, first[node] + second, node)
            return _sums(np.column_stack([rows, (rows ** 2).sum(axis=1)]), node[None], len(first))

        totals = _totals(blocks, dims, (len(first), dims + 2), add)
        for i in nodes:
            *total, squares, sizes[i] = totals[i]
            centers[i] = np.array(total) / sizes[i] if sizes[i] else None
            costs[i] = squares - sizes[i] * (centers[i] @ centers[i]) if sizes[i] else 0.0

    settle([0])
    level, most = [0], max(ks) - 1
    while len(splits) < most:
        level = sorted((i for i in level if costs[i] > np.finfo(float).eps * sizes[i]), key=lambda i: -sizes[i])
        level = level[:most - len(splits)]
        if not level:
            break
        for i in level:
            apart = 1e-4 * np.linalg.norm(centers[i]) * np.random.default_rng([seed, i]).random(dims)
            child[i] = len(centers)
            centers += [centers[i] - apart, centers[i] + apart]
            sizes, costs, child = sizes + [0.0, 0.0], costs + [0.0, 0.0], child + [-1, -1]
        splits += level
        level = [c for i in level for c in (child[i], child[i] + 1)]
        for _ in range(SPLIT_ROUNDS):
            settle(level)

    fits = []
    for k in ks:
        done = splits[:k - 1]
        nodes = {0, *(c for i in done for c in (child[i], child[i] + 1))} - set(done)
        fits.append(np.array([centers[i] for i in sorted(nodes) if centers[i] is not None]))
    return fits


def cost_sweep(features: DataFrame, ks: Sequence[int], seed: int = 1, threads: int = 8, col: str = "features",
               max_iter: int = 300, tol: float = 1e-6,
               algorithms: Sequence[str] = ("kmeans", "bisecting")) -> list[dict]:
    """Fits of k-means, bisecting k-means or both for every k over cached features: per fit the sum of squared
    distances to the nearest center, and the number of non-empty clusters.

    k-means starts from MLlib's k-means|| centers, and ends when no center moves more than ``tol`` (then
    each center is the mean of its members) or after ``max_iter`` passes."""
    # MLlib keeps the vectors themselves of a table that isn't cached; a cached one it decodes in every pass.
    vectors = features.select(col)

    def start(k):
        return np.array(KMeans(k=k, seed=seed, maxIter=0, featuresCol=col).fit(vectors).clusterCenters())

    dims, blocks, fits = len(vectors.first()[0]), _blocks(features, col), []
    if "kmeans" in algorithms:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            fits += _kmeans(blocks, list(pool.map(start, ks)), max_iter, tol)
    if "bisecting" in algorithms:
        fits += _bisecting(blocks, dims, ks, seed)
    centers, ends = np.vstack(fits), np.cumsum([len(f) for f in fits])

    def costs(rows):
        near = _nearest(rows, centers, ends)
        distances = np.concatenate([((rows - centers[own]) ** 2).sum(axis=1) for own in near])
        return np.column_stack([np.bincount(near.ravel(), distances, len(centers)),
                                np.bincount(near.ravel(), minlength=len(centers))])

    totals = np.split(_totals(blocks, dims, (len(centers), 2), costs), ends[:-1])
    blocks.unpersist()
    return [{"algorithm": a, "k": k, "cost": float(t[:, 0].sum()), "clusters": int((t[:, 1] > 0).sum())}
            for (a, k), t in zip(((a, k) for a in ("kmeans", "bisecting") if a in algorithms for k in ks), totals)]
