"""Exact k-means on whole-number vectors that keeps every vector's dot products with all centroids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.llm.frames import small_batches
from tabwright.session import checkpoint_root


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's vector, nearest centroid (the first of several) and squared distance, from its dot products."""
    vectors, dots = _matrix(batch["vector"], centroids.shape[1]), _matrix(batch["dots"], len(centroids))
    # Sums may pass the limits of a long on the way; the distances are right all the same if they fit.
    distances = (vectors ** 2).sum(axis=1)[:, None] - 2 * dots + (centroids ** 2).sum(axis=1)
    cluster = distances.argmin(axis=1)
    return vectors, cluster, distances[np.arange(len(distances)), cluster]


def _update(state: DataFrame, change: np.ndarray) -> DataFrame:
    """Add to the dot products what the centroids' changes add; components that no centroid changed aren't read."""
    used = [np.flatnonzero(row) for row in change]

    def update(batches):
        for batch in small_batches(batches):
            vectors, dots = _matrix(batch["vector"], change.shape[1]), _matrix(batch["dots"], len(change)).copy()
            for i, at in enumerate(used):
                if len(at):
                    dots[:, i] += vectors[:, at] @ change[i, at]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], _lists(dots)], ["id", "vector", "dots"])

    return state.mapInArrow(update, state.schema).checkpoint()


def _totals(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors are nearest to each centroid, and their sum."""
    k, width = centroids.shape

    def add(batches):
        totals = np.zeros((k, width + 1), np.int64)
        for batch in small_batches(batches):
            vectors, cluster, _ = _nearest(batch, centroids)
            for i in range(k):
                own = vectors[cluster == i]
                totals[i] += np.append(own.sum(axis=0), len(own))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["cell", "total"])

    cells = state.mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    totals = np.zeros(k * (width + 1), np.int64)
    totals[[r.cell for r in cells]] = [r.total for r in cells]
    totals = totals.reshape(k, width + 1)
    return totals[:, -1], totals[:, :-1]


def centroid_clusters(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 8, rounds: int = 10,
                      width: int = 64, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors around ``k`` centroids by squared Euclidean distance, in exact whole numbers.

    A component x counts as ``floor(scale * x)``. Centroids start as the ``k`` vectors with the smallest
    SHA-256 of ``<seed>:<key>``. Each of ``rounds`` rounds assigns every vector to its nearest centroid
    (of several, the one with the smallest number) and moves each centroid to the floored mean of its
    vectors; one without vectors stays. Then vectors are assigned once more. Returns a row per vector
    used (``key``, ``cluster``, ``distance`` squared), and the final centroids.

    Every vector's dot products with all centroids are stored. After a round only the components that
    changed are multiplied, and the products are written to the checkpoint folder again. The session's
    driver sees sums per cluster and component, never a vector but the first centroids.

    Only vectors of exactly ``width`` components are used, none of them null or non-finite; others get no
    row. Repeated rows count each; of equal keys, the smaller vector is the earlier centroid. With fewer than
    ``k`` vectors there are fewer centroids. Squared distances must fit in a long.
    """
    checkpoint_root(vectors.sparkSession)
    value = F.col(f"`{vector}`")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where((F.size(value) == width) & finite).select(
        F.col(f"`{key}`").alias("id"), F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), "vector").limit(k)
    centroids = np.array([r.vector for r in first.collect()], np.int64).reshape(-1, width)
    schema = T.StructType([T.StructField(key, vectors.schema[key].dataType), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema), centroids

    state = _update(rows.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids))), centroids)
    for _ in range(rounds):
        counts, sums = _totals(state, centroids)
        moved = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        if (moved != centroids).any():
            state, centroids = _update(state, moved - centroids), moved

    def assign(batches):
        for batch in small_batches(batches):
            _, cluster, distance = _nearest(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], schema.names)

    return state.mapInArrow(assign, schema), centroids
