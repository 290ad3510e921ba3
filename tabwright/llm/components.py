"""Groups of linked rows: within one numpy array, and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.frames import save


class Forest:
    """Union of linked positions; ``root`` names each position's smallest linked position."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest reachable node) for every node with a link.

    ``links`` has two columns of one orderable type; repeated links, links in both directions and
    links of a node to itself are fine, links with a null are ignored. Each round joins every node's
    neighbours to their smallest one, first those above the node, then those below it, so that the
    rounds needed grow with the logarithm of a component's size. No table of links, nodes or
    components visits the driver; each round's links are written to the shared work folder.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    pairs = save(pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
                 .distinct(), "links")
    before = None
    while (state := _fingerprint(pairs)) != before:
        before = state
        both = pairs.union(pairs.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m"))
        above = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("hi"), F.least("m", "node").alias("lo")).distinct())
        least = above.groupBy("hi").agg(F.min("lo").alias("m"))
        below = above.join(least, "hi").select(
            F.explode(F.array(F.struct(F.col("hi").alias("x"), F.col("m")),
                              F.struct(F.col("lo").alias("x"), F.col("m")))).alias("p")).select("p.*")
        pairs = save(below.where("x != m").distinct().toDF("hi", "lo"), "links")
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        pairs.select("lo", "lo").distinct())


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
