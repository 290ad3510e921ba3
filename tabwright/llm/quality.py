"""Document quality from an additive model of text statistics with pairwise interactions."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.llm.words import as_list, split_words

#: Kinds of bytes that are counted: upper and lower case, digits, parts of other letters, blanks,
#: line ends, common punctuation, and all other signs.
KINDS = np.full(256, 7)
for _kind, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789",
                                bytes(range(128, 256)), b" \t", b"\n\r", b".,;:?'\"-()")):
    KINDS[list(_chars)] = _kind

FEATURES = ["log_words", "word_length", "distinct_words", "doubled_words", "capital_words", "sign_words",
            "words_a_line", "upper", "lower", "digit", "other_letter", "blank", "line_end", "punctuation", "sign"]


def text_features(texts: pa.Array) -> np.ndarray:
    """The ``FEATURES`` of each text, a row per text; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n, sizes = len(texts), pc.binary_length(texts).to_numpy()
    data = np.frombuffer(b"".join(as_list(texts.cast(pa.large_binary()))), np.uint8)
    kinds = np.bincount(np.repeat(np.arange(n) * 8, sizes) + KINDS[data], minlength=8 * n).reshape(n, 8)
    words, at = split_words(texts)
    counts = np.diff(at)
    owner = np.repeat(np.arange(n), counts)
    codes = words.dictionary_encode()
    first = pc.binary_slice(codes.dictionary.cast(pa.binary()), 0, 1)
    last = pc.binary_slice(codes.dictionary.cast(pa.binary()), -1)
    kind = lambda x: KINDS[np.frombuffer(b"".join(as_list(x)), np.uint8)]
    capital, sign = kind(first) == 0, kind(last) == 7
    ids = codes.indices.to_numpy()
    share = lambda x: np.bincount(owner, x, minlength=n) / np.maximum(counts, 1)
    doubled = np.zeros(len(ids))
    doubled[1:] = (ids[1:] == ids[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.bincount(np.unique(owner * max(1, len(codes.dictionary)) + ids) // max(1, len(codes.dictionary)), minlength=n)
    return np.column_stack([
        np.log1p(counts), (sizes - kinds[:, 4] - kinds[:, 5]) / np.maximum(counts, 1), distinct / np.sqrt(np.maximum(counts, 1)),
        share(doubled), share(capital[ids]), share(sign[ids]), counts / (1 + kinds[:, 5]),
        kinds / np.maximum(sizes, 1)[:, None]]).astype(np.float32)


@F.arrow_udf(T.ArrayType(T.FloatType()))
def features(texts: pa.Array) -> pa.Array:
    """``text_features`` as a column."""
    rows = [text_features(texts.slice(i, 1000)) for i in range(0, len(texts), 1000)]
    flat = np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)), np.float32)
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * len(FEATURES), flat.ravel())


def _leaves(grad: np.ndarray, hess: np.ndarray, leaves: int) -> np.ndarray:
    """Values of a shallow tree over ordered bins: the best of all next splits, until it has ``leaves``."""
    gain = lambda g, h: g * g / (h + 1.0)
    g, h, cuts = np.concatenate([[0], np.cumsum(grad)]), np.concatenate([[0], np.cumsum(hess)]), [0, len(grad)]
    while len(cuts) <= leaves:
        best = (1e-6, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                k = np.arange(a + 1, b)
                won = (gain(g[k] - g[a], h[k] - h[a]) + gain(g[b] - g[k], h[b] - h[k]) - gain(g[b] - g[a], h[b] - h[a]))
                best = max(best, (won.max(), int(k[won.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    cuts = np.array(cuts)
    return np.repeat((g[cuts[1:]] - g[cuts[:-1]]) / (h[cuts[1:]] - h[cuts[:-1]] + 1.0), np.diff(cuts))


@dataclass
class AdditiveModel:
    """Lookup tables of log odds: one per feature, and one per chosen pair of features."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    coarse: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins = [np.searchsorted(e, x[:, i]) for i, e in enumerate(self.edges)]
        total = self.base + sum(t[b] for t, b in zip(self.tables, bins))
        total = total + sum(t[bins[i] // self.coarse, bins[j] // self.coarse] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-total))

    def column(self, values: Column) -> Column:
        """``score`` of a column of features."""
        @F.arrow_udf("double")
        def scored(rows: pa.Array) -> pa.Array:
            return pa.array(self.score(rows.flatten().to_numpy().reshape(len(rows), -1)))

        return scored(values)


def fit_additive(x: np.ndarray, y: np.ndarray, bins: int = 64, rounds: int = 150, rate: float = 0.1,
                 pairs: int = 8, coarse: int = 8) -> AdditiveModel:
    """Boost shallow trees in cycles over the features, then over the ``pairs`` strongest feature pairs.

    In each round every feature in turn gets one tree of three leaves, fitted to what is left, so that
    no feature takes another's part. Pairs are ranked by the gain of one 2-D tree on the residuals and
    then boosted in the same way on bins ``coarse`` times as wide. With labels of one kind only, the
    model returns that kind's smoothed share.
    """
    rate_up = (y.sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for i in range(x.shape[1])]
    cells = [np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)]
    model = AdditiveModel(float(np.log(rate_up / (1 - rate_up))), edges, [np.zeros(len(e) + 1) for e in edges], {}, coarse)
    total = np.full(len(y), model.base)

    def slopes(cell: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, y - p, minlength=n), np.bincount(cell, p * (1 - p), minlength=n)

    for _ in range(rounds if 0 < y.sum() < len(y) else 0):
        for table, cell in zip(model.tables, cells):
            step = rate * _leaves(*slopes(cell, len(table)), 3)
            table += step
            total += step[cell]

    def quadrants(cell: np.ndarray, shape: tuple[int, int]) -> tuple[float, np.ndarray]:
        """The best tree that cuts each feature of a pair once, and its gain."""
        g, h = (s.reshape(shape) for s in slopes(cell, shape[0] * shape[1]))
        g, h = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
        four = lambda s: (s[:-1, :-1], s[-1:, :-1] - s[:-1, :-1], s[:-1, -1:] - s[:-1, :-1],
                          s[-1, -1] - s[-1:, :-1] - s[:-1, -1:] + s[:-1, :-1])
        if min(shape) < 2:
            return 0.0, np.zeros(shape)
        parts = list(zip(four(g), four(h)))
        won = sum(a * a / (b + 1) for a, b in parts)
        i, j = np.unravel_index(won.argmax(), won.shape)
        low, down, right, rest = (a[i, j] / (b[i, j] + 1) for a, b in parts)
        step = np.empty(shape)
        step[:i + 1, :j + 1], step[i + 1:, :j + 1], step[:i + 1, j + 1:], step[i + 1:, j + 1:] = low, down, right, rest
        return float(won.max()), step

    found = []
    for i, j in combinations(range(len(edges)), 2) if 0 < y.sum() < len(y) else ():
        shape = tuple((len(edges[k]) // coarse) + 1 for k in (i, j))
        cell = cells[i] // coarse * shape[1] + cells[j] // coarse
        found.append((quadrants(cell, shape)[0], (i, j), cell, shape))
    chosen = sorted(found, key=lambda f: (-f[0], f[1]))[:pairs]
    model.pairs = {pair: np.zeros(shape) for _, pair, _, shape in chosen}
    for _ in range(rounds // 3):
        for _, pair, cell, shape in chosen:
            step = rate * quadrants(cell, shape)[1]
            model.pairs[pair] += step
            total += step.ravel()[cell]
    return model


def learn_quality(featured: DataFrame, labels: DataFrame, key: str = "doc_id", quality: str = "quality",
                  sample_rows: int = 40_000) -> AdditiveModel:
    """Fit on rows of ``featured`` (``key`` and ``features``) that have a label 0 or 1.

    Up to ``sample_rows`` labelled rows are used, those of the smallest hashes of their keys, so the
    sample is the same however the table is partitioned. Null labels and keys without features are
    ignored; without any label every score is one half.
    """
    labelled = labels.where(F.col(quality).isin(0, 1)).select(F.col(key), F.col(quality).cast("double").alias("y"))
    rows = (featured.join(labelled, key).select("features", "y", F.xxhash64(key).alias("h"))
            .orderBy("h", "y").limit(sample_rows).toPandas())
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit_additive(x, rows["y"].to_numpy(float))
