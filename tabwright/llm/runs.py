"""Stretches in which a text repeats itself word by word, found by convolving blocks of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabwright.llm.frames import pack, small_batches, unpack
from tabwright.llm.words import split_words

#: A prime below 2**32 whose multiplicative group has a subgroup of every order 2**k up to 2**30, and a generator.
PRIME, GENERATOR = 3 * 2**30 + 1, 5
#: Runs are listed from this many words on.
LEAST = 12
#: Values that one step of the convolution holds at once.
CELLS = 1 << 20

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))


def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def _add_and_subtract(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and difference modulo the prime; of a value and its overflow, the smaller one is reduced."""
    total, rest, prime = a + b, a - b, np.uint64(PRIME)
    return np.minimum(total, total - prime), np.minimum(rest, rest + prime)


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row (a power of two long), its values in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        total, rest = _add_and_subtract(pairs[:, :, 0], pairs[:, :, 1])
        rows = np.stack([total, rest * _roots(2 * half, False) % np.uint64(PRIME)], axis=2)
        half //= 2
    return rows.reshape(len(rows), -1)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """Undo ``transform``."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack(_add_and_subtract(pairs[:, :, 0], pairs[:, :, 1] * _roots(2 * half, True) % np.uint64(PRIME)), axis=2)
        half *= 2
    return rows.reshape(len(rows), -1) * np.uint64(pow(size, -1, PRIME)) % np.uint64(PRIME)


def occurrences(values: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks (``starts``, ``block`` values each) occur again ``low`` to ``high`` places on, and how far on.

    For each distance, the squared differences between the block and what stands there are summed
    modulo a prime: two sums of squares less twice a convolution. The sum is zero where they are equal;
    the few other zeros are sorted out by comparing.
    """
    window = high - low + block
    size = 1 << (window + block - 2).bit_length()
    prime, found = np.uint64(PRIME), []
    step = max(1, CELLS // size)
    for first in range(0, len(starts), step):
        at = starts[first:first + step]
        blocks, windows = (np.zeros((len(at), size), np.uint64) for _ in range(2))
        blocks[:, :block] = values[at[:, None] + np.arange(block - 1, -1, -1)]
        windows[:, :window] = values[np.minimum(at[:, None] + np.arange(low, low + window), len(values) - 1)]
        product = transform_back(transform(blocks) * transform(windows) % prime)[:, block - 1:window]
        squares = np.cumsum(np.pad(windows[:, :window] ** 2 % prime, ((0, 0), (1, 0))), axis=1, dtype=np.uint64)
        squares = squares[:, block:] - squares[:, :-block] + (blocks ** 2 % prime).sum(axis=1, keepdims=True, dtype=np.uint64)
        row, distance = np.nonzero((squares % prime == 2 * product % prime)
                                   & (at[:, None] + np.arange(low, high + 1) + block <= len(values)))
        found.append((at[row], distance + low))
    start, distance = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else (starts, starts)
    return start, distance


def _same(values: np.ndarray, start: np.ndarray, distance: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """A row per start: whether the values at ``start + steps`` are those ``distance`` places on."""
    here, there = np.append(values, -1), np.append(values, -2)
    at = start[:, None] + steps
    return here[np.where(at < 0, len(values), np.minimum(at, len(values)))] == there[np.minimum(at + distance[:, None], len(values))]


def _in_slices(rule, start: np.ndarray, distance: np.ndarray, width: int) -> np.ndarray:
    step = max(1, CELLS // width)
    return np.concatenate([np.zeros(0, np.int64), *(rule(start[i:i + step], distance[i:i + step]) for i in range(0, len(start), step))])


def find_runs(values: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All runs of at least ``LEAST`` values as rows of start, end and period, ordered by start and period.

    ``last`` is a position from which on each value doesn't occur again (it may be too large).

    A run of period q agrees with itself q places on for at least q values, so some aligned block of
    half that length lies within and occurs again at distance q. Blocks of 4, 8, 16, ... values are
    looked up in the window after them where that distance can be. Each distance found is a seed: the
    neighbouring blocks found at the same distance join it, and its ends lie within a block of theirs.
    """
    runs = np.zeros((0, 3), np.int64)
    ends, periods = (np.zeros(len(values), np.int64) for _ in range(2))
    block, low, stride, reach = 4, 1, 2, last - np.arange(len(values))
    longest = reach.max(initial=0)
    while low <= longest:
        high = 4 * block - 2
        starts = np.arange(0, len(values) - block + 1, stride)
        again = np.concatenate([[0], np.cumsum(reach >= low)])
        starts = starts[again[starts + block] - again[starts] == block]
        start, distance = occurrences(values, starts, block, low, high)
        # What lies within a known run, a multiple of its period apart, leads to that run again.
        known = (start + distance + block <= ends[start]) & (distance % np.maximum(periods[start], 1) == 0)
        start, distance = start[~known], distance[~known]
        equal = _in_slices(lambda s, d: _same(values, s, d, np.arange(block)).all(axis=1), start, distance, block).astype(bool)
        start, distance = start[equal], distance[equal]
        order = np.lexsort([start, distance])
        start, distance = start[order], distance[order]
        joined = (np.diff(start) == stride) & (np.diff(distance) == 0)
        head, tail = (start[np.concatenate(x).astype(bool)] for x in (([True] * (len(start) > 0), ~joined), (~joined, [True] * (len(start) > 0))))
        distance = distance[np.concatenate([[True] * (len(start) > 0), ~joined]).astype(bool)]
        steps = np.arange(stride)
        before = _in_slices(lambda s, d: np.logical_and.accumulate(_same(values, s, d, -1 - steps), axis=1).sum(axis=1), head, distance, stride)
        after = _in_slices(lambda s, d: np.logical_and.accumulate(_same(values, s, d, steps), axis=1).sum(axis=1), tail + block, distance, stride)
        found = np.stack([head - before, tail + block + after + distance, distance], axis=1)
        size = found[:, 1] - found[:, 0]
        found = found[size >= np.maximum(LEAST, 2 * distance)]
        for start, end, period in found[np.argsort(found[:, 1], kind="stable")]:
            part = slice(start, end)
            periods[part] = np.where(ends[part] < end, period, periods[part])
            ends[part] = np.maximum(ends[part], end)
        runs = np.concatenate([runs, found])
        block, low = 2 * block, high + 1
        stride = block
    # One stretch can be found at multiples of its period, too; the smallest counts.
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    new = np.concatenate([[True] * (len(runs) > 0), (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)]).astype(bool)
    runs = runs[new]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find where texts repeat themselves at once, and keep only the first period of each such run.

    A run is a stretch of consecutive words with a smallest period q (words q apart are equal), at least
    12 words and two periods long, that can't be extended. Returns ``docs`` with ``text`` cut, and
    ``n_words`` (before) and ``runs``: an array of ``start`` (word number from 0), ``length`` and
    ``period``, by start, then period. A word goes if it lies in any run after that run's first q
    words. Kept words of a changed text are joined by one space; other texts are unchanged.

    Texts are independent of each other, so nothing is shuffled, and repeated rows are treated alike.
    Work grows with a text's length times the square of its logarithm, whatever repeats in it. Null
    texts come back as empty ones; they and empty texts have no words and no runs.
    """
    packed = pack(docs, key, text)

    def collapse(batches):
        for batch in small_batches(batches):
            words, at = split_words(batch["text"])
            sizes, codes = np.diff(at), words.dictionary_encode()
            codes = codes.indices.to_numpy().astype(np.int64)
            # A value of its own after each text keeps runs from crossing over.
            place = np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)
            values = codes.max(initial=0) + 1 + np.arange(len(codes) + len(sizes))
            values[place] = codes
            owner = np.repeat(np.arange(len(sizes)), sizes + 1)
            order = np.argsort(values, kind="stable")
            final = np.flatnonzero(np.concatenate([(np.diff(values[order]) != 0) | (np.diff(owner[order]) != 0), [True]]))
            last = np.empty(len(values), np.int64)
            last[order] = np.repeat(order[final], np.diff(np.concatenate([[-1], final])))
            runs = find_runs(values, last)
            edge = np.zeros(len(values) + 1, np.int64)
            np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edge, runs[:, 1], -1)
            gone = (np.cumsum(edge)[:-1] > 0)[place]
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[at])
            texts = batch["text"]
            if removed.any():
                left = np.concatenate([[0], np.cumsum(sizes - removed)]).astype(np.int32)
                kept = pa.ListArray.from_arrays(left, words.filter(pa.array(~gone)).cast(pa.string()))
                texts = pc.if_else(pa.array(removed > 0), pc.binary_join(kept, " ").cast(texts.type), texts)
            of = owner[runs[:, 0]] if len(runs) else runs[:, 0]
            start = runs[:, 0] - (at[:-1] + np.arange(len(sizes)))[of]
            listed = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                                                ["start", "length", "period"])
            offsets = np.searchsorted(of, np.arange(len(sizes) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["id"], texts, batch["rest"], pa.array(sizes), pa.ListArray.from_arrays(offsets, listed)],
                                             ["id", "text", "rest", "n_words", "runs"])

    schema = T.StructType([*packed.schema, T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS)])
    return unpack(packed.mapInArrow(collapse, schema), docs, key, text, ["n_words", "runs"])
