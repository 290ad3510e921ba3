"""Words of texts as Arrow and numpy arrays, and hashes of word sequences.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: An odd multiplier for sequence hashes, which are polynomials modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def as_list(values: pa.Array) -> list:
    """Python values of an array without nulls, much faster than one by one."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and each text's first position among them (n + 1 values).

    Null and blank texts have no words.
    """
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    blank = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    counts = np.diff(lists.offsets.to_numpy()) - blank
    words = lists.flatten()
    if blank.any():
        words = words.filter(pc.greater(pc.binary_length(words), 0))
    return words, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash per word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = as_list(coded.dictionary.cast(pa.large_binary()))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in distinct), np.uint64, len(distinct))
    return hashes[coded.indices.to_numpy()] if len(distinct) else np.zeros(0, np.uint64)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values, from sums over runs of 1, 2, 4, ..."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, part, span = np.zeros(n, np.uint64), 0, hashes, 1
    while True:
        if width & span:
            out += part[done:done + n] * np.uint64(pow(BASE, done, 1 << 64))
            done += span
        if done == width:
            return out
        part = part[:-span] + part[span:] * np.uint64(pow(BASE, span, 1 << 64))
        span *= 2


class Remembered:
    """32-bit identifiers of words; those of recent words are remembered from one call to the next."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 600_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def __call__(self, words: pa.Array, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """All identifiers in order, how many each of the ``texts`` has, and the words' dictionary codes.

        ``owner`` is the ascending number of each word's text.
        """
        coded = words.dictionary_encode()
        distinct = as_list(coded.dictionary)
        if len(self.known) > self.limit:
            self.known = {}
        new = [w for w in distinct if w not in self.known]
        self.known.update(zip(new, self.encode(new)))
        parts = [self.known[w] for w in distinct]
        counts, codes = np.array([len(p) // 4 for p in parts], np.int64), coded.indices.to_numpy().astype(np.int64)
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(texts, np.int64), coded
        many = counts[codes]
        ends = np.cumsum(many)
        at = np.repeat((np.cumsum(counts) - counts)[codes] - ends + many, many) + np.arange(ends[-1])
        return np.frombuffer(b"".join(parts), np.int32)[at], np.bincount(owner, many, minlength=texts).astype(np.int64), coded
