"""Language identification with averaged embeddings of hashed subwords."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.words import as_list, hash_windows, hash_words

UNKNOWN = "und"
STRUCT = "struct<lang_pred: string, score: double, reliable: boolean>"


def letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case words of letters, and the number of the text that each belongs to.

    Accents and other marks belong to the letter before them; after anything else they don't count.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+\pM*|^\pM+", " ")
    lists = pc.split_pattern(plain, " ")
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    some = pc.greater(pc.binary_length(words), 0)
    return words.filter(some), owner.filter(some).to_numpy()


def subwords(words: pa.Array, buckets: int, longest: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of each word and its letter sequences up to ``longest``, and each one's word."""
    marked = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    sizes = pc.utf8_length(marked).to_numpy().astype(np.int64)
    letters = np.frombuffer("".join(as_list(marked)).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
    found, owners = [hash_words(words)], [np.arange(len(sizes))]
    for n in range(1, longest + 1):
        at = np.flatnonzero(left >= n)
        found.append(hash_windows(letters, n)[at])
        owners.append(owner[at])
    mixed = np.concatenate(found) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), np.concatenate(owners)


@dataclass
class LanguageModel:
    """A table of language scores per subword bucket, the product of embeddings and softmax weights."""

    names: list[str]
    table: np.ndarray
    bias: np.ndarray
    heat: float
    least: float

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its calibrated probability (0 without letters)."""
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        words, owner = letter_words(texts)
        coded = words.dictionary_encode()
        bucket, word = subwords(coded.dictionary, len(self.table))
        distinct = len(coded.dictionary)
        sums = np.stack([np.bincount(word, self.table[bucket, k], minlength=distinct) for k in range(len(self.names))])
        parts, ids = np.bincount(word, minlength=distinct), coded.indices.to_numpy()
        count = np.bincount(owner, parts[ids], minlength=len(texts))
        logits = np.stack([np.bincount(owner, s[ids], minlength=len(texts)) for s in sums], axis=1)
        p = softmax((logits / np.maximum(count, 1)[:, None] + self.bias) / self.heat)
        best = p.argmax(axis=1)
        return ([self.names[b] if c else UNKNOWN for b, c in zip(best, count)],
                np.where(count > 0, p[np.arange(len(p)), best], 0.0))

    def column(self, text: Column) -> Column:
        """``predict`` as a column of ``lang_pred``, ``score`` and ``reliable``."""
        @F.arrow_udf(STRUCT)
        def predicted(texts: pa.Array) -> pa.Array:
            names, scores = [], []
            for i in range(0, len(texts), 1000):
                name, score = self.predict(texts.slice(i, 1000))
                names, scores = names + name, scores + score.tolist()
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array([s >= self.least and n != UNKNOWN for n, s in zip(names, scores)], pa.bool_())],
                ["lang_pred", "score", "reliable"])

        return predicted(text)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language(texts: pa.Array, langs: list[str], buckets: int = 1 << 16, width: int = 12,
                 epochs: int = 12, rate: float = 1.0, precision: float = 0.99) -> LanguageModel:
    """Train by stochastic gradient descent on four fifths of the texts and calibrate on the rest.

    A text is the mean of its subwords' embeddings; a linear softmax on top gives the languages.
    Calibration picks the softmax's temperature by likelihood, and the least probability at which
    ``precision`` of the accepted texts are right.
    """
    names = sorted(set(langs))
    goal = np.array([names.index(x) for x in langs], np.int64)
    words, owner = letter_words(texts)
    coded = words.dictionary_encode()
    bucket, word = subwords(coded.dictionary, buckets)
    order = np.argsort(word, kind="stable")
    bucket, ends = bucket[order], np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(coded.dictionary)))])
    ids, cuts = coded.indices.to_numpy(), np.searchsorted(owner, np.arange(len(texts) + 1))
    bags = []
    for i, j in zip(cuts, cuts[1:]):
        found, times = np.unique(np.concatenate([bucket[ends[w]:ends[w + 1]] for w in ids[i:j]] or [bucket[:0]]), return_counts=True)
        bags.append((found, times / max(1, times.sum())))
    rng = np.random.default_rng(0)
    embed, out, bias = rng.normal(0, 0.1, (buckets, width)), np.zeros((width, len(names))), np.zeros(len(names))
    full = [i for i, (found, _) in enumerate(bags) if len(found)]
    held, train = full[::5] if len(full) >= 20 else full, [x for k, x in enumerate(full) if k % 5 or len(full) < 20]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            found, share = bags[i]
            mean = share @ embed[found]
            error = softmax((mean @ out + bias)[None])[0]
            error[goal[i]] -= 1
            back = out @ error
            out -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            embed[found] -= step * len(found) ** 0.5 * share[:, None] * back
    table = embed @ out
    logits = np.array([share @ table[found] + bias for found, share in (bags[i] for i in held)]).reshape(-1, len(names))
    heats = np.geomspace(0.5, 5, 40)
    loss = [-np.log(softmax(logits / t)[np.arange(len(held)), goal[held]] + 1e-12).sum() for t in heats]
    heat = float(heats[int(np.argmin(loss))])
    p = softmax(logits / heat) if len(held) else np.zeros((0, len(names)))
    best = np.argsort(-p.max(axis=1, initial=0))
    right = np.cumsum((p.argmax(axis=1) == goal[held])[best]) / np.arange(1, len(best) + 1) if len(held) else np.zeros(0)
    good = np.flatnonzero(right >= precision)
    return LanguageModel(names, table, bias, heat, float(p.max(axis=1)[best][good[-1]]) if len(good) else 1.0)


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    sample_rows: int = 600) -> LanguageModel:
    """Fit on about ``sample_rows`` texts of each language, chosen by a hash of their keys.

    Rows with a null language or text are ignored. Without any, every text's
    language is unknown.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = known.groupBy(lang).count().collect()
    if not counts:
        return LanguageModel([], np.zeros((1, 0)), np.zeros(0), 1.0, 1.0)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, sample_rows / r[1]))])
    drawn = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < share[F.col(lang)] * (1 << 30)
    rows = known.where(drawn).select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).toArrow()
    rows = rows.sort_by([("k", "ascending"), ("t", "ascending")])
    return fit_language(rows["t"].combine_chunks(), rows["l"].to_pylist())
