"""A bigram language model whose weights are learned by deleted interpolation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.blocks import QUESTIONS, answer, ask, in_blocks, lay, lift, read_answers, stretch, totals_by_key
from tabwright.llm.frames import save, small_batches
from tabwright.llm.words import BASE, hash_words, split_words

#: Stands for the end of a text, which is also what its first word follows.
END = np.uint64(0x5851F42D4C957F2D)
#: Contexts are told apart by the binary logarithm of how often they occur, up to this value.
BUCKETS = 16


class Tokens:
    """The tokens of a block's texts in order of their keys, and its distinct words and word pairs."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("id", "ascending"), ("text", "ascending")])
        words, at = split_words(pc.ascii_lower(docs["text"].combine_chunks()))
        self.docs, self.sizes = docs, np.diff(at) + 1
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        hashes = np.insert(hash_words(words), at[1:], END)
        self.learned = np.repeat(docs["learn"].to_numpy(), self.sizes)
        before = np.empty_like(hashes)
        before[1:], before[:1] = hashes[:-1], END
        self.words, self.word = np.unique(hashes, return_inverse=True)
        self.pairs, self.pair = np.unique((before * np.uint64(BASE)) ^ (hashes + np.uint64(1)), return_inverse=True)

    def count(self, of: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(of[self.learned], minlength=n)


class Mixture:
    """Weights of pair, word and uniform estimates for each bucket of context frequency."""

    def __init__(self, weights: np.ndarray, tokens: int, distinct: int):
        self.weights, self.tokens, self.distinct = weights, tokens, distinct

    def log10(self, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log probability of each token from the counts of its pair, its context and itself."""
        part = self.weights[bucket(context)]
        p = part[:, 0] * pair / np.maximum(context, 1) + part[:, 1] * word / max(self.tokens, 1)
        return np.log10(p + part[:, 2] / (self.distinct + 1))


def bucket(context: np.ndarray) -> np.ndarray:
    """Bucket 0 is for contexts that never occur."""
    return np.minimum(np.frexp(context.astype(float))[1], BUCKETS)


def learn_weights(seen: np.ndarray, tokens: int, distinct: int, rounds: int = 50) -> np.ndarray:
    """Expectation-maximisation on held-out counts.

    ``seen`` has a row for each bucket and each class of estimates: bucket, pair estimate, word
    estimate, and how many tokens are in that class.
    """
    if not tokens:
        return np.tile([0.0, 0.0, 1.0], (BUCKETS + 1, 1))
    weights = np.tile([0.4, 0.5, 0.1], (BUCKETS + 1, 1))
    weights[0] = [0.0, 0.8, 0.2]
    which, times = seen[:, 0].astype(int), seen[:, 3]
    estimates = np.column_stack([seen[:, 1:3], np.full(len(seen), 1 / (distinct + 1))])
    for _ in range(rounds):
        share = weights[which] * estimates
        share *= (times / np.maximum(share.sum(axis=1), 1e-300))[:, None]
        # A token's worth of the starting weights keeps a weight above zero, and an unseen bucket as it is.
        total = np.stack([np.bincount(which, s, minlength=BUCKETS + 1) for s in share.T], axis=1) + np.array([0.4, 0.5, 0.1])
        total[0, 0] = 0.0
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def vocabulary_size(rows: DataFrame) -> tuple[int, int]:
    """How many distinct tokens, and how many tokens, the rows to learn from have."""
    shards = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def distinct(batches):
        for batch in small_batches(batches, 32 << 20):
            words, _ = split_words(pc.ascii_lower(batch["text"]))
            keys, counts = np.unique(np.append(hash_words(words), END), return_counts=True)
            counts[keys == END] = batch.num_rows
            yield from ask(0, keys, counts, shards).to_batches()

    def count(table: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([lift(k.as_py()) for k in table["keys"]]))
        return pa.table({"distinct": [len(keys)], "tokens": [sum(int(stretch(v.as_py(), n.as_py()).sum()) for v, n in zip(table["vals"], table["count"]))]})

    found = rows.where("learn").select("text").mapInArrow(distinct, QUESTIONS).groupBy("shard")
    total = found.applyInArrow(count, "distinct long, tokens long").agg(F.sum("distinct"), F.sum("tokens")).first()
    return total[0] or 0, total[1] or 0


class Counts:
    """How often each token of a batch of texts, its context and the pair of both were learned."""

    def __init__(self, batch: pa.RecordBatch):
        self.sizes = batch["n_tokens"].to_numpy()
        self.word, self.pair = self._read(batch["words"]), self._read(batch["pairs"])
        ends = np.cumsum(self.sizes)
        self.context = np.roll(self.word, 1)
        # A text's first word follows the end of a text, which is also its last token.
        self.context[ends - self.sizes] = self.word[ends - 1]

    def _read(self, data: pa.Array) -> np.ndarray:
        parts = [lift(x.ljust(8 * n, b"\0")) for x, n in zip(data.to_pylist(), self.sizes.tolist())]
        return np.concatenate([np.zeros(0, np.uint64), *parts]).astype(np.int64)


def with_counts(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Each text's number of tokens, and how often its words and pairs were learned, for ``Counts``."""
    blocks, count = in_blocks(rows, block_bytes)
    shards, pair_shards = max(1, count // 8), max(1, count * 3 // 8)

    def questions(table: pa.Table) -> pa.Table:
        own, block = Tokens(table), table["block"][0].as_py()
        words = ask(block, own.words, own.count(own.word, len(own.words)), shards)
        pairs = ask(block, own.pairs, own.count(own.pair, len(own.pairs)), pair_shards)
        return pa.concat_tables([words, pairs.set_column(1, "shard", pc.add(pairs["shard"], shards))])

    def told(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = Tokens(table)
        _, word = read_answers(answers.filter(pc.less(answers["shard"], shards)))
        _, pair = read_answers(answers.filter(pc.greater_equal(answers["shard"], shards)))
        ends = np.cumsum(own.sizes).tolist()
        # High bytes come last and are mostly zero.
        short = lambda x: pa.array([lay(x[i:j]).rstrip(b"\0") for i, j in zip([0, *ends], ends)], pa.binary())
        return pa.table({"id": own.docs["id"], "learn": own.docs["learn"], "n_tokens": own.sizes,
                         "words": short(word[own.word]), "pairs": short(pair[own.pair])})

    grouped = blocks.groupBy("block")
    answers = answer(grouped.applyInArrow(questions, QUESTIONS), totals_by_key, with_keys=False)
    kind = rows.schema["id"].dataType.simpleString()
    return grouped.cogroup(answers.groupBy("block")).applyInArrow(
        told, f"id {kind}, learn boolean, n_tokens long, words binary, pairs binary")


def tune(counted: DataFrame, tokens: int, distinct: int) -> np.ndarray:
    """Weights from all tokens that were learned, each judged by the counts of all others."""
    def classes(batches):
        for batch in small_batches(batches):
            own = Counts(batch)
            pair, context, word = own.pair - 1, own.context - 1, own.word - 1
            scale = lambda p: np.where(p > 0, np.round(np.log2(np.maximum(p, 1e-300)) * 8), -9999).astype(np.int64)
            # One number for each class is much faster to sort than three.
            code = (bucket(context) << 40) + (scale(pair / np.maximum(context, 1)) + 10_000 << 20) + scale(word) + 10_000
            code, times = np.unique(code, return_counts=True)
            yield pa.RecordBatch.from_pydict({"b": code >> 40, "p": (code >> 20 & 0xFFFFF) - 10_000, "w": (code & 0xFFFFF) - 10_000, "n": times})

    seen = (counted.where("learn").select("n_tokens", "words", "pairs").mapInArrow(classes, "b long, p long, w long, n long")
            .groupBy("b", "p", "w").agg(F.sum("n").alias("n")).toPandas().to_numpy(float))
    seen[:, 1:3] = np.where(seen[:, 1:3] > -9999, 2.0 ** (seen[:, 1:3] / 8), 0.0)
    seen[:, 2] /= max(tokens - 1, 1)
    return learn_weights(seen, tokens, distinct)


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                block_bytes: int = 8 << 20) -> DataFrame:
    """Score every text with a language model learned from the rows where ``learn`` is true.

    Returns a row per input row: ``key``, ``n_tokens``, ``n_known`` (tokens that occur in what was
    learned), ``train_tokens``, ``base_score`` (log10 probability under add-one word frequencies) and
    ``score`` (log10 probability under the mixture).

    Words are compared without the case of A to Z, and each text ends with a token of its own. The model
    mixes relative frequencies of word pairs and of words with a uniform share. The mixture's weights
    depend on how often the context occurs and are learned by expectation-maximisation on held-out
    counts: each token that is learned from is judged by all others, its own occurrence deleted.

    Blocks of documents exchange counts of distinct words and pairs, so frequent words cost no more than
    others, and no table of counts visits the driver. A null or empty text is one token, its end. Without
    anything to learn from, every token has the same probability. Repeated rows are learned from and
    scored each.
    """
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    distinct, tokens = vocabulary_size(rows)
    counted = save(with_counts(rows, block_bytes), "counts", "zstd")
    model = Mixture(tune(counted, tokens, distinct), tokens, distinct)

    def score(batches):
        for batch in small_batches(batches):
            own = Counts(batch)
            owner = np.repeat(np.arange(len(own.sizes)), own.sizes)
            per_text = lambda x: np.bincount(owner, x, minlength=len(own.sizes))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_tokens"], pa.array(per_text(own.word > 0).astype(np.int64)),
                 pa.array(per_text(np.log10((own.word + 1) / (tokens + distinct + 1)))),
                 pa.array(per_text(model.log10(own.pair, own.context, own.word)))],
                ["id", "n_tokens", "n_known", "base_score", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    scored = counted.mapInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(key), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
