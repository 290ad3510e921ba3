"""Packing of documents into training sequences, each filled with the documents nearest to its first."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.blocks import QUESTIONS, answer, ask, in_blocks, read_answers, totals_by_key
from tabwright.llm.frames import even_batches
from tabwright.llm.words import Remembered, as_list, hash_words, split_words

WORDS = "word_bpe_49k.json"
PIECES = "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


#: Punctuation at the end of a word, behind a Latin letter or digit; the tokenizer always parts it from them.
ENDING = r"(?s)^(?P<word>.*[A-Za-z0-9\x{DF}-\x{F6}\x{F8}-\x{FF}])(?P<ending>[!-&(-/:;=?@\[-`{}~]+)$"
#: Words that the tokenizer keeps whole: Latin letters that change neither in number nor in kind.
WHOLE = r"^[a-z\x{DF}-\x{F6}\x{F8}-\x{FF}]+$"


class WordEncoder:
    """Token identifiers of single words, by a tokenizer that drops white space and ignores case."""

    def __init__(self, path: str, limit: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.limit, self.known = Tokenizer.from_file(path), limit, {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.last = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, words: list[str]) -> list[bytes]:
        """Identifiers of each word. A word and the punctuation that ends it are looked up by themselves,
        in lower case; texts that might hold one of the tokenizer's control strings stay as they are."""
        words = pa.array(words, pa.string())
        parts = pc.extract_regex(words, ENDING)
        stem, ending = (pc.fill_null(pc.struct_field(parts, i), x) for i, x in ((0, words), (1, "")))
        stem = as_list(pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(stem)))
        ending = as_list(pc.if_else(pc.match_substring(words, "<|"), "", ending))
        if len(self.known) > self.limit:
            self.known = {}
        new = list(dict.fromkeys(w for w in [*stem, *set(ending)] if w not in self.known))
        whole = pc.match_substring_regex(pa.array(new, pa.string()), WHOLE).to_pylist()
        self._learn_whole([w for w, x in zip(new, whole) if x])
        self._learn([w for w, x in zip(new, whole) if not x])
        known = self.known
        return [known[w] + known[e] if e else known[w] for w, e in zip(stem, ending)]

    def _learn(self, words: list[str]) -> None:
        ids = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, np.int32).tobytes()) for w, e in zip(words, ids))

    def _learn_whole(self, words: list[str]) -> None:
        """Many words at once, as a text: each ends with the only one of its tokens that marks an end."""
        groups = [" ".join(words[i:i + 256]) for i in range(0, len(words), 256)]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.int32), *(np.array(x, np.int32) for x in ids)])
        ends, data = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist(), ids.astype(np.int32).tobytes()
        self.known.update(zip(words, (data[i:j] for i, j in zip([0, *ends], ends)), strict=True))


def document_terms(words: pa.DictionaryArray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ascending hashes of all distinct words, and a row for each distinct word of each document, in order
    of document and hash: the document, the hash's position and how often the word occurs in it."""
    keys, place = np.unique(hash_words(words.dictionary), return_inverse=True)
    rows, counts = np.unique(owner * max(1, len(keys)) + place[words.indices.to_numpy()], return_counts=True)
    return keys, *np.divmod(rows, max(1, len(keys))), counts


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, and the number of each one's text. Only ASCII white space parts them;
    what else is white space to the tokenizer, it drops from within a word."""
    words, at = split_words(texts)
    return words, np.repeat(np.arange(len(at) - 1), np.diff(at))


def _rarest(docs: int, doc: np.ndarray, order: np.ndarray, keys: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of the lowest ``order`` in each document, and that order; 0 and ``last`` if it has none."""
    low, best = np.full(docs, last), np.full(docs, np.iinfo(np.uint64).max)
    np.minimum.at(low, doc, order)
    first = order == low[doc]
    np.minimum.at(best, doc[first], keys[first])
    return np.where(low < last, best, np.uint64(0)), low


def near_together(rows: DataFrame, shard_bytes: int, block_bytes: int = 8 << 20, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Deal documents so that those which share rare words are next to each other.

    Adds ``weights``: the BM25 weight of each distinct word of a document in order of the words' hashes,
    from document frequencies in the whole table, or 0 for a word of one document or of over half of them.
    A weight is one byte, in steps of a 255th of the largest possible one, as in indexes of impacts.

    A document goes where its rarest word leads whose documents fill a few sequences (a 32nd of a
    shard); if it has none, its most frequent rarer word decides. Words of more documents lead to several
    places, so that no task gets all documents of a frequent word.
    """
    blocks, count = in_blocks(rows, block_bytes)
    shards = max(1, count // 4)

    def terms(table: pa.Table):
        words, owner = words_of(table["text"].combine_chunks())
        return (*document_terms(words.dictionary_encode(), owner), np.bincount(owner, minlength=table.num_rows))

    def questions(table: pa.Table) -> pa.Table:
        keys, _, term, _, lengths = terms(table)
        # The first three keys stand for all documents, words and bytes.
        totals = [table.num_rows, lengths.sum(), pc.sum(pc.binary_length(table["text"])).as_py()]
        return ask(table["block"][0].as_py(), np.concatenate([np.arange(3, dtype=np.uint64), keys]),
                   np.concatenate([totals, np.bincount(term, minlength=len(keys))]), shards)

    def weigh(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, doc, term, counts, lengths = terms(table)
        (docs, words, size), spread = np.split(read_answers(answers)[1], [3])
        spread, key = spread[term], keys[term]
        useful = (spread > 1) & (spread * 2 <= docs)
        weights = np.log((docs - spread + 0.5) / (spread + 0.5)) * counts * (k1 + 1)
        weights /= counts + k1 * (1 - b + b * lengths[doc] * docs / max(1, words))
        steps = np.ceil(weights * 255 / ((k1 + 1) * np.log(docs + 1)))
        data, at = np.where(useful, steps, 0).astype(np.uint8).tobytes(), np.searchsorted(doc, np.arange(len(lengths) + 1))
        enough = max(2, shard_bytes * docs / max(1, size) / 32)
        order = np.where(spread >= enough, spread, 2 * docs - spread)
        doc, order, key = doc[useful], order[useful], key[useful]
        first, low = _rarest(len(lengths), doc, order, key, 2 * docs)
        other = key != first[doc]
        second, _ = _rarest(len(lengths), doc[other], order[other], key[other], 2 * docs)
        sharing = np.where(low == 2 * docs, docs, np.where(low > docs, 1, low))
        return pa.table({"id": table["id"], "text": table["text"], "weights": pa.array([data[i:j] for i, j in zip(at, at[1:])], pa.binary()),
                         "first": first.view(np.int64), "second": second.view(np.int64),
                         "places": np.ceil(sharing / (4 * enough)).astype(np.int64)})

    grouped = blocks.groupBy("block")
    answers = answer(grouped.applyInArrow(questions, QUESTIONS), totals_by_key, with_keys=False)
    kind = rows.schema["id"].dataType.simpleString()
    led = grouped.cogroup(answers.groupBy("block")).applyInArrow(
        weigh, f"id {kind}, text string, weights binary, first long, second long, places long")
    led = led.withColumn("place", F.pmod(F.xxhash64("id", "text"), "places"))
    return led.repartition("first", "place").sortWithinPartitions("first", "place", "second").select("id", "text", "weights")


class Neighbours:
    """An index over one shard's documents, from the weight of each distinct word in each of them."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, weight: np.ndarray, docs: int):
        # Words of a single document match nothing here.
        useful = (weight > 0) & (np.bincount(term[weight > 0], minlength=term.max(initial=-1) + 1) > 1)[term]
        order = np.argsort(term[useful], kind="stable")
        term, self.doc, self.weight = (x[useful][order] for x in (term, doc, weight))
        first = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])) if len(term) else term
        self.size = np.diff(np.append(first, len(term)))
        group = np.repeat(np.arange(len(first)), self.size)
        order = np.argsort(self.doc, kind="stable")
        self.first, self.terms, self.docs = first, group[order], docs
        self.own = np.searchsorted(self.doc[order], np.arange(docs + 1))

    def ranked(self, doc: int) -> np.ndarray:
        """All documents, the most similar to ``doc`` first, those without a common word last."""
        terms = self.terms[self.own[doc]:self.own[doc + 1]]
        if not len(terms):
            return np.arange(self.docs)
        size = self.size[terms]
        at = np.repeat(self.first[terms] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.argsort(-np.bincount(self.doc[at], self.weight[at], minlength=self.docs), kind="stable")


def fill(sizes: np.ndarray, near: Neighbours, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut documents into pieces (document, start, length, sequence, offset) that fill all sequences.

    A sequence goes on with what is left of the last document, or starts with the next unused one, and
    then takes that one's nearest unused documents until it is full. What is left for the last sequence
    is dealt to sequences whose lengths are powers of two.
    """
    unused, nexts = np.ones(len(sizes), bool), iter(range(len(sizes)))
    left, doc, start, sequence = int(sizes.sum()), -1, 0, 0
    while left:
        room = window if left >= window else 1 << (left.bit_length() - 1)
        left -= room
        offset, ranked = 0, None
        while offset < room:
            if doc < 0:
                pool = nexts if ranked is None else ranked
                doc, start = next(d for d in pool if unused[d]), 0
                unused[doc] = False
            if ranked is None and sizes[doc] - start < room:
                ranked = iter(near.ranked(doc).tolist())
            length = min(int(sizes[doc]) - start, room - offset)
            yield doc, start, length, sequence, offset
            offset, start = offset + length, start + length
            if start == sizes[doc]:
                doc = -1
        sequence += 1


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", window: int = 2048,
                   end_id: int = 1, shard_bytes: int = 4 << 20) -> DataFrame:
    """Cut all documents into pieces and pack them into sequences of ``window`` tokens.

    Returns a row per piece: ``key``, ``start`` (tokens of its document before it), ``length``,
    ``tokens`` (little-endian 32-bit identifiers), ``doc_tokens`` (of the whole document),
    ``sequence_id`` and ``offset`` (the piece's place in its sequence).

    A document is its words' tokens by the tokenizer file ``tokenizer``, which must exist on every
    executor, and then ``end_id``. Documents that share rare words are first brought together from the
    whole table, see ``near_together``. The document that opens a sequence then finds its nearest unused
    neighbours by BM25 among a shard of about ``shard_bytes`` of text. Similar documents that are led to
    different shards, because their rarest words differ, don't meet. A task holds one shard at a time.
    Sequences are full; only a shard's last tokens go to shorter ones, whose lengths are powers of two,
    so none needs padding.

    Null and empty texts consist of ``end_id``. Repeated rows and keys are packed each. Sequence numbers
    are unique, and depend on how the rows are partitioned; an empty table gives an empty result.
    """
    def run(batches):
        remembered, done = Remembered(WordEncoder(tokenizer).encode, 300_000), TaskContext.get().partitionId() << 40
        for batch in even_batches(batches, shard_bytes):
            words, owner = words_of(batch["text"])
            tokens, sizes, coded = remembered(words, owner, batch.num_rows)
            tokens = np.insert(tokens, np.cumsum(sizes), end_id).astype("<i4")
            _, doc, term, _ = document_terms(coded, owner)
            weight = np.frombuffer(b"".join(batch["weights"].to_pylist()), np.uint8)
            yield shard(batch["id"], tokens, sizes + 1, Neighbours(term, doc, weight, batch.num_rows), done)
            done += len(tokens)

    def shard(ids, tokens, sizes, near, sequences):
        pieces = fill(sizes, near, window)
        doc, start, length, sequence, offset = np.array(list(pieces)).T
        first = ((np.cumsum(sizes) - sizes)[doc] + start).tolist()
        cut = pa.array([tokens[i:i + n].tobytes() for i, n in zip(first, length.tolist())], pa.binary())
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(doc)), start, length, cut, sizes[doc], sequence + sequences, offset],
            ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

    rows = docs.select(F.col(f"`{key}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    packed = near_together(rows, shard_bytes).mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {PIECES}")
    return packed.withColumnRenamed("id", key)
