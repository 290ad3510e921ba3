"""Encoding and decoding with a SentencePiece byte-pair model, by matching pieces in a suffix array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.llm.words import Remembered

SPACE = "▁"
#: The model's file in a folder of tokenizers.
PIECES = "piece_bpe_32k.model"
#: Characters per suffix array.
BATCH_CHARS = 1 << 20


class PieceModel:
    """A byte-pair vocabulary with byte fallback that leaves its input unchanged."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as proto
        with open(path, "rb") as file:
            model = proto.ModelProto.FromString(file.read())
        spec, kinds = model.normalizer_spec, proto.ModelProto.SentencePiece
        if (model.trainer_spec.model_type != proto.TrainerSpec.BPE or not model.trainer_spec.byte_fallback
                or spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix):
            raise ValueError("needs a byte-pair model with byte fallback, a leading space and no normalisation")
        normal = [(p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL]
        single = sorted((ord(piece), i) for piece, i, _ in normal if len(piece) == 1)
        self.single, self.single_ids = np.array(single, np.int64).reshape(-1, 2).T
        self.byte_ids = np.zeros(256, np.int32)
        self.plain = [b""] * len(model.pieces)
        for piece, i, _ in normal:
            self.plain[i] = piece.replace(SPACE, " ").encode()
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                byte = int(p.piece[3:5], 16)
                self.byte_ids[byte], self.plain[i] = i, bytes([byte])
        # Pieces of two or more characters as rows of letter numbers; a lower rank merges first.
        merged = sorted((p for p in normal if len(p[0]) > 1), key=lambda p: (-p[2], p[1]))
        self.letters = np.array(sorted({ord(c) for piece, _, _ in merged for c in piece}), np.uint32)
        self.sizes = np.array([len(piece) for piece, _, _ in merged])
        # A second row of spellings is for pieces that begin a text, which drop their space.
        self.spelling = pa.array(self.plain + [p.removeprefix(b" ") for p in self.plain], pa.large_binary())
        self.merged_ids = np.array([i for _, i, _ in merged], np.int32)
        rows = np.zeros((len(merged), -(-self.sizes.max() // 4) * 4), np.uint64)
        for row, (piece, _, _) in zip(rows, merged):
            row[:len(piece)] = self._number(np.array([ord(c) for c in piece], np.uint32))
        self.width, self.low = rows.shape[1], _pack(rows)
        rows[np.arange(self.width) >= self.sizes[:, None]] = 0xFFFF
        self.high = _pack(rows)
        self.remembered = Remembered(self.encode_new)

    def _number(self, chars: np.ndarray) -> np.ndarray:
        """Numbers from 1 for characters of pieces, a larger one for all others."""
        at = np.searchsorted(self.letters, chars)
        known = self.letters[np.minimum(at, len(self.letters) - 1)] == chars
        return np.where(known, at + 1, 0xFFFE).astype(np.uint64)

    def _edges(self, text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and rank of every occurrence of a piece, by start.

        The sorted suffixes that begin with a piece are one range, found by two binary searches.
        """
        padded = np.concatenate([self._number(text), np.zeros(self.width, np.uint64)])
        fours = _pack(np.lib.stride_tricks.sliding_window_view(padded, 4))[:, 0]
        suffixes = sort_suffixes(fours, len(text), self.width)
        words = np.stack([fours[k:k + len(text)][suffixes] for k in range(0, self.width, 4)], axis=1)
        first, last = _search(words, self.low, False), _search(words, self.high, True)
        count = last - first
        rank = np.repeat(np.arange(len(count)), count)
        start = suffixes[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        inside = left[start] >= self.sizes[rank]
        edges = np.sort(start[inside] << 32 | rank[inside])
        start, rank = edges >> 32, edges & 0xFFFFFFFF
        return start, start + self.sizes[rank], rank

    def _identify(self, chars: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers of symbols, and how many each has, from their first character and their edge's rank.

        A character without a piece of its own becomes its UTF-8 bytes.
        """
        at = np.minimum(np.searchsorted(self.single, chars), len(self.single) - 1)
        ids = np.where(rank >= 0, self.merged_ids[rank], self.single_ids[at]).astype(np.int32)
        spelled = (rank < 0) & (self.single[at] != chars)
        lost = chars[spelled]
        sizes = np.ones(len(chars), np.int64)
        sizes[spelled] += (lost > 0x7F).astype(int) + (lost > 0x7FF) + (lost > 0xFFFF)
        ids = np.repeat(ids, sizes)
        ids[np.repeat(spelled, sizes)] = self.byte_ids[np.frombuffer(lost.tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, sizes

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Identifiers of each unit as 32-bit numbers; no piece may reach over two units."""
        whole, sizes = "".join(units), np.array([len(u) for u in units], np.int64)
        text = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        ends = np.cumsum(sizes)
        start, end, rank = self._edges(text, np.repeat(ends, sizes) - np.arange(len(text)))
        owner = np.repeat(np.arange(len(units)), sizes)
        begins, rank = merge(len(text), owner, start, end, rank)
        ids, counts = self._identify(text[begins], rank[begins])
        cuts = np.cumsum(np.bincount(owner[begins], counts, minlength=len(units))).astype(np.int64) * 4
        data = ids.tobytes()
        return [data[i:j] for i, j in zip([0, *cuts.tolist()], cuts.tolist())]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Identifiers of each text; null and empty texts have none."""
        flat, sizes, _ = self.remembered(*split_units(texts), len(texts))
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), flat)

    def encode_new(self, units: list[str]) -> list[bytes]:
        """``encode_units`` in batches of about ``BATCH_CHARS`` characters."""
        ends = np.cumsum([len(u) for u in units])
        cuts = np.searchsorted(ends, np.arange(0, (ends[-1] if units else 0) + BATCH_CHARS, BATCH_CHARS))
        return [ids for i, j in zip(cuts, cuts[1:]) if i < j for ids in self.encode_units(units[i:j])]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of identifiers; bytes that form no character become U+FFFD."""
        at, flat = ids.offsets.to_numpy().astype(np.int64), ids.flatten().to_numpy().astype(np.int64)
        at -= at[0]
        flat[at[:-1][np.diff(at) > 0]] += len(self.plain)
        spelled = pa.LargeListArray.from_arrays(at, self.spelling.take(pa.array(flat)))
        texts = pc.binary_join(spelled, pa.scalar(b"", pa.large_binary()))
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.large_string())


def sort_suffixes(fours: np.ndarray, count: int, width: int) -> np.ndarray:
    """The first ``count`` positions in order of the ``width`` letters from there on.

    ``fours`` has each position's next four letters as a number. Ranks of shorter runs, taken in pairs,
    order runs of up to twice the length.
    """
    keys, span = fours, 4
    while span < width:
        step = min(span, width - span)
        rank = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        keys, span = rank[:-step] << np.uint64(32) | rank[step:], span + step
    return np.argsort(keys[:count])


def _pack(rows: np.ndarray) -> np.ndarray:
    """Rows of 16-bit letter numbers as rows of 64-bit words that sort alike."""
    return sum(rows[:, k::4] << np.uint64(48 - 16 * k) for k in range(4))


def _search(words: np.ndarray, wanted: np.ndarray, right: bool) -> np.ndarray:
    """Positions of the rows ``wanted`` in the sorted rows ``words``, all searched at once."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(words))
    while (going := low < high).any():
        mid = (low + high) // 2
        row = words[np.minimum(mid, len(words) - 1)]
        differ = row != wanted
        column = differ.argmax(axis=1)
        pick = np.arange(len(wanted)), column
        below = np.where(differ[pick], row[pick] < wanted[pick], right) & going
        low, high = np.where(below, mid + 1, low), np.where(going & ~below, mid, high)
    return low


def merge(size: int, owner: np.ndarray, start: np.ndarray, end: np.ndarray,
          rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Relax edges until none applies; marks the characters that begin a symbol, with the symbol's rank.

    A symbol of one character has the rank -1.

    An edge applies while it spans exactly two symbols. Each round joins, in every unit, the edge of the
    lowest rank, the leftmost of equals, which is the order in which byte-pair merging proceeds.
    """
    begins, after = np.ones(size + 1, bool), np.arange(1, size + 2)
    made = np.full(size, -1)
    key = rank.astype(np.int64) << 40 | np.arange(len(rank))
    alive = np.arange(len(start))
    while len(alive):
        alive = alive[begins[start[alive]] & begins[end[alive]]]
        ready = alive[after[np.minimum(after[start[alive]], size)] == end[alive]]
        if not len(ready):
            break
        unit = owner[start[ready]]
        best = np.minimum.reduceat(key[ready], np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))) & ((1 << 40) - 1)
        begins[after[start[best]]] = False
        after[start[best]], made[start[best]] = end[best], rank[best]
    return begins[:size], made


def split_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs of spaces with the word behind them, spaces as in pieces, and each one's text number."""
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
    lists = pc.split_pattern(texts, " ")
    parts, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    last = np.append(owner[1:] != owner[:-1], True)[:len(owner)]
    keep = np.flatnonzero((pc.binary_length(parts).to_numpy() > 0) | last)
    before = np.concatenate([[-1], keep[:-1]])
    spaces = keep - np.maximum(before, np.searchsorted(owner, owner[keep]) - 1)
    full = pc.binary_length(texts).to_numpy()[owner[keep]] > 0
    keep, spaces = keep[full], spaces[full]
    lead = pc.binary_repeat(pa.scalar(SPACE, pa.large_string()), pa.array(spaces))
    return pc.binary_join_element_wise(lead, parts.take(pa.array(keep)), pa.scalar("", pa.large_string())), owner[keep]


_models: dict[str, PieceModel] = {}


def _model(path: str) -> PieceModel:
    """The model of a file, read once in each worker."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_pieces(text: Column, path: str) -> Column:
    """Identifiers of ``text`` (array of int), equal to the SentencePiece library's own.

    Each batch's distinct words are joined and indexed by a suffix array, in which every piece of the
    vocabulary is searched; the resulting edges are sorted by position and relaxed in merging order.
    Null and empty texts give an empty array. ``path`` must exist on every executor.
    """
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        model = _model(path)
        return pa.concat_arrays([model.encode(texts.slice(i, 1000)) for i in range(0, max(1, len(texts)), 1000)])

    return encoded(text)


def decode_pieces(ids: Column, path: str) -> Column:
    """The text of identifiers; null gives null. Only the sign U+2581 comes back changed, as a space."""
    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        model, filled = _model(path), pc.fill_null(lists, [])
        texts = [model.decode(filled.slice(i, 1000)).cast(pa.string()) for i in range(0, max(1, len(filled)), 1000)]
        return pc.if_else(lists.is_valid(), pa.concat_arrays(texts), None)

    return decoded(ids)
