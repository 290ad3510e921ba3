"""Runs of repetition against a comparison at every distance, on made-up words."""

import hashlib
import random

import numpy as np

from tabwright.llm.jobs import run_digests
from tabwright.llm.runs import PRIME, collapse_runs, find_runs, transform, transform_back


def plain_runs(words):
    """Start, end and smallest period of every run, by start, then period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q) and j > i:
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted(((a, b, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng, letters, size):
    words = [rng.choice(letters) for _ in range(rng.randint(0, size))]
    for _ in range(rng.randint(0, 3)):
        start = rng.randrange(len(words) + 1)
        end, period = rng.randint(start, len(words)), rng.randint(1, 40)
        for i in range(start, end):
            words[i] = words[start + (i - start) % period]
    return words


def test_convolution_by_transform():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, PRIME, (2, 3, 16)).astype(np.uint64)
    got = transform_back(transform(a) * transform(b) % np.uint64(PRIME))
    for x, y, z in zip(a.tolist(), b.tolist(), got.tolist()):
        assert z == [sum(x[j] * y[(i - j) % 16] for j in range(16)) % PRIME for i in range(16)]


def test_runs_equal_comparing_at_every_distance():
    rng = random.Random(7)
    for _ in range(400):
        words = np.array(repetitive(rng, range(rng.choice([1, 2, 3, 9])), 200), np.int64)
        got = find_runs(words, np.full(len(words), len(words)))
        assert [tuple(r) for r in got.tolist()] == plain_runs(words.tolist())


def test_one_word_repeated_very_often_is_one_run():
    words = np.zeros(200_000, np.int64)
    assert find_runs(words, np.full(len(words), len(words))).tolist() == [[0, 200_000, 1]]


def test_texts_are_collapsed(spark):
    rng = random.Random(8)
    texts = [None, "", " \t\n", "a", "é b " * 20, "ja\x1c nein " * 30] + [" ".join(repetitive(rng, "abcdeé", 150)) for _ in range(60)]
    texts += texts[-2:] + ["\n".join("abcabcabcabcabcx")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "7 AS runs", "'x' AS rest").repartition(3)
    cut = {r.doc_id: r for r in collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert len(cut) == len(digests) == len(texts) and all(r.rest == "x" for r in cut.values())
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = plain_runs(words)
        gone = {k for a, b, q in runs for k in range(a + q, b)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert cut[i].n_words == len(words) and [tuple(r) for r in cut[i].runs] == [(a, b - a, q) for a, b, q in runs]
        assert cut[i].text == (kept if gone else text or "")
        longest = min(((a, b - a, q) for a, b, q in runs), key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        listed = "".join(f"{a},{b - a},{q}\n" for a, b, q in runs)
        assert tuple(digests[i]) == (i, len(runs), *longest, longest[0] if longest[2] is None else 1000 * longest[1] // longest[2],
                                     hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
    assert run_digests(docs.where("false")).count() == 0
