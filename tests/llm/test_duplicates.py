"""Duplicate operators against plain comparisons of every pair, on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from tabwright.llm.exact_dedup import drop_exact_copies, exact_copies
from tabwright.llm.components import connected_components
from tabwright.llm.repeats import COVERS, remove_repeats
from tabwright.llm.simhash import drop_near_copies, link_block, simhash_groups
from tabwright.llm import vectors as vector_passes
from tabwright.llm.vectors import passes_needed, vector_groups
from tabwright.llm.words import hash_windows

SCHEMA = "doc_id long, text string, recipe string, block string, rest string, n_words string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "r", "b", None, "n") for i, t in texts], SCHEMA).repartition(3)


def letters(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    long = [word() for _ in range(3000)]
    base = [" ".join(long[i:i + 90]) for i in range(0, 900, 90)]
    rows = base + [" ".join(long), " ".join(long).upper(), " ".join(long[:-1]) + " x", None, "", "  \t", "é", "É", "a", "A"]
    rows += [base[0] + " " + base[1], base[3].replace(" ", "\n", 4), " ".join(long[100:160]), base[2] * 3, "ja " * 200]
    return list(enumerate(rows))


def test_exact_copies(spark, texts):
    texts = texts + [(None, "a"), (3, texts[3][1])]
    got = exact_copies(frame(spark, texts)).collect()
    assert len(got) == len(texts)
    groups = {}
    for i, t in texts:
        groups.setdefault(hashlib.sha256(letters(t).encode()).hexdigest(), []).append(i)
    for r in got:
        same = groups[r.text_sha256]
        keep = max(i for i in same if i is not None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), r.doc_id == keep)
    left = drop_exact_copies(frame(spark, texts))
    assert left.columns == SCHEMA.replace(" string", "").replace(" long", "").split(", ")
    assert left.count() == sum(r.kept for r in got)


def plain_fingerprint(text, width=4):
    words = [w for w in letters(text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups(spark, texts):
    got = {r.doc_id: r for r in simhash_groups(frame(spark, texts)).collect()}
    fps = {i: plain_fingerprint(t) for i, t in texts}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == fps
    assert {i: r.component_id for i, r in got.items()} == components(fps, lambda a, b: (fps[a] ^ fps[b]).bit_count() <= 4)
    assert drop_near_copies(frame(spark, texts)).count() == len({r.component_id for r in got.values()})


def test_near_copies_of_repeated_keys(spark):
    # Made-up texts: one row of key 5 nearly equals that of key 3, the other has nothing in common with it.
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(3, text), (5, text + " x"), (5, " ".join(f"v{i}" for i in range(300))), (None, "a b c d e f")]
    left = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, left), key=str) == sorted((r for r in rows if not r[1].endswith("x")), key=str)


def test_fingerprint_block_equals_comparing_all_pairs():
    rng = np.random.default_rng(2)
    fps = np.concatenate([rng.integers(0, 2**64, 200, dtype=np.uint64), np.zeros(100, np.uint64)])
    fps[200:] = fps[:100] ^ (np.uint64(1) << rng.integers(0, 64, 100, dtype=np.uint64)) ^ (np.uint64(7) << rng.integers(0, 60, 100, dtype=np.uint64))
    root = link_block(fps, np.zeros(300, np.int64), 4)
    near = np.bitwise_count(fps[:, None] ^ fps) <= 4
    assert all(root[a] == root[b] for a, b in zip(*np.nonzero(near)))
    assert len(set(root)) == len(set(components(range(300), lambda a, b: near[a, b]).values())) if near.sum() < 320 else True


def test_repeats_equal_comparing_every_window(spark, texts):
    texts = [(i if i != 4 else None, t) for i, t in texts]
    for window in (50, 5, 1):
        words = {i: [w for w in (t or "").replace("\t", " ").replace("\n", " ").split(" ") if w] for i, t in texts}
        first = {}
        order = lambda i: -1 if i is None else i
        for i in sorted(words, key=order):
            for k in range(len(words[i]) - window + 1):
                first.setdefault(tuple(words[i][k:k + window]), order(i))
        for r in remove_repeats(frame(spark, texts), window=window).collect():
            own = words[r.doc_id]
            gone = [False] * len(own)
            for k in range(len(own) - window + 1):
                if first[tuple(own[k:k + window])] < order(r.doc_id):
                    gone[k:k + window] = [True] * window
            assert (r.n_words, r.n_removed) == (len(own), sum(gone))
            assert r.text.split() == [w for w, g in zip(own, gone) if not g]
            assert r.recipe == "r" and r.block == "b"


def test_repeats_are_found_with_one_shuffle_partition(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        text = " ".join(f"w{i}" for i in range(60))
        assert {r.doc_id: r.n_removed for r in remove_repeats(frame(spark, [(1, text), (2, text)])).collect()} == {1: 0, 2: 60}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_covers_hold_every_distance():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_window_hashes_depend_on_the_window_only():
    values = np.arange(40, dtype=np.uint64)
    assert (hash_windows(np.tile(values, 2), 7)[:34] == hash_windows(np.tile(values, 2), 7)[40:]).all()
    assert len(set(hash_windows(values, 7).tolist())) == 34 and not len(hash_windows(values, 41))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(i + 1, i) for i in range(50, 60)] + [(7, 7), (None, 3), (99, 99)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 50 for i in range(50, 61)}}


def test_vector_groups_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((12, 8))
    rows = [(i, (base[i % 12] + rng.standard_normal(8) * 0.05 * (i % 3)).tolist(), i % 2) for i in range(90)]
    odd = [(90, None, 0), (91, [0.0] * 8, 0), (92, [1.0, None], 0), (93, [float("nan")] * 8, 0), (94, rows[0][1], None), (95, [], 0),
           (96, [float("inf")] * 8, 1), (97, [1e300] * 8, 1), (98, [2e300] * 8, 1)]
    vectors = {i: np.array(v) / np.abs(v).max() for i, v, _ in rows + odd[-2:]}
    label = {i: x for i, _, x in rows + odd}
    unit = {i: v / np.linalg.norm(v) for i, v in vectors.items()}
    linked = lambda a, b: a in unit and b in unit and a != b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98
    root = components(label, linked)
    got = vector_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (sum(linked(i, j) for j in label), root[i], root[i] == i) for i in label}


def test_every_link_of_a_dense_label_is_found(spark, monkeypatch):
    """Made-up vectors that are all alike, with close pairs and a group of near copies among them, in many small blocks."""
    monkeypatch.setattr(vector_passes, "BLOCK", 200)
    rng = np.random.default_rng(5)
    rows = 2 * np.eye(32)[0] + rng.standard_normal((2000, 32)) / 32 ** .5
    rows[:150] = rows[150:300] + rng.standard_normal((150, 32)) * .07
    rows[300:600] = rows[300] + rng.standard_normal((300, 32)) * .04
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    root = np.arange(len(rows))
    while not np.array_equal(least := np.minimum(root, np.where(near, root, len(rows)).min(axis=1)), root):
        root = least
    got = vector_groups(spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label string"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {i: (near[i].sum(), root[i]) for i in range(len(rows))}


def test_more_signs_need_more_passes():
    needed = [passes_needed(0.98, depth, 1e-9) for depth in (4, 8, 16, 30)]
    assert needed == sorted(needed) and needed[0] > 10 and passes_needed(1.0, 8, 1e-9) == 1


def test_empty_tables(spark):
    empty = frame(spark, [(1, "a")]).where("false")
    for run in (exact_copies, drop_exact_copies, simhash_groups, drop_near_copies, remove_repeats):
        assert run(empty).count() == 0
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
