"""Matching texts by edit distance and sets by common elements, against comparing every pair."""

import random

from tabwright.operators.fuzzy import dictionary_matches, near_words
from tabwright.operators.quantiles import exact_percentiles, score_in_parts
from tabwright.operators.similar_sets import similar_sets
from tabwright.plans.courses import repaired_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def words(rng, n, letters="abé "):
    made = {"".join(rng.choice(letters) for _ in range(rng.randint(0, 14))) for _ in range(n)}
    for w in list(made)[:n // 2]:
        w = list(w)
        for _ in range(rng.randint(1, 5)):
            at = rng.randint(0, len(w))
            w[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "b"])
        made.add("".join(w))
    return sorted(made)


def test_near_words_equal_comparing_every_pair(spark):
    rng = random.Random(2)
    typed, known = words(rng, 90), words(rng, 160)
    for limit in (5, 3, 1):
        got = near_words(spark.createDataFrame([(w,) for w in [*typed, None]], "v string"),
                         spark.createDataFrame([(w,) for w in [*known, None]], "w string"), limit).collect()
        expected = {(a, b, d) for a in typed for b in known if (d := distance(a, b)) < limit}
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_large_dictionary_matches_like_a_small_one(spark):
    rng = random.Random(3)
    typed, known = words(rng, 40), words(rng, 200)
    frame = spark.createDataFrame([(w,) for w in typed], "v string")
    got = {tuple(r) for r in dictionary_matches(frame, "v", known, 3).collect()}
    expected = set()
    for a in typed:
        near = sorted((d, b) for b in known if (d := distance(a, b)) < 3)
        expected |= {(a, b, d, (d, b) == near[0]) for d, b in near} or {(a, None, None, False)}
    assert got == expected


def test_names_are_repaired(spark):
    names = ["Algebra", "Biology", "Algebrb", "é"]
    typed = ["Algebra", "Algbra", "Algbra", "", "Biologyyyyyy", "Chemistry", "Algebrbb"]
    got = repaired_names(spark.createDataFrame([(t,) for t in typed], "t string"), spark.createDataFrame([(n,) for n in names * 2], "n string"))
    assert {tuple(r) for r in got.collect()} == {
        ("Algebra", 1, "Algebra", 0), ("Algbra", 2, "Algebra", 1), ("", 1, "é", 1), ("Biologyyyyyy", 1, None, None),
        ("Chemistry", 1, None, None), ("Algebrbb", 1, "Algebrb", 1)}


def test_similar_sets_equal_comparing_every_pair(spark):
    rng = random.Random(4)
    sets = {tuple(sorted(rng.sample("abcdefghij", rng.randint(0, 7)))) for _ in range(150)}
    frame = spark.createDataFrame([(list(s),) for s in sets], "s array<string>")
    for share in (0.5, 0.8, 1.0):
        got = [(tuple(a), tuple(b)) for a, b in similar_sets(frame, share).collect()]
        expected = {(a, b) for a in sets for b in sets if a and b and len(set(a) & set(b)) >= share * len(set(a) | set(b)) - 1e-9}
        assert set(got) == expected and len(got) == len(expected)


def test_percentiles_of_spread_and_endless_values(spark):
    values = [10.0 ** e for e in range(-300, 300, 3)] + [-(10.0 ** e) for e in range(-300, 300, 7)] + [float("inf")] * 5 + [float("-inf"), 0.0, 0.0]
    frame = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "v double").repartition(3)
    probs = [0.0, 0.01, 0.2, 0.5, 0.6, 0.99, 1.0]
    got = exact_percentiles(frame, ["v"], probs, accuracy=20)
    ordered = sorted(values)
    assert {p: got["v", p] for p in probs} == {p: ordered[max(1, -(-int(p * 100) * len(values) // 100)) - 1] for p in probs}


def test_scores_of_equal_parts(spark):
    for values in ([1] * 5 + [2] * 5 + [3] * 15, list(range(35)), [7], [None, 1, 2, 2, 2, 2, None], [None]):
        frame = spark.createDataFrame([(v,) for v in values], "v int")
        known = [v for v in values if v is not None]
        expected = sorted((v, -(-5 * sum(w <= v for w in known) // len(known))) for v in known)
        got = frame.select("v", score_in_parts(frame, ["v"])["v"].alias("s")).collect()
        assert sorted((v, s) for v, s in got if v is not None) == expected
        assert all(s is None for v, s in got if v is None)
