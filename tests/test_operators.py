import math
import random

import numpy as np
from pyspark.sql import functions as F
from tabwright.operators.fuzzy import dictionary_matches
from tabwright.operators.profile import drop_impact, missing_profile
from tabwright.operators.quantiles import exact_percentiles, grouped_lower_quantile
from tabwright.operators.ranking import top_k


def test_exact_percentiles_match_brute_force(spark):
    rnd = random.Random(5)
    values = [rnd.choice([rnd.random() * 100, 7.0, None]) for _ in range(3000)]
    df = spark.createDataFrame([(v, -(v or 0.0)) for v in values], "a double, b double")
    probs = [0.01, 0.25, 0.5, 0.99, 1.0]
    got = exact_percentiles(df, ["a", "b"], probs, accuracy=100)
    for col, data in (("a", [v for v in values if v is not None]),
                      ("b", [-(v or 0.0) for v in values])):
        s = sorted(data)
        for p in probs:
            assert got[(col, p)] == s[max(1, math.ceil(p * len(s))) - 1]


def test_exact_percentiles_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert exact_percentiles(df, ["a"], [0.5]) == {("a", 0.5): None}


def test_grouped_lower_quantile(spark):
    rows = [("x", v) for v in [5, 1, 3, 3, None]] + [("y", 2)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = dict(grouped_lower_quantile(df, ["g"], "v", 0.5, "m").collect())
    assert got == {"x": 3, "y": 2}


def test_missing_profile_counts_nan_only_in_floating_columns(spark):
    rows = [(1.0, "a", 1), (float("nan"), None, None), (None, "NaN", 3)]
    df = spark.createDataFrame(rows, "x double, s string, i int")
    got = {r["column_name"]: (r["n_missing"], r["pct_missing"]) for r in missing_profile(df).collect()}
    assert got == {"x": (2, 66.67), "s": (1, 33.33), "i": (1, 33.33)}


def test_drop_impact_policies(spark):
    rows = [(1, 2, 3), (None, 2, 3), (None, None, None), (1, None, None)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = {r["policy"]: (r["kept"], r["lost"]) for r in drop_impact(df, ["a", "b", "c"], 2, ["a"]).collect()}
    assert got == {"any": (1, 3), "all": (3, 1), "thresh_2": (2, 2), "subset": (2, 2)}


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_dictionary_matches_brute_force(spark):
    words = ["Democrat", "Republican", "Independent"]
    values = ["Democrta", "democrat", "REPUBLICAN", " Republican", "https://t.example/x", "0", "Ind"]
    df = spark.createDataFrame([(v,) for v in values], "party string")
    got = sorted((r["party"], r["match"], r["distance"], r["best"])
                 for r in dictionary_matches(df, "party", words).collect())
    expected = []
    for v in values:
        near = sorted((_levenshtein(v, w), w) for w in words if _levenshtein(v, w) < 5)
        if not near:
            expected.append((v, None, None, False))
        for d, w in near:
            expected.append((v, w, d, (d, w) == near[0]))
    assert got == sorted(expected)


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, score int")
    got = [tuple(r) for r in top_k(df, 4, [F.desc("score"), F.asc("id")]).collect()]
    assert got == [(2, 2, 1), (5, 2, 2), (8, 2, 3), (1, 1, 4)]


def test_percent_rounds_half_up_exactly(spark):
    from tabwright.operators.profile import percent
    rows = [(1, 800), (1, 8), (1, 3), (2, 3), (0, 0), (5, 5)]
    df = spark.createDataFrame(rows, "n long, total long")
    got = [r[0] for r in df.select(percent(F.col("n"), F.col("total"))).collect()]
    assert got == [0.13, 12.5, 33.33, 66.67, 0.0, 100.0]


def test_reopened_snapshot_table_keeps_its_rows(spark, tmp_path):
    from tabwright.operators.snapshots import SnapshotTable
    rows = lambda *r: spark.createDataFrame(r, "k int, t int")
    SnapshotTable(spark, str(tmp_path), "k", "t").apply(rows((1, 1), (2, 1)))
    table = SnapshotTable(spark, str(tmp_path), "k", "t")
    assert table.version == 1 and table.apply(rows((3, 2))) == 2
    assert {r.k for r in SnapshotTable(spark, str(tmp_path), "k", "t").current().collect()} == {1, 2, 3}
