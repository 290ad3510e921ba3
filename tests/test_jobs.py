"""Checks of the jobs without SQL: brute force over the same rows, exact closed forms, and the
invariants the jobs promise."""

import itertools
import math
import os
import re

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from tabwright.plans import cards, courses, jobs, mixes, quiz, restaurants
from tabwright.sources import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def test_keyed_split_depends_on_key_only(spark, base):
    a = {r["job_id"]: r["split"] for r in jobs.job_ads_keyed_split(spark, base).collect()}
    ads = read_table(spark, base, "job_ads").repartition(5).orderBy(F.rand(3))
    b = {r["job_id"]: r["split"] for r in ads.select("job_id", jobs.split_of().alias("split")).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.3) < 0.08


def test_undersample_keeps_all_fraud_and_about_forty_percent(spark, base):
    kept = jobs.job_ads_undersample(spark, base)
    labeled = jobs.labeled_ads(spark, base)
    m = labeled.where("label = 0").count()
    k0 = kept.where("label = 0").count()
    assert kept.where("label = 1").count() == labeled.where("label = 1").count()
    assert abs(k0 - 0.4 * m) <= 4 * math.sqrt(0.24 * m) + 1


def test_hashed_counts_sum_to_token_count(spark, base):
    for r in jobs.job_ad_hashed_counts(spark, base).collect():
        assert len(r["buckets"]) == 20 and sum(r["buckets"]) == r["n_tokens"]


def test_saved_text_unit_gives_same_rows(spark, base):
    ads = jobs.labeled_ads(spark, base)
    fitted = jobs.text_feature_unit().fit(ads.where(F.col("job_id") % 2 == 0))
    direct = fitted.transform(ads.where(F.col("job_id") % 2 != 0)).select("job_id", "tokens",
                                                                          "label_index")
    saved = jobs.job_ad_text_features_saved(spark, base)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, saved.collect()))


def test_chisq_statistic_brute_force(spark, base):
    got = {r["feature"]: r for r in jobs.job_ads_chisq_select(spark, base).collect()}
    rows = jobs.labeled_ads(spark, base).select("label", *jobs.CHISQ_CANDIDATES).collect()
    for f in jobs.CHISQ_CANDIDATES:
        cats = sorted({str(r[f]) for r in rows})
        table = np.array([[sum(1 for r in rows if str(r[f]) == c and r["label"] == l) for l in (0, 1)]
                          for c in cats], dtype=float)
        exp = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
        stat = ((table - exp) ** 2 / exp).sum()
        assert math.isclose(got[f]["statistic"], stat, rel_tol=1e-9)
        assert got[f]["dof"] == (len(cats) - 1)
    assert sum(r["selected"] for r in got.values()) == 3


def test_segmentation_is_a_converged_partition(spark, base):
    seg = cards.card_segmentation(spark, base)
    feats = cards.card_features(spark, base).join(seg, "cust_id")
    rows = feats.select("cluster", "distance", vector_to_array("features").alias("x")).collect()
    x = np.array([r["x"] for r in rows])
    cl = np.array([r["cluster"] for r in rows])
    assert set(cl) == set(range(15))
    centers = np.array([x[cl == c].mean(0) for c in range(15)])
    d = ((x[:, None, :] - centers[None]) ** 2).sum(-1)
    assert (d.argmin(1) == cl).all()
    assert np.allclose([r["distance"] for r in rows], d[np.arange(len(cl)), cl], rtol=1e-6)


def test_cluster_centers_are_the_means_of_their_members(spark, base):
    got = {(r.cluster, r.column_name): r.center for r in cards.card_cluster_centers(spark, base).collect()}
    rows = cards.card_features(spark, base).join(cards.card_segmentation(spark, base), "cust_id").select(
        "cluster", vector_to_array("features").alias("x")).collect()
    columns = cards.numeric_columns(read_table(spark, base, "card_accounts"))
    assert len(got) == cards.SEGMENTS * len(columns)
    for k in range(cards.SEGMENTS):
        mean = np.mean([r.x for r in rows if r.cluster == k], axis=0)
        assert np.allclose([got[k, c] for c in columns], mean, rtol=1e-6)


def test_gaussian_mixture_sums(spark, base):
    rows = cards.card_gaussian_mixture(spark, base).collect()
    weights = {r["component"]: r["weight"] for r in rows}
    sizes = {r["component"]: r["size"] for r in rows}
    assert sum(sizes.values()) == len(rows) == len({r["cust_id"] for r in rows})
    assert all(0 <= r["probability"] <= 1 for r in rows)
    assert sum(weights.values()) <= 1 + 1e-9


def test_ols_matches_closed_form(spark, base):
    got = {r["term"]: r for r in mixes.linear_strength_fit(spark, base).collect()}
    m = read_table(spark, base, "mixes").toPandas().dropna(subset=mixes.ALL)
    X = np.column_stack([m[mixes.INPUTS].to_numpy(float), np.ones(len(m))])
    y = m["csMPa"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    sigma2 = resid @ resid / (len(y) - X.shape[1])
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(X.T @ X)))
    for i, t in enumerate(mixes.INPUTS + ["intercept"]):
        assert math.isclose(got[t]["coefficient"], beta[i], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[t]["std_error"], se[i], rel_tol=1e-6)
    metrics = mixes.linear_strength_metrics(spark, base).first()
    assert metrics["n"] == len(y)
    assert math.isclose(metrics["rmse"], math.sqrt((resid ** 2).mean()), rel_tol=1e-6)
    assert math.isclose(metrics["r2"], 1 - resid @ resid / ((y - y.mean()) ** 2).sum(), rel_tol=1e-6)


def test_importances_sum_to_one(spark, base):
    rows = mixes.strength_feature_importance(spark, base).collect()
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, rel_tol=1e-9)
    top = {r["feature"] for r in rows if r["selected"]}
    assert {"age", "cement"} <= top


def _contains(seq, pattern):
    i = 0
    for itemset in seq:
        if i < len(pattern) and set(pattern[i]) <= set(itemset):
            i += 1
    return i == len(pattern)


def test_sequences_brute_force(spark, base):
    seqs = [r["sequence"] for r in quiz.sequences(read_table(spark, base, "quiz_answers")).collect()]
    n = len(seqs)
    got = {tuple(map(tuple, r["sequence"])): r["freq"]
           for r in quiz.personality_sequences(spark, base).collect()}
    for pattern, freq in got.items():
        assert sum(_contains(s, pattern) for s in seqs) == freq >= 0.3 * n
    singles = {i for s in seqs for itemset in s for i in itemset}
    for item in singles:
        f = sum(_contains(s, ((item,),)) for s in seqs)
        assert (((item,),) in got) == (f >= 0.3 * n)


def test_basket_rules_and_recommendations_brute_force(spark, base):
    baskets = [frozenset(r["items"]) for r in restaurants.restaurant_baskets(spark, base).collect()]
    n = len(baskets)
    freq = {}
    for b in baskets:
        for k in range(1, len(b) + 1):
            for s in itertools.combinations(sorted(b), k):
                freq[s] = freq.get(s, 0) + 1
    frequent = {s: f for s, f in freq.items() if f >= 0.2 * n}
    expected = {}
    for s, f in frequent.items():
        if len(s) < 2:
            continue
        for c in s:
            ante = tuple(x for x in s if x != c)
            conf = f / frequent[ante]
            if conf >= 0.1:
                expected[(ante, c)] = (conf, conf / (frequent[(c,)] / n), f / n)
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"], r["support"])
           for r in restaurants.restaurant_basket_rules(spark, base).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert np.allclose(got[k], expected[k])
    recs = {tuple(r["items"]): (r["baskets"], r["recommended"])
            for r in restaurants.restaurant_recommendations(spark, base).collect()}
    for items, (count, rec) in recs.items():
        want = sorted({c for (a, c) in expected if set(a) <= set(items) and c not in items})
        assert rec == want and count == sum(1 for b in baskets if b == frozenset(items))


def test_quantiles_within_rank_error(spark, base):
    m = read_table(spark, base, "mixes").toPandas()
    for r in mixes.numeric_quantiles(spark, base).collect():
        vals = np.sort(m[r["column_name"]].dropna().to_numpy(float))
        n = len(vals)
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            ranks = np.nonzero(vals == r[key])[0] + 1
            assert any(abs(rk - math.ceil(q * n)) <= 0.001 * n + 1e-9 for rk in ranks)


def test_job_ad_locations_pieces(spark, tmp_path):
    # Invented ads, made up for the test.
    rows = [(1, "US, NY, New York", "1"), (2, "US, , ", "0"), (3, "GB, LND, London, Soho", "0"),
            (4, None, " 1 "), (5, "US,NY", "0"), (6, "US, NY, Albany", "x")]
    ads = spark.createDataFrame(rows, "job_id long, location string, fraudulent string")
    folder = tmp_path / "t"
    ads.write.parquet(str(folder / "job_ads.parquet"))
    got = {(r["country"], r["state"]): (r["ads"], r["fraud_ads"], r["cities"])
           for r in jobs.job_ad_locations(spark, str(folder)).collect()}
    assert got == {("US", "NY"): (3, 1, 2), ("US", None): (1, 0, 0), ("GB", "LND"): (1, 0, 1),
                   (None, None): (1, 1, 0)}


def test_constant_columns_have_no_correlation(spark, tmp_path):
    from tabwright.plans import mixes
    fields = ", ".join(f"{c} {'int' if c == 'age' else 'double'}" for c in mixes.ALL)
    rows = [tuple(28 if c == "age" else 5.0 if c == "water" else float(i * (k + 1) % 11) for k, c in enumerate(mixes.ALL)) for i in range(20)]
    spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "mix_id long, " + fields).write.parquet(f"{tmp_path}/mixes.parquet")
    corr = {r.column_name: r["corr"] for r in mixes.mix_moments(spark, str(tmp_path)).collect()}
    assert {c for c, r in corr.items() if r is None} == {"age", "water"}
    matrix = mixes.mix_correlation_matrix(spark, str(tmp_path)).collect()
    assert all((r.r is None) == bool({r.col_a, r.col_b} & {"age", "water"}) for r in matrix)


def test_room_types_train_with_many_groups(spark):
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    rows = spark.createDataFrame([(f"g{i % 200}", float(i % 2)) for i in range(800)], "g string, label double")
    indexed = StringIndexer(inputCol="g", outputCol="i").fit(rows).transform(rows).withMetadata("i", {})
    DecisionTreeClassifier().fit(VectorAssembler(inputCols=["i"], outputCol="features").transform(indexed))


def test_section_types_beyond_the_pivot_limit(spark, base):
    wide = courses.term_section_type_pivot(spark, base)
    spark.conf.set("spark.sql.pivotMaxValues", "2")
    try:
        assert courses.term_section_type_pivot(spark, base).columns == wide.columns and len(wide.columns) > 4
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")
