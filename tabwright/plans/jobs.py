"""Job postings with a fraud label: preparation, text features and fraud classifiers.

The label is the trimmed ``fraudulent`` text, 1 or 0; other values drop the row. Train and
test rows, cross-validation folds and undersampling are all decided by hashes of job_id, so
they survive re-partitioning, re-runs and new rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, NaiveBayes, RandomForestClassifier)
from pyspark.ml.feature import (IDF, HashingTF, MinMaxScaler, RegexTokenizer, SQLTransformer,
                                StopWordsRemover, StringIndexer, VectorAssembler, Word2Vec)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.hashing import key_fraction
from tabwright.functions.text import NON_WORD, english_stop_words, without_words, word_tokens
from tabwright.learning import models as reg
from tabwright.learning.evaluation import area_under_roc, confusion_counts, per_class_metrics, summary_metrics
from tabwright.learning.runs import Run, log_runs
from tabwright.plans._shared import fingerprint, reuse
from tabwright.session import work_path
from tabwright.sources import read_table

NUMERIC = ["telecommuting", "has_company_logo", "has_questions", "has_profile", "has_salary"]
CATEGORICAL = ["employment_type", "required_experience", "required_education", "function"]
FEATURE_NAMES = NUMERIC + CATEGORICAL
CHISQ_CANDIDATES = ["employment_type", "required_experience", "required_education", "function",
                    "telecommuting", "has_company_logo", "has_questions"]
FLAGS = ["telecommuting", "has_company_logo", "has_questions"]
TEST_SHARE = 0.3
KEEP_MAJORITY = 0.4
RUN_LOG = "run_log"


def fraud_label():
    """1 or 0 from the trimmed ``fraudulent`` text; NULL for anything else."""
    t = F.trim(F.col("fraudulent"))
    return F.when(t == "1", F.lit(1)).when(t == "0", F.lit(0))


def labeled_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    ads = read_table(spark, base_dir, "job_ads")
    return ads.withColumn("label", fraud_label()).where(F.col("label").isNotNull())


def split_of(key: str = "job_id", test_share: float = TEST_SHARE):
    """``test`` for about ``test_share`` of keys, ``train`` otherwise, fixed by the key."""
    return F.when(key_fraction(key, "split") < test_share, "test").otherwise("train")


def keep_majority(key: str = "job_id", share: float = KEEP_MAJORITY):
    return key_fraction(key, "undersample") < share


def job_ads_keyed_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every job ad with split train or test, about 70/30, decided by job_id alone."""
    return read_table(spark, base_dir, "job_ads").select("job_id", split_of().alias("split"))


def job_ads_undersample(spark: SparkSession, base_dir: str) -> DataFrame:
    """All fraudulent ads and about 40% of the others, each kept by a hash of its job_id."""
    ads = labeled_ads(spark, base_dir)
    return ads.where((F.col("label") == 1) | keep_majority()).select("job_id", "label")


def label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """employment_type values indexed by frequency (most frequent 0, ties by value)."""
    ads = read_table(spark, base_dir, "job_ads").select("employment_type").where(
        F.col("employment_type").isNotNull())
    model = StringIndexer(inputCol="employment_type", outputCol="index",
                          stringOrderType="frequencyDesc").fit(ads)
    counts = ads.groupBy("employment_type").agg(F.count(F.lit(1)).alias("n"))
    return model.transform(counts).select("employment_type", "n", "index")


def fraud_feature_pipeline() -> Pipeline:
    """Flags and presence indicators, then the four categorical columns indexed by frequency
    (NULL and unseen values in the last index), packed into one vector in that order."""
    derive = SQLTransformer(statement=(
        "SELECT *, CAST(company_profile IS NOT NULL AS INT) AS has_profile, "
        "CAST(salary_range IS NOT NULL AS INT) AS has_salary FROM __THIS__"))
    index = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                          handleInvalid="keep", stringOrderType="frequencyDesc")
    assemble = VectorAssembler(inputCols=NUMERIC + [f"{c}_idx" for c in CATEGORICAL],
                               outputCol="features")
    return Pipeline(stages=[derive, index, assemble])


def job_ads_feature_prep(spark: SparkSession, base_dir: str) -> DataFrame:
    """One feature vector per labeled ad; the fitted preparation is saved for scoring."""
    ads = labeled_ads(spark, base_dir)
    model = fraud_feature_pipeline().fit(ads)
    model.write().overwrite().save(work_path(spark, "job_ads_feature_prep"))
    out = model.transform(ads)
    return out.select("job_id", F.col("label").cast("double").alias("label"),
                      vector_to_array("features").alias("features"),
                      F.array(*[F.lit(n) for n in FEATURE_NAMES]).alias("feature_names"))


def job_ads_chisq_select(spark: SparkSession, base_dir: str, keep: int = 3) -> DataFrame:
    """Pearson chi-square of each categorical candidate against the label; top ``keep`` kept.

    NULL is its own category. Contingency counts are aggregated across the cluster by MLlib.
    """
    ads = labeled_ads(spark, base_dir).select(
        "label", *[F.col(c).cast("string").alias(c) for c in CHISQ_CANDIDATES])
    idx = [f"{c}_idx" for c in CHISQ_CANDIDATES]
    indexed = StringIndexer(inputCols=CHISQ_CANDIDATES, outputCols=idx,
                            handleInvalid="keep").fit(ads).transform(ads)
    vec = VectorAssembler(inputCols=idx, outputCol="features").transform(indexed)
    test = ChiSquareTest.test(vec.select(F.col("label").cast("double").alias("label"), "features"),
                              "features", "label", flatten=True)
    names = F.array(*[F.lit(c) for c in CHISQ_CANDIDATES])
    rows = test.select(F.element_at(names, F.col("featureIndex") + 1).alias("feature"),
                       F.col("statistic"), F.col("degreesOfFreedom").cast("int").alias("dof"),
                       F.col("pValue").alias("p_value"))
    w = Window.orderBy(F.asc("p_value"), F.desc("statistic"), F.asc("feature"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("selected", F.col("rank") <= keep)


def description_tokens(c: str = "description"):
    """Unicode lower-cased word tokens of ``c`` without English stop words; NULL stays NULL."""
    return without_words(word_tokens(c), english_stop_words())


def job_ad_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description tokens per ad, stop words removed, order and repeats kept."""
    ads = read_table(spark, base_dir, "job_ads").select("job_id", description_tokens().alias("tokens"))
    return ads.withColumn("n_tokens", F.when(F.col("tokens").isNotNull(), F.size("tokens")))


def job_ad_hashed_counts(spark: SparkSession, base_dir: str, buckets: int = 20) -> DataFrame:
    """Description tokens hashed (MurmurHash3, as MLlib's HashingTF) into ``buckets`` counts."""
    ads = read_table(spark, base_dir, "job_ads").select(
        "job_id", description_tokens().alias("tokens"))
    safe = ads.withColumn("_t", F.coalesce("tokens", F.array().cast("array<string>")))
    tf = HashingTF(inputCol="_t", outputCol="_tf", numFeatures=buckets).transform(safe)
    return tf.select("job_id",
                     F.when(F.col("tokens").isNotNull(), vector_to_array("_tf")).alias("buckets"),
                     F.when(F.col("tokens").isNotNull(), F.size("tokens")).alias("n_tokens"))


#: Word embeddings are learned for this many buckets of hashed words, so that the driver's model has
#: a bounded size and rare words count too; training is dealt to a fixed number of partitions.
WORD_BUCKETS, WORD_PARTITIONS = 1 << 17, 8
BUCKETED = (f"SELECT *, transform(%s, w -> string(pmod(xxhash64(w), {WORD_BUCKETS}))) AS _buckets "
            "FROM __THIS__")


def job_ad_word_vectors(spark: SparkSession, base_dir: str, size: int = 30) -> DataFrame:
    """Mean Word2Vec embedding of each ad's description, rescaled to [0, 1] per dimension."""
    ads = read_table(spark, base_dir, "job_ads").select(
        "job_id", F.coalesce(description_tokens(), F.array().cast("array<string>")).alias("tokens"))
    w2v = Word2Vec(vectorSize=size, minCount=0, seed=1, inputCol="_buckets",
                   outputCol="mean_vector", numPartitions=WORD_PARTITIONS)
    scaler = MinMaxScaler(inputCol="mean_vector", outputCol="scaled")
    model = Pipeline(stages=[SQLTransformer(statement=BUCKETED % "tokens"), w2v, scaler]).fit(ads)
    return model.transform(ads).select("job_id", vector_to_array("scaled").alias("vector"))


def text_feature_unit() -> Pipeline:
    """Tokenizer, English stop words and label index as one fitted, saveable unit."""
    prep = SQLTransformer(statement=("SELECT *, coalesce(description, '') AS _text, "
                                     "trim(fraudulent) AS label_text FROM __THIS__"))
    tok = RegexTokenizer(inputCol="_text", outputCol="_raw", pattern=NON_WORD, gaps=True,
                         toLowercase=True, minTokenLength=1)
    stop = StopWordsRemover(inputCol="_raw", outputCol="tokens")
    label = StringIndexer(inputCol="label_text", outputCol="label_index",
                          stringOrderType="frequencyDesc")
    return Pipeline(stages=[prep, tok, stop, label])


def job_ad_text_features_saved(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the text unit on even job ids, save, reload, and apply it to odd job ids."""
    ads = labeled_ads(spark, base_dir)
    model = text_feature_unit().fit(ads.where(F.col("job_id") % 2 == 0))
    path = work_path(spark, "job_ad_text_unit")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return loaded.transform(ads.where(F.col("job_id") % 2 != 0)).select(
        "job_id", "tokens", "label_index")


def job_ad_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ads and fraud share per country and state parsed from ``country, state, city...``."""
    ads = read_table(spark, base_dir, "job_ads")
    parts = F.transform(F.split("location", ","), lambda x: F.trim(x))

    def piece(i):
        v = F.get(parts, i)
        return F.when(v != "", v)

    city = F.when(F.size(parts) >= 3, F.array_join(F.slice(parts, F.lit(3), F.size(parts)), ", "))
    rows = ads.select(piece(0).alias("country"), piece(1).alias("state"),
                      F.when(city != "", city).alias("city"),
                      (F.trim("fraudulent") == "1").alias("_fraud"))
    per = rows.groupBy("country", "state").agg(
        F.count(F.lit(1)).alias("ads"), F.count_if(F.col("_fraud")).alias("fraud_ads"),
        F.count_distinct("city").alias("cities"))
    return per.select("country", "state", "ads", "fraud_ads",
                      (F.col("fraud_ads") / F.col("ads")).alias("fraud_share"), "cities")


# ---------------------------------------------------------------- fraud classifiers

def fraud_training_data(spark: SparkSession, base_dir: str):
    """(train, test, fitted preparation) on prepared features; cached."""
    def build():
        ads = reg.with_folds(labeled_ads(spark, base_dir), "job_id")
        ads = ads.withColumn("label", F.col("label").cast("double")).withColumn("split", split_of())
        train_raw = ads.where(F.col("split") == "train")
        prep = fraud_feature_pipeline().fit(train_raw)
        cols = ["job_id", "label", "fold", "features"]
        # Trees need a bin for each value of a nominal feature; as a number, any count of values works.
        prepare = lambda df: reg.for_many_fits(prep.transform(df).select(*cols).withMetadata("features", {}))
        return prepare(train_raw), prepare(ads.where(F.col("split") == "test")), prep
    return reuse(read_table(spark, base_dir, "job_ads"), "fraud-data", build)


def _fraud_leaderboard(spark: SparkSession, base_dir: str, again: bool = False):
    def build():
        train, test, prep = fraud_training_data(spark, base_dir)
        cands = reg.classifier_candidates(len(FEATURE_NAMES), 2)
        rows, fitted = reg.classifier_leaderboard(train, test, cands, n_classes=2)
        log_runs(spark, work_path(spark, RUN_LOG, fresh=False), "fraud_classifier",
                 [Run(r["classifier"], reg.SEED, "70/30 by job_id", r["param_map"],
                      {k: r[k] for k in ("accuracy", "f1", "auc")},
                      "finished" if r["status"] == "ok" else "failed") for r in rows],
                 primary_metric="auc", greater_is_better=True,
                 source=fingerprint(read_table(spark, base_dir, "job_ads")))
        ok = [r for r in rows if r["status"] == "ok" and r["auc"] is not None]
        if ok:
            best = max(ok, key=lambda r: (r["auc"], r["classifier"]))
            PipelineModel(stages=[prep, fitted[best["classifier"]]]).write().overwrite().save(
                work_path(spark, "fraud_best_model"))
        return rows, fitted
    return reuse(read_table(spark, base_dir, "job_ads"), "fraud-board", build, again)


LEADERBOARD_SCHEMA = ("classifier string, status string, accuracy double, f1 double, auc double, "
                      "params string")


def fraud_classifier_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every classifier tuned by 2-fold cross-validation on training ads, scored on test ads.

    Each call fits anew and adds its runs to the run log."""
    rows, _ = _fraud_leaderboard(spark, base_dir, again=True)
    return spark.createDataFrame([tuple(r[k] for k in ("classifier", "status", "accuracy", "f1",
                                                       "auc", "params")) for r in rows],
                                 LEADERBOARD_SCHEMA)


def fraud_model_explain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named coefficients (plus intercept) of the chosen logistic model and importances of the
    chosen random forest."""
    _, fitted = _fraud_leaderboard(spark, base_dir)
    rows = []
    lr = fitted.get("logistic_regression")
    if lr is not None:
        if lr.numClasses == 2:
            coefs = {1: (list(lr.coefficients), lr.intercept)}
        else:
            m = lr.coefficientMatrix.toArray()
            coefs = {c: (list(m[c]), lr.interceptVector[c]) for c in range(lr.numClasses)}
        for cls, (vals, icpt) in coefs.items():
            rows += [("logistic_regression", n, "coefficient", cls, float(v))
                     for n, v in zip(FEATURE_NAMES, vals)]
            rows.append(("logistic_regression", "intercept", "coefficient", cls, float(icpt)))
    rf = fitted.get("random_forest")
    if rf is not None:
        imp = rf.featureImportances.toArray()
        rows += [("random_forest", n, "importance", None, float(v))
                 for n, v in zip(FEATURE_NAMES, imp)]
    return spark.createDataFrame(rows, "model string, feature string, kind string, class int, "
                                       "value double")


def fraud_training_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objective per iteration of logistic regression (20 iterations at most, regParam 0.01)."""
    train, _, _ = fraud_training_data(spark, base_dir)
    model = LogisticRegression(maxIter=20, regParam=0.01).fit(train)
    hist = model.summary.objectiveHistory
    total = model.summary.totalIterations
    return spark.createDataFrame([(i, float(v), total) for i, v in enumerate(hist)],
                                 "iteration int, objective double, iterations int")


# ---------------------------------------------------------------- text classifiers

def _text_column():
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in
                              ("description", "requirements", "company_profile")])


def fraud_text_pipeline(num_features: int = 1 << 14) -> Pipeline:
    """Text of description, requirements and profile, tokenized, hashed, IDF-weighted, plus flags,
    into a logistic regression."""
    tok = RegexTokenizer(inputCol="text", outputCol="_raw", pattern=NON_WORD, gaps=True,
                         toLowercase=True, minTokenLength=1)
    stop = StopWordsRemover(inputCol="_raw", outputCol="_tokens")
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="_tfidf")
    assemble = VectorAssembler(inputCols=["_tfidf"] + FLAGS, outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.02, elasticNetParam=0.0, weightCol="weight")
    return Pipeline(stages=[tok, stop, tf, idf, assemble, lr])


def _text_split(spark, base_dir):
    ads = labeled_ads(spark, base_dir).select(
        "job_id", F.col("label").cast("double").alias("label"), _text_column().alias("text"),
        *FLAGS, split_of().alias("split"))
    return ads.where(F.col("split") == "train"), ads.where(F.col("split") == "test")


def job_fraud_text_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud probability for every test ad from a text-and-flags model.

    Training rows are undersampled (all fraud, about 40% of the rest); the fitted pipeline is
    saved and reloaded before scoring.
    """
    train, test = _text_split(spark, base_dir)
    train = train.where((F.col("label") == 1) | keep_majority())
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    pos, neg = counts.get(1.0, 0), counts.get(0.0, 0)
    # Balance the classes so that a 0.5 threshold sits between them.
    train = train.withColumn("weight", F.when(F.col("label") == 1, F.lit(neg / max(pos, 1)))
                             .otherwise(F.lit(1.0)))
    model = fraud_text_pipeline().fit(train)
    path = work_path(spark, "fraud_text_model")
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(test.withColumn("weight", F.lit(1.0)))
    p = vector_to_array("probability")[1]
    return scored.select("job_id", F.col("label").cast("int").alias("label"),
                         p.alias("probability"), (p >= 0.5).cast("int").alias("prediction"))


def _vectorizers(buckets: int = 20, w2v_size: int = 30):
    tok = RegexTokenizer(inputCol="text", outputCol="_raw", pattern=NON_WORD, gaps=True,
                         toLowercase=True, minTokenLength=1)
    stop = StopWordsRemover(inputCol="_raw", outputCol="_tokens")
    hashed = HashingTF(inputCol="_tokens", outputCol="features", numFeatures=buckets)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=buckets)
    idf = IDF(inputCol="_tf", outputCol="features")
    bucketed = SQLTransformer(statement=BUCKETED % "_tokens")
    w2v = Word2Vec(vectorSize=w2v_size, minCount=0, seed=1, inputCol="_buckets",
                   outputCol="features", numPartitions=WORD_PARTITIONS)
    return {"hashed_tf": Pipeline(stages=[tok, stop, hashed]),
            "tf_idf": Pipeline(stages=[tok, stop, tf, idf]),
            "word2vec": Pipeline(stages=[tok, stop, bucketed, w2v])}


def _text_classifiers():
    return {"logistic_regression": (LogisticRegression(), "probability", False),
            "linear_svc": (LinearSVC(), "rawPrediction", False),
            "naive_bayes": (NaiveBayes(), "probability", True),
            "decision_tree": (DecisionTreeClassifier(seed=reg.SEED), "probability", False),
            "random_forest": (RandomForestClassifier(seed=reg.SEED), "probability", False),
            "gbt": (GBTClassifier(seed=reg.SEED), "probability", False)}


def text_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy, F1 of label 1 and AUC for every vectorizer x classifier pair.

    Each vectorizer is fitted on training ads; the 18 classifier fits then run concurrently
    over the persisted vectors.
    """
    train, test = _text_split(spark, base_dir)
    jobs, cached = [], []
    for vname, vpipe in _vectorizers().items():
        vmodel = vpipe.fit(train)
        tr = vmodel.transform(train).select("label", "features").persist()
        te = vmodel.transform(test).select("label", "features").persist()
        cached += [tr, te]
        min_value = reg._min_feature(tr)
        for cname, (est, score, non_neg) in _text_classifiers().items():
            jobs.append((vname, cname, est, score, non_neg and min_value < 0, tr, te))

    def one(job):
        vname, cname, est, score, unusable, tr, te = job
        if unusable:
            return (vname, cname, "n/a", None, None, None)
        try:
            pred = est.copy().fit(tr).transform(te)
        except Exception as err:
            if not reg._is_data_refusal(err):
                raise
            return (vname, cname, "n/a", None, None, None)
        counts = confusion_counts(pred)
        f1 = next((m["f1"] for m in per_class_metrics(counts) if m["class"] == 1.0), 0.0)
        return (vname, cname, "ok", summary_metrics(counts)["accuracy"], f1,
                area_under_roc(pred, "label", score))

    with ThreadPoolExecutor(max_workers=6) as pool:
        rows = list(pool.map(one, jobs))
    for df in cached:
        df.unpersist()
    df = spark.createDataFrame(rows, "vectorizer string, classifier string, status string, "
                                     "accuracy double, f1 double, auc double")
    w = Window.partitionBy(F.col("status") == "ok").orderBy(
        F.desc("f1"), F.asc("vectorizer"), F.asc("classifier"))
    return df.withColumn("rank", F.when(F.col("status") == "ok",
                                        F.row_number().over(w)).cast("int"))


# ---------------------------------------------------------------- oracle SQL

JOB_ADS_KEYED_SPLIT_SQL = """
SELECT job_id, CASE WHEN (('0x' || substr(md5('split:' || CAST(job_id AS VARCHAR)), 1, 8))::UBIGINT
                          / 4294967296.0) < 0.3 THEN 'test' ELSE 'train' END AS split
FROM job_ads
"""

JOB_ADS_UNDERSAMPLE_SQL = """
SELECT job_id, label FROM (
  SELECT job_id, CASE trim(fraudulent) WHEN '1' THEN 1 WHEN '0' THEN 0 END AS label FROM job_ads)
WHERE label = 1 OR (label = 0 AND
      (('0x' || substr(md5('undersample:' || CAST(job_id AS VARCHAR)), 1, 8))::UBIGINT
       / 4294967296.0) < 0.4)
"""

LABEL_INDEX_SQL = """
SELECT employment_type, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, employment_type) - 1 AS DOUBLE) AS index
FROM job_ads WHERE employment_type IS NOT NULL GROUP BY employment_type
"""

JOB_AD_LOCATIONS_SQL = """
WITH p AS (SELECT [trim(x) FOR x IN string_split(location, ',')] AS parts,
                  trim(fraudulent) = '1' AS fraud FROM job_ads),
r AS (SELECT nullif(parts[1], '') AS country, nullif(parts[2], '') AS state,
             CASE WHEN len(parts) >= 3 THEN nullif(array_to_string(parts[3:], ', '), '') END AS city,
             coalesce(fraud, false) AS fraud FROM p)
SELECT country, state, count(*) AS ads, count(*) FILTER (WHERE fraud) AS fraud_ads,
       count(*) FILTER (WHERE fraud) / count(*) AS fraud_share, count(DISTINCT city) AS cities
FROM r GROUP BY country, state
"""
