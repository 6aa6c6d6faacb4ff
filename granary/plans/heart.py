"""Screening-record models: features, selection, classifiers, clustering, tuning and scoring.

Records are deduplicated by ``record_id`` (repeated records are identical).
Train/test splits use a seeded hash of ``record_id``, so a record's side
never depends on the layout of the input. Each ``fit_*`` function returns
the fitted model, its per-record output and its report; the query functions
return the per-record output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (IndexToString, RFormula, StringIndexer, VectorAssembler,
                                VectorIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.keys import hash_fraction
from granary.operators import metrics
from granary.operators.imported_model import model_rows, score_logistic
from granary.sources.tables import Tables

NUMERIC = ["sbp", "tobacco", "ldl", "adiposity", "typea", "obesity", "alcohol", "age"]
ALL_FIELDS = ["sbp", "tobacco", "ldl", "adiposity", "famhist", "typea", "obesity", "alcohol", "age"]
SEED = 42


@dataclass
class Fit:
    """A fitted model, its per-record output and what the job reports about it."""
    model: object
    output: DataFrame
    report: dict = field(default_factory=dict)


# --- SQL statements of the same results -------------------------------------

_RECORDS_CTE = "r AS (SELECT DISTINCT ON (record_id) * FROM heart_records)"

HEART_FEATURE_VECTORS_SQL = "WITH " + _RECORDS_CTE + """
SELECT record_id, CAST(chd AS DOUBLE) AS label,
       [CAST(sbp AS DOUBLE), tobacco, ldl, adiposity, CAST(typea AS DOUBLE), obesity, alcohol,
        CAST(age AS DOUBLE)] AS features
FROM r WHERE sbp IS NOT NULL AND tobacco IS NOT NULL AND ldl IS NOT NULL AND adiposity IS NOT NULL
  AND typea IS NOT NULL AND obesity IS NOT NULL AND alcohol IS NOT NULL AND age IS NOT NULL"""

_SCORED_CTE = _RECORDS_CTE + """,
m AS (SELECT DISTINCT * FROM model_terms),
z AS (SELECT r.record_id, r.chd,
        (SELECT weight FROM m WHERE field = '(intercept)')
        + r.sbp * (SELECT weight FROM m WHERE field = 'sbp')
        + r.tobacco * (SELECT weight FROM m WHERE field = 'tobacco')
        + r.ldl * (SELECT weight FROM m WHERE field = 'ldl')
        + r.adiposity * (SELECT weight FROM m WHERE field = 'adiposity')
        + r.typea * (SELECT weight FROM m WHERE field = 'typea')
        + r.obesity * (SELECT weight FROM m WHERE field = 'obesity')
        + r.alcohol * (SELECT weight FROM m WHERE field = 'alcohol')
        + r.age * (SELECT weight FROM m WHERE field = 'age')
        + coalesce((SELECT sum(weight) FROM m WHERE field = 'famhist'
                    AND lower(trim(m.level)) = lower(trim(r.famhist))), 0) AS z,
        r.famhist IS NOT NULL AS has_cat
      FROM r),
s AS (SELECT record_id, chd, CASE WHEN has_cat THEN 1 / (1 + exp(-z)) END AS probability FROM z)"""

HEART_IMPORTED_MODEL_SCORING_SQL = "WITH " + _SCORED_CTE + """
SELECT record_id, probability,
       CAST(CASE WHEN probability IS NULL THEN NULL WHEN probability > 0.5 THEN 1 ELSE 0 END AS INTEGER)
         AS predicted
FROM s"""

HEART_MODEL_ROC_SQL = "WITH " + _SCORED_CTE + """,
k AS (SELECT * FROM s WHERE probability IS NOT NULL),
tot AS (SELECT sum(CASE WHEN chd = 1 THEN 1 ELSE 0 END) AS P, sum(CASE WHEN chd = 1 THEN 0 ELSE 1 END) AS N FROM k),
th AS (SELECT DISTINCT probability AS threshold FROM k),
pts AS (SELECT th.threshold,
               (SELECT count(*) FROM k WHERE k.probability >= th.threshold AND chd <> 1) / tot.N AS fpr,
               (SELECT count(*) FROM k WHERE k.probability >= th.threshold AND chd = 1) / tot.P AS tpr
        FROM th, tot
        UNION ALL SELECT NULL, 0.0, 0.0),
ordered AS (SELECT *, lag(fpr) OVER (ORDER BY fpr, tpr) AS pf, lag(tpr) OVER (ORDER BY fpr, tpr) AS pt FROM pts)
SELECT threshold, fpr, tpr,
       (SELECT sum((fpr - pf) * (tpr + pt) / 2) FROM ordered WHERE pf IS NOT NULL) AS area
FROM ordered"""

HEART_MODEL_BEST_THRESHOLD_SQL = "WITH " + _SCORED_CTE + """,
k AS (SELECT * FROM s WHERE probability IS NOT NULL),
tot AS (SELECT sum(CASE WHEN chd = 1 THEN 1 ELSE 0 END) AS P FROM k),
th AS (SELECT DISTINCT probability AS threshold FROM k),
c AS (SELECT th.threshold,
             (SELECT count(*) FROM k WHERE k.probability >= th.threshold AND chd = 1) AS tp,
             (SELECT count(*) FROM k WHERE k.probability >= th.threshold) AS n_pos, tot.P
      FROM th, tot),
f AS (SELECT threshold, coalesce(tp / nullif(n_pos, 0), 0) AS precision,
             coalesce(tp / nullif(P, 0), 0) AS recall FROM c),
g AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                     ELSE 0 END AS f1 FROM f)
SELECT threshold, precision, recall, f1,
       threshold = (SELECT threshold FROM g ORDER BY f1 DESC, threshold DESC LIMIT 1) AS is_best
FROM g"""

HEART_MODEL_METRICS_SQL = "WITH " + _SCORED_CTE + """,
p AS (SELECT chd AS y, CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS p FROM s WHERE probability IS NOT NULL),
cls AS (SELECT y FROM p UNION SELECT p FROM p),
per AS (SELECT cls.y,
               (SELECT count(*) FROM p WHERE p.y = cls.y) AS ny,
               (SELECT count(*) FROM p WHERE p.p = cls.y) AS np,
               (SELECT count(*) FROM p WHERE p.p = cls.y AND p.y = cls.y) AS tp
        FROM cls),
m2 AS (SELECT ny, tp, coalesce(tp / nullif(np, 0), 0) AS prec, coalesce(tp / nullif(ny, 0), 0) AS rec
       FROM per WHERE ny > 0)
SELECT sum(ny) AS n, sum(tp) / sum(ny) AS accuracy, 1 - sum(tp) / sum(ny) AS error,
       sum(ny * prec) / sum(ny) AS weighted_precision, sum(ny * rec) / sum(ny) AS weighted_recall,
       sum(ny * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END) / sum(ny)
         AS weighted_f1
FROM m2"""

HEART_VECTOR_CATEGORIES_SQL = "WITH " + _RECORDS_CTE + """,
v AS (SELECT record_id,
             [CAST(sbp AS DOUBLE), tobacco, ldl, adiposity, CAST(typea AS DOUBLE), obesity, alcohol,
              CAST(age AS DOUBLE),
              CASE WHEN lower(trim(famhist)) = 'present' THEN 1.0 ELSE 0.0 END] AS f
      FROM r WHERE sbp IS NOT NULL AND tobacco IS NOT NULL AND ldl IS NOT NULL AND adiposity IS NOT NULL
        AND typea IS NOT NULL AND obesity IS NOT NULL AND alcohol IS NOT NULL AND age IS NOT NULL),
cells AS (SELECT record_id, i, f[i] AS x FROM v, range(1, 10) AS t(i)),
nd AS (SELECT i, count(DISTINCT x) AS k FROM cells GROUP BY i),
ranked AS (SELECT c.record_id, c.i,
                  CASE WHEN nd.k <= 4 THEN CAST(dense_rank() OVER (PARTITION BY c.i ORDER BY c.x) - 1 AS DOUBLE)
                       ELSE c.x END AS y
           FROM cells c JOIN nd ON nd.i = c.i)
SELECT record_id, list(y ORDER BY i) AS features FROM ranked GROUP BY record_id"""

HEART_FORMULA_ENCODING_SQL = "WITH " + _RECORDS_CTE + """,
full_rows AS (SELECT * FROM r WHERE sbp IS NOT NULL AND tobacco IS NOT NULL AND ldl IS NOT NULL
                AND adiposity IS NOT NULL AND famhist IS NOT NULL AND typea IS NOT NULL
                AND obesity IS NOT NULL AND alcohol IS NOT NULL AND age IS NOT NULL AND chd IS NOT NULL),
lv AS (SELECT famhist, row_number() OVER (ORDER BY count(*) DESC, famhist) AS pos, count(*) OVER () AS nl
       FROM full_rows GROUP BY famhist),
kept AS (SELECT famhist, pos FROM lv WHERE pos < nl)
SELECT record_id, CAST(chd AS DOUBLE) AS label,
       list_concat([CAST(sbp AS DOUBLE), tobacco, ldl, adiposity],
                   (SELECT list(CASE WHEN k.famhist = x.famhist THEN 1.0 ELSE 0.0 END ORDER BY k.pos) FROM kept k),
                   [CAST(typea AS DOUBLE), obesity, alcohol, CAST(age AS DOUBLE)]) AS features
FROM full_rows x"""


# --- inputs ------------------------------------------------------------------

def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screening records, one per record_id."""
    return Tables(spark, base_dir).heart_records.dropDuplicates(["record_id"])


def _no_nulls(df: DataFrame, cols) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _famhist_norm(c):
    return F.lower(F.trim(c))


def _vectors(df: DataFrame, cols=NUMERIC, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def _split(df: DataFrame, train_share: float, seed: int = SEED):
    frac = hash_fraction(seed, "record_id")
    return df.where(frac < train_share), df.where(frac >= train_share)


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """record_id, label (chd) and the dense vector of the eight measurements."""
    recs = _no_nulls(records(spark, base_dir), NUMERIC)
    return _vectors(recs).select("record_id", F.col("chd").cast("double").alias("label"), "features",
                                 *[c for c in recs.columns if c not in ("record_id", "chd")])


# --- queries -----------------------------------------------------------------

def heart_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled dense feature vectors of records without missing measurements."""
    return feature_vectors(spark, base_dir).select(
        "record_id", "label", vector_to_array("features").alias("features"))


def heart_vector_categories(spark: SparkSession, base_dir: str, max_categories: int = 4) -> DataFrame:
    """Feature vectors plus famhist_present, with low-cardinality slots renumbered as categories."""
    vecs = feature_vectors(spark, base_dir).withColumn(
        "famhist_present", F.when(_famhist_norm(F.col("famhist")) == "present", 1.0).otherwise(0.0))
    vecs = VectorAssembler(inputCols=NUMERIC + ["famhist_present"], outputCol="raw").transform(vecs)
    model = VectorIndexer(inputCol="raw", outputCol="indexed", maxCategories=max_categories).fit(vecs)
    return model.transform(vecs).select("record_id", vector_to_array("indexed").alias("features"))


def _chi2_sf(x: float, k: int) -> float:
    """Upper tail probability of the chi-square distribution with k degrees of freedom."""
    if x <= 0 or k <= 0:
        return 1.0
    a, xx = k / 2.0, x / 2.0
    gln = math.lgamma(a)
    if xx < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= xx / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-xx + a * math.log(xx) - gln))
    b = xx + 1 - a
    c, d = 1e300, 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-xx + a * math.log(xx) - gln) * h


def heart_chi_square_selection(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """Chi-square dependence of each categorical feature on chd, ranked by p-value.

    Contingency counts are one aggregate over (feature, value, label); the
    statistic is sum(o^2 / e) - n per feature, so empty cells need no rows.
    """
    recs = records(spark, base_dir)
    cats = {"famhist": _famhist_norm(F.col("famhist")), "sbp": F.col("sbp").cast("string"),
            "typea": F.col("typea").cast("string"), "age": F.col("age").cast("string")}
    long = recs.select("chd", F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), expr.alias("value")) for name, expr in cats.items()])).alias("c"))
    cells = (long.where(F.col("c.value").isNotNull())
                 .groupBy(F.col("c.feature").alias("feature"), F.col("c.value").alias("value"), "chd")
                 .agg(F.count(F.lit(1)).cast("double").alias("o")))
    rows = cells.groupBy("feature", "value").agg(F.sum("o").alias("rt"))
    cols = cells.groupBy("feature", "chd").agg(F.sum("o").alias("ct"))
    n = cells.groupBy("feature").agg(F.sum("o").alias("n"), F.count_distinct("value").alias("r"),
                                     F.count_distinct("chd").alias("k"))
    e = (cells.join(rows, ["feature", "value"]).join(cols, ["feature", "chd"]).join(n, "feature")
              .withColumn("e", F.col("rt") * F.col("ct") / F.col("n")))
    stats = (e.groupBy("feature", "n", "r", "k")
              .agg((F.sum(F.col("o") * F.col("o") / F.col("e"))).alias("s"))
              .select("feature", (F.col("s") - F.col("n")).alias("statistic"),
                      ((F.col("r") - 1) * (F.col("k") - 1)).cast("int").alias("dof")))

    @F.pandas_udf("double")
    def p_value(stat: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series([_chi2_sf(float(s), int(d)) for s, d in zip(stat, dof)])

    with_p = stats.withColumn("p_value", p_value("statistic", "dof"))
    # One row per feature: ranking them in one task is bounded by the feature count.
    order = Window.orderBy(F.col("p_value"), F.col("statistic").desc(), F.col("feature"))
    ranked = with_p.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("feature", "statistic", "dof", "p_value", "rank",
                         (F.col("rank") <= top).alias("selected"))


def formula_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """'chd ~ all fields' as label and features; famhist one-hot less its least frequent level."""
    recs = _no_nulls(records(spark, base_dir), ALL_FIELDS + ["chd"])
    formula = RFormula(formula="chd ~ " + " + ".join(ALL_FIELDS), featuresCol="features",
                       labelCol="label", stringIndexerOrderType="frequencyDesc")
    return formula.fit(recs).transform(recs)


def heart_formula_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoded label and feature array per complete record."""
    return formula_encoding(spark, base_dir).select(
        "record_id", "label", vector_to_array("features").alias("features"))


def fit_logistic_regression(spark: SparkSession, base_dir: str, threshold: float = 0.55) -> Fit:
    """Logistic regression (10 iterations, penalty 0.01) on a 70/30 split, scored at ``threshold``."""
    encoded = formula_encoding(spark, base_dir).select("record_id", "label", "features")
    train, test = _split(encoded, 0.7)
    lr = LogisticRegression(maxIter=10, regParam=0.01)
    model = lr.fit(train, {lr.threshold: threshold})
    scored = model.transform(test)
    out = scored.select("record_id", "label",
                        vector_to_array("probability")[1].alias("probability"), "prediction")
    report = {"coefficients": list(model.coefficients), "intercept": model.intercept,
              "loss_history": list(model.summary.objectiveHistory)}
    return Fit(model, out, report)


def heart_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out probabilities and predictions of the screening logistic regression."""
    return fit_logistic_regression(spark, base_dir).output


def fit_naive_bayes(spark: SparkSession, base_dir: str, smoothing: float = 1.0) -> Fit:
    """Multinomial naive Bayes on the measurements with a 60/40 split."""
    vecs = feature_vectors(spark, base_dir).select("record_id", "label", "features")
    train, test = _split(vecs, 0.6)
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial").fit(train)
    out = model.transform(test).select("record_id", "label", "prediction")
    return Fit(model, out, {"pi": list(model.pi), "theta": model.theta.toArray().tolist()})


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Share of rows whose prediction equals the label."""
    row = predictions.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).first()
    return float(row.a) if row.a is not None else float("nan")


def heart_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-side labels and naive Bayes predictions."""
    return fit_naive_bayes(spark, base_dir).output


def fit_decision_tree(spark: SparkSession, base_dir: str) -> Fit:
    """Depth-5 gini tree on the measurements and famhist, 70/30 split."""
    recs = _no_nulls(records(spark, base_dir), ALL_FIELDS).withColumn(
        "famhist_n", _famhist_norm(F.col("famhist")))
    train, test = _split(recs, 0.7)
    label_idx = StringIndexer(inputCol="chd", outputCol="label_idx").fit(recs)
    fam_idx = StringIndexer(inputCol="famhist_n", outputCol="famhist_idx").fit(recs)
    pipe = Pipeline(stages=[
        label_idx, fam_idx,
        VectorAssembler(inputCols=NUMERIC + ["famhist_idx"], outputCol="raw"),
        VectorIndexer(inputCol="raw", outputCol="features", maxCategories=4),
        DecisionTreeClassifier(labelCol="label_idx", featuresCol="features", impurity="gini",
                               maxDepth=5, seed=SEED),
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=label_idx.labels),
    ])
    model = pipe.fit(train)
    out = model.transform(test).select("record_id", F.col("chd").cast("int").alias("chd"),
                                       F.col("predicted_label").cast("int").alias("predicted"))
    return Fit(model, out, {"rules": model.stages[-2].toDebugString})


def heart_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """True and predicted chd of every test record."""
    return fit_decision_tree(spark, base_dir).output


TRIES = 20


def fit_kmeans(spark: SparkSession, base_dir: str, k: int = 8, max_iter: int = 30, seed: int = SEED) -> Fit:
    """k-means on the eight measurements; reports the centres.

    A run that is cut off before its centres rest is repeated with the next seed, at most ``TRIES`` times.
    """
    vecs = feature_vectors(spark, base_dir).select("record_id", "features").cache()
    for n in range(TRIES):
        model = KMeans(k=k, maxIter=max_iter, seed=seed + n, featuresCol="features").fit(vecs)
        if model.summary.numIter < max_iter:
            break
    vecs.unpersist()
    out = model.transform(vecs).select("record_id", F.col("prediction").cast("int").alias("cluster"))
    return Fit(model, out, {"centres": [list(c) for c in model.clusterCenters()]})


def heart_kmeans_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every record with complete measurements."""
    return fit_kmeans(spark, base_dir).output


def heart_linear_regression_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation RMSE of the 12-point grid for predicting sbp, with the best point marked."""
    predictors = [c for c in NUMERIC if c != "sbp"]
    recs = _no_nulls(records(spark, base_dir), NUMERIC)
    data = _vectors(recs, predictors).select("record_id", F.col("sbp").cast("double").alias("label"),
                                            "features")
    train, valid = _split(data, 0.8)
    lr = LinearRegression(labelCol="label", featuresCol="features")
    grid = [(en, fi, reg) for en in (0.0, 0.5, 1.0) for fi in (True, False) for reg in (0.1, 0.01)]
    maps = [{lr.elasticNetParam: en, lr.fitIntercept: fi, lr.regParam: reg} for en, fi, reg in grid]
    models = dict(lr.fitMultiple(train.cache(), maps))
    rows = []
    for i, (en, fi, reg) in enumerate(grid):
        err = metrics.regression_metrics(models[i].transform(valid), "label", "prediction").first()
        rows.append((float(en), bool(fi), float(reg), float(err.rmse), i))
    train.unpersist()
    best = min(rows, key=lambda r: (r[3], r[4]))[4]
    return spark.createDataFrame(
        [(en, fi, reg, rmse, i == best) for en, fi, reg, rmse, i in rows],
        "elastic_net double, fit_intercept boolean, reg double, rmse double, is_best boolean")


def imported_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record scored with the imported model: record_id, chd, probability, predicted."""
    t = Tables(spark, base_dir)
    terms = model_rows(t.model_terms)
    scored = score_logistic(records(spark, base_dir), terms, normalize_level=_famhist_norm)
    return scored.select("record_id", "chd", "probability", "predicted")


def heart_imported_model_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability and predicted class of every record under the imported logistic model."""
    return imported_scores(spark, base_dir).select("record_id", "probability", "predicted")


def heart_model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and label-weighted precision, recall and F1 of the imported model."""
    scored = imported_scores(spark, base_dir).where(F.col("predicted").isNotNull())
    return metrics.classification_metrics(scored, "chd", "predicted")


def heart_model_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of the imported model's probabilities, with the area under them."""
    scored = imported_scores(spark, base_dir).where(F.col("probability").isNotNull())
    return metrics.roc_curve(scored, "probability", "chd")


def heart_model_best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 of the imported model at every threshold, best marked."""
    scored = imported_scores(spark, base_dir).where(F.col("probability").isNotNull())
    return metrics.f1_by_threshold(scored, "probability", "chd")


def roc_area_check(df: DataFrame, score: str, label: str) -> float:
    """Area under ROC from Spark's evaluator without binning, to cross-check ``roc_curve``."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, numBins=0)
    return ev.evaluate(df.withColumn(label, F.col(label).cast("double")))
