import math

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from granary.operators import baskets as B
from granary.plans import baskets, factorization, heart, shop


def test_decision_tree_beats_majority(spark, small):
    out = heart.heart_decision_tree(spark, small).collect()
    assert {r.predicted for r in out} <= {0, 1}
    err = sum(r.chd != r.predicted for r in out) / len(out)
    ones = sum(r.chd for r in out) / len(out)
    assert err <= min(ones, 1 - ones) + 1e-12


def test_kmeans_assigns_nearest_centre(spark, small):
    fit = heart.fit_kmeans(spark, small)
    centres = np.array(fit.report["centres"])
    vecs = heart.feature_vectors(spark, small).select("record_id", "features")
    joined = vecs.join(fit.output, "record_id").collect()
    assert {r.cluster for r in joined} <= set(range(8))
    for r in joined[:500]:
        d = ((centres - np.array(r.features.toArray())) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() + 1e-6


def test_kmeans_centres_are_the_means_of_their_members(spark, large):
    fit = heart.fit_kmeans(spark, large)
    rows = heart.feature_vectors(spark, large).select("record_id", "features").join(fit.output, "record_id").collect()
    points, clusters = np.array([r.features.toArray() for r in rows]), np.array([r.cluster for r in rows])
    for i, centre in enumerate(fit.report["centres"]):
        assert points[clusters == i].mean(0) == pytest.approx(centre, abs=1e-3)


def test_logistic_regression_laws(spark, small):
    fit = heart.fit_logistic_regression(spark, small)
    hist = fit.report["loss_history"]
    assert all(b <= a + 1e-9 for a, b in zip(hist, hist[1:]))
    out = fit.output
    assert out.where((F.col("probability") > 0.55) != (F.col("prediction") == 1.0)).count() == 0
    assert heart.roc_area_check(out, "probability", "label") > 0.6


def test_naive_bayes_priors_are_smoothed_counts(spark, small):
    fit = heart.fit_naive_bayes(spark, small)
    vecs = heart.feature_vectors(spark, small).select("record_id", "label")
    train, _ = heart._split(vecs, 0.6)
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    n, k = sum(counts.values()), len(counts)
    for label, c in counts.items():
        assert fit.report["pi"][int(label)] == pytest.approx(math.log((c + 1.0) / (n + k * 1.0)))
    assert 0.0 <= heart.accuracy(fit.output) <= 1.0


def test_tuning_has_one_best_of_twelve(spark, small):
    rows = heart.heart_linear_regression_tuning(spark, small).collect()
    assert len(rows) == 12 and sum(r.is_best for r in rows) == 1
    best = next(r for r in rows if r.is_best)
    assert best.rmse == min(r.rmse for r in rows)


def test_chi_square_matches_spark_test(spark, small):
    got = {r.feature: r for r in heart.heart_chi_square_selection(spark, small).collect()}
    recs = heart.records(spark, small)
    for name in ("sbp", "age"):
        df = VectorAssembler(inputCols=[name], outputCol="f").transform(
            recs.where(F.col(name).isNotNull()).withColumn("y", F.col("chd").cast("double")))
        res = ChiSquareTest.test(df, "f", "y").first()
        assert got[name].statistic == pytest.approx(res.statistics[0], rel=1e-9)
        assert got[name].dof == res.degreesOfFreedom[0]
        assert got[name].p_value == pytest.approx(res.pValues[0], rel=1e-6, abs=1e-12)
    fam = StringIndexer(inputCol="fh", outputCol="i").fit(
        recs.where(F.col("famhist").isNotNull()).withColumn("fh", F.lower(F.trim("famhist"))))
    df = VectorAssembler(inputCols=["i"], outputCol="f").transform(fam.transform(
        recs.where(F.col("famhist").isNotNull()).withColumn("fh", F.lower(F.trim("famhist"))))
    ).withColumn("y", F.col("chd").cast("double"))
    res = ChiSquareTest.test(df, "f", "y").first()
    assert got["famhist"].statistic == pytest.approx(res.statistics[0], rel=1e-9)
    assert sorted(r.rank for r in got.values()) == [1, 2, 3, 4]


def _dot(a, b):
    return float(np.dot(np.array(a, dtype=np.float64), np.array(b, dtype=np.float64)))


def test_als_implicit_laws(spark, small):
    fit = factorization.fit_implicit(spark, small)
    out = fit.model.transform(fit.test)
    users = {r.id: r.features for r in fit.model.userFactors.collect()}
    items = {r.id: r.features for r in fit.model.itemFactors.collect()}
    rows = out.collect()
    assert rows and all(r.u in users and r.i in items for r in rows)
    for r in rows[:100]:
        assert r.prediction == pytest.approx(_dot(users[r.u], items[r.i]), rel=1e-4, abs=1e-4)
    rated = np.mean([r.prediction for r in rows])
    rng = np.random.default_rng(0)
    uids, iids = list(users), list(items)
    seen = {(r.u, r.i) for r in fit.train.select("u", "i").collect()} | {(r.u, r.i) for r in rows}
    rand = [_dot(users[u], items[i]) for u, i in zip(rng.choice(uids, 2000), rng.choice(iids, 2000))
            if (u, i) not in seen]
    assert rated > np.mean(rand)


def test_fp_growth_small_example(spark):
    df = spark.createDataFrame([(1, [1, 2, 5]), (2, [1, 2, 3, 5]), (3, [1, 2]), (4, [1])],
                               "order_id long, items array<long>").where(F.size("items") > 1)
    mined = B.mine(df, 0.5, 0.6)
    assert mined.itemsets.count() == 7 and mined.rules.count() == 9
    done = {r.order_id: r.prediction for r in B.complete(mined, df).collect()}
    assert done == {3: [5]}


def test_frequent_itemsets_are_subset_closed(spark, small):
    rows = {tuple(r["items"]): r.freq for r in baskets.frequent_basket_itemsets(spark, small).collect()}
    for items, freq in rows.items():
        for drop in range(len(items)):
            sub = items[:drop] + items[drop + 1:]
            if sub:
                assert rows[sub] >= freq
    comps = baskets.basket_completions(spark, small)
    lines = spark.read.parquet(f"{small}/order_lines.parquet")
    clash = comps.select("order_id", F.explode("prediction").alias("product_id")).join(
        lines, ["order_id", "product_id"], "left_semi")
    assert clash.count() == 0


def test_reorder_model_rows_and_area(spark, small):
    rows = {r.split: r for r in shop.reorder_model_train(spark, small).collect()}
    labelled = shop.reorder_feature_table(spark, small).where("eval_set = 'train'").count()
    assert rows["train"].rows + rows["test"].rows == labelled
    assert all(0 <= r.roc_area <= 1 for r in rows.values())
    assert rows["test"].roc_area > 0.6


def test_itemset_counts_match_brute_force(spark, tiny):
    from collections import Counter
    from itertools import combinations
    lines = spark.read.parquet(f"{tiny}/order_lines.parquet").collect()
    per_order = {}
    for r in lines:
        per_order.setdefault(r.order_id, set()).add(r.product_id)
    kept = [b for b in per_order.values() if len(b) >= 2]
    min_count = math.ceil(0.01 * len(kept))
    got = {tuple(r["items"]): r.freq for r in baskets.frequent_basket_itemsets(spark, tiny).collect()}
    for items, freq in got.items():
        assert freq == sum(1 for b in kept if set(items) <= b) >= min_count
    pairs = Counter(p for b in kept for p in combinations(sorted(b), 2))
    assert {p for p, c in pairs.items() if c >= min_count} == {k for k in got if len(k) == 2}
    singles = Counter(i for b in kept for i in b)
    assert {(i,) for i, c in singles.items() if c >= min_count} == {k for k in got if len(k) == 1}


def test_reorder_test_scores_cover_test_candidates(spark, tiny):
    scores = shop.reorder_test_scores(spark, tiny)
    cands = shop.reorder_feature_table(spark, tiny).where("eval_set = 'test'").select("order_id", "product_id")
    assert scores.select("order_id", "product_id").exceptAll(cands).count() == 0
    assert scores.count() == cands.count()
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
