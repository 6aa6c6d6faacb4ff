import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from granary.operators.joins import salted_pairs
from granary.operators.ratings import clean_ratings
from granary.plans import recommend
from oracle_compare import compare

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _ratings(spark, rows):
    return spark.createDataFrame(
        [(u, i, r, T0) for u, i, r in rows],
        "user_id long, item_id long, rating double, rated_at timestamp")


@pytest.fixture
def three_users(spark):
    a, b, c = 101, 102, 103
    return _ratings(spark, [(1, a, 3.0), (1, b, 4.0), (2, a, 4.0), (2, c, 3.0), (3, b, 5.0), (3, c, 12.0)])


def test_salted_pairs_equal_plain_self_join(spark):
    # One hot key with 40 members and a few small ones; chunk 7 forces slicing.
    rows = [(1, u) for u in range(40)] + [(2, 1), (2, 5), (3, 9)]
    df = spark.createDataFrame(rows, "k long, m long")
    got = sorted((r.k, r.m_a, r.m_b) for r in salted_pairs(df, "k", "m", chunk=7).collect())
    want = sorted((k, a, b) for k, a in rows for k2, b in rows if k == k2 and a < b)
    assert got == want


def test_clean_ratings_keeps_latest_and_larger_tie(spark):
    t1, t2 = datetime(2026, 2, 1, tzinfo=timezone.utc), datetime(2026, 3, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame(
        [(1, 1, 4.0, t1), (1, 1, 2.0, t2), (1, 2, 3.0, t2), (1, 2, 4.5, t2), (1, 3, None, t2),
         (1, 4, 10.0, t2), (1, 5, 0.0, t2), (1, 5, 1.0, t1)],
        "user_id long, item_id long, rating float, rated_at timestamp")
    got = {(r.item_id): r.rating for r in clean_ratings(df).collect()}
    assert got == {1: 2.0, 2: 4.5, 5: 1.0}


def test_similarity_symmetry_and_range(spark, small):
    sims = recommend.user_cosine_similarity(spark, small)
    bad = sims.where((F.col("similarity") <= 0) | (F.col("similarity") > 1 + 1e-12)
                     | (F.col("user_a") >= F.col("user_b"))).count()
    assert bad == 0


def test_recommendations_match_sql_on_odd_rows(spark, odd):
    compare(recommend.user_cf_recommendations(spark, odd), odd, recommend.USER_CF_RECOMMENDATIONS_SQL)


def test_next_items_exclude_purchases_on_odd_rows(spark, odd):
    compare(recommend.next_items_per_user(spark, odd), odd, recommend.NEXT_ITEMS_PER_USER_SQL)


def test_item_concat_excludes_user(spark, small):
    df = recommend.user_item_concat(spark, small, excluded_user=1)
    assert df.where(F.col("user_id") == 1).count() == 0
    row = df.first()
    assert len(row["items"].split(".")) == row["n"]


def test_random_split_is_disjoint_and_repeatable(spark, small):
    a = recommend.ratings_random_split(spark, small, (0.7, 0.3), seed=7)
    b = recommend.ratings_random_split(spark, small, (0.7, 0.3), seed=7)
    parts = a.groupBy("part").count().collect()
    total = sum(r["count"] for r in parts)
    assert total == spark.read.parquet(f"{small}/ratings.parquet").count()
    share = {r.part: r["count"] / total for r in parts}
    assert abs(share[0] - 0.7) < 0.05
    assert a.exceptAll(b).count() == 0


def test_approx_raters_within_bound(spark, small):
    est = recommend.item_rater_counts_approx(spark, small)
    r = spark.read.parquet(f"{small}/ratings.parquet").where(F.col("rating").isNotNull())
    exact = r.groupBy("item_id").agg(F.count_distinct("user_id").alias("exact"))
    joined = est.join(exact, "item_id", "full").collect()
    assert all(x.raters is not None and x.exact is not None for x in joined)
    within = sum(1 for x in joined if abs(x.raters - x.exact) <= 0.15 * x.exact + 1)
    assert within >= 0.99 * len(joined)


def test_latest_ratings_are_a_total_order(spark, small):
    df = recommend.latest_ratings_top_n(spark, small, n=50).orderBy("pos").collect()
    assert [r.pos for r in df] == list(range(1, 51))
    assert all(df[i].rated_at >= df[i + 1].rated_at for i in range(49))
    assert not math.isnan(df[0].rating or 0.0)
