"""Factorization of ratings whose ids don't fit in an int, on ratings made up here."""

from datetime import datetime, timezone

import pytest

from granary.plans import factorization

FAR = 5_000_000_000


@pytest.fixture
def tables(spark, scratch):
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(FAR + u, FAR * 2 + i, float(1 + (u * i) % 5), at) for u in range(12) for i in range(15) if (u + i) % 3]
    spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at timestamp").write.parquet(f"{scratch}/ratings.parquet")
    return scratch


def test_results_have_the_ids_of_the_ratings(spark, tables):
    users, items = set(range(FAR, FAR + 12)), set(range(FAR * 2, FAR * 2 + 15))
    factors = factorization.als_factor_tables(spark, tables).collect()
    assert {r.id for r in factors if r.side == "user"} == users and {r.id for r in factors if r.side == "item"} == items
    rated = {(r.user_id, r.item_id): r.rating for r in spark.read.parquet(f"{tables}/ratings.parquet").collect()}
    predicted = factorization.als_training_predictions(spark, tables).collect()
    assert {(r.user_id, r.item_id): r.rating for r in predicted} == rated
    top = factorization.als_top_users_per_item(spark, tables, 3).collect()
    assert {r.item_id for r in top} == items and {r.user_id for r in top} <= users and len(top) == 45
    known = {(r.user_id, r.item_id): r.prediction for r in predicted}
    assert all(r.prediction == pytest.approx(known[r.user_id, r.item_id], abs=1e-4) for r in top if (r.user_id, r.item_id) in known)
    for row in factorization.als_explicit_ratings(spark, tables, 4).collect():
        scores = [r.rating for r in row.recommendations]
        assert row.user_id in users and {r.item_id for r in row.recommendations} <= items and scores == sorted(scores, reverse=True)
    texts = factorization.als_recommendation_text(spark, tables, 4).collect()
    assert {r.user_id for r in texts} == users and all(int(r.items.split(":")[0]) in items for r in texts)
