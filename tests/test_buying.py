from datetime import datetime, timedelta, timezone

import pytest

from granary.operators.history import with_past
from granary.plans import buying, recommend
from oracle_compare import compare

QUERIES = {
    "also_bought": (buying.also_bought_products, buying.ALSO_BOUGHT_PRODUCTS_SQL),
    "due_again": (buying.products_due_again, buying.PRODUCTS_DUE_AGAIN_SQL),
    "rating_history": (recommend.rating_history_features, recommend.RATING_HISTORY_FEATURES_SQL),
}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_queries_equal_their_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    query, sql = QUERIES[name]
    compare(query(spark, tables), tables, sql)


@pytest.mark.parametrize("today, due", [(23, False), (24, True)])
def test_product_is_due_after_its_mean_gap(spark, today, due):
    gaps = [None, 10, 6, today - 16]  # bought on days 0, 10 and 16
    orders = spark.createDataFrame([(i, 1, i, g) for i, g in enumerate(gaps)],
                                   "order_id long, user_id long, order_number int, days_since_prior_order int")
    lines = spark.createDataFrame([(i, 5) for i in (0, 1, 2, 2)], "order_id long, product_id long")
    got = [tuple(r) for r in buying.due_again(orders, lines).collect()]
    assert got == ([(1, 5, 3, 8.0, 8.0)] if due else [])


def test_past_holds_only_earlier_instants(spark):
    t0 = datetime(2026, 1, 1, 23, tzinfo=timezone.utc)
    rows = [(1, 1.0, t0), (1, 2.0, t0), (1, 3.0, t0 + timedelta(minutes=5)), (1, 5.0, t0 + timedelta(hours=2)), (2, 4.0, t0)]
    df = spark.createDataFrame(rows, "k long, rating float, rated_at timestamp")
    got = sorted((r.k, r.rating, r.past_ratings, r.past_mean) for r in with_past(df, "k", "past").collect())
    assert got == [(1, 1.0, 0, None), (1, 2.0, 0, None), (1, 3.0, 2, 1.5), (1, 5.0, 3, 2.0), (2, 4.0, 0, None)]
