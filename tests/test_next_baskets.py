import pytest
from pyspark.sql import functions as F

from granary.operators import baskets as B
from granary.plans import baskets, shop


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_lists_hold_the_products_that_reach_the_threshold(spark, request, folder):
    tables = request.getfixturevalue(folder)
    orders = spark.read.parquet(f"{tables}/shop_orders.parquet")
    fit = shop.fit_reorder_model(spark, tables)
    threshold = shop.best_threshold(fit)
    got = {r.order_id: r for r in shop.predicted_baskets(fit, orders, threshold).collect()}

    bought = {r.user_id: set(r["products"]) for r in shop.user_product_sets(spark, tables).collect()}
    open_orders = {r.order_id: r.user_id for r in orders.where("eval_set = 'test'").collect()}
    assert set(got) == {o for o, user in open_orders.items() if user in bought}
    chances = {}
    for r in fit.targets.collect():
        chances.setdefault(r.order_id, {})[r.product_id] = r.probability
    for order, row in got.items():
        assert row.user_id == open_orders[order] and set(row["products"]) <= bought[row.user_id]
        assert row["products"] == sorted(p for p, c in chances[order].items() if c >= threshold)

    # The threshold is the best one by trying each probability of the training side.
    rows = [(r.probability, r.label) for r in fit.labelled.where("train").select("probability", "label").collect()]
    rows.sort(reverse=True)
    positives, hits, best = sum(y for _, y in rows), 0, (0.0, 0.0)
    for i, (p, y) in enumerate(rows):
        hits += y
        if i + 1 == len(rows) or rows[i + 1][0] != p:
            best = max(best, (round(2 * hits / (i + 1 + positives), 12), p))
    quality = shop.threshold_quality(fit, threshold)
    assert quality["train"] == pytest.approx(best[0]) and threshold == best[1] and 0 <= quality["test"] <= 1


def test_completions_equal_testing_every_rule(spark, small):
    basket_df, mined = baskets.mine_orders(spark, small, 0.002, 0.1)
    rules = [(set(r.antecedent), r.consequent) for r in mined.rules.collect()]
    assert any(len(a) > 1 for a, _ in rules)
    want = {}
    for r in basket_df.collect():
        new = sorted({c for a, c in rules if a <= set(r["items"]) and c not in r["items"]})
        if new:
            want[r.order_id] = new
    assert {r.order_id: r.prediction for r in B.complete(mined, basket_df).collect()} == want
