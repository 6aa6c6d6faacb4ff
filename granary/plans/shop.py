"""Grocery-shop queries: order and line reports, repeat-purchase features and the reorder model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.keys import hash_fraction
from granary.operators import reorder
from granary.operators.metrics import f1_by_threshold
from granary.operators.ranking import top_k_per_group
from granary.operators.shop import (distinct_lines, distinct_orders, lines_with_orders,
                                    prior_lines)
from granary.session import scratch_path
from granary.sources.tables import Tables

# --- SQL statements of the same results -------------------------------------

_CLEAN_CTES = """
o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines),
pri AS (SELECT l.*, o.user_id, o.order_number FROM l JOIN o ON o.order_id = l.order_id
        WHERE o.eval_set = 'prior')"""

_PF_CTE = """
pf AS (SELECT p.product_id, p.aisle_id, p.department_id, count(*) AS pro_cnt,
              CAST(sum(pri.reordered) AS BIGINT) AS sum_reord,
              sum(pri.reordered) / count(*) AS reord_rate
       FROM pri JOIN products p ON p.product_id = pri.product_id
       GROUP BY p.product_id, p.aisle_id, p.department_id)"""

_UF_CTE = """
rhythm AS (SELECT user_id, avg(days_since_prior_order) AS mean_days, count(*) AS nb_orders
           FROM o GROUP BY user_id),
items AS (SELECT user_id, count(*) AS total_items, count(DISTINCT product_id) AS total_unique_items
          FROM pri GROUP BY user_id),
uf AS (SELECT i.user_id, r.mean_days, r.nb_orders, i.total_items, i.total_unique_items,
              i.total_items / r.nb_orders AS average_basket
       FROM items i JOIN rhythm r ON r.user_id = i.user_id)"""

_UPF_CTE = """
upf AS (SELECT user_id, product_id, count(*) AS orders_cnt,
               CAST(sum(add_to_cart_order) AS BIGINT) AS sum_pos_in_cart,
               max(order_number) AS last_order_number,
               arg_max(order_id, order_number) AS last_order_id
        FROM pri GROUP BY user_id, product_id)"""

PRODUCT_REORDER_FEATURES_SQL = "WITH " + _CLEAN_CTES + "," + _PF_CTE + """
SELECT product_id, aisle_id, department_id, pro_cnt, sum_reord, reord_rate FROM pf"""

USER_ORDER_FEATURES_SQL = "WITH " + _CLEAN_CTES + "," + _UF_CTE + """
SELECT user_id, mean_days, nb_orders, total_items, total_unique_items, average_basket FROM uf"""

USER_PRODUCT_FEATURES_SQL = "WITH " + _CLEAN_CTES + "," + _UPF_CTE + """
SELECT user_id, product_id, orders_cnt, sum_pos_in_cart, last_order_number, last_order_id FROM upf"""

REORDER_FEATURE_TABLE_SQL = "WITH " + ",".join([_CLEAN_CTES, _PF_CTE, _UF_CTE, _UPF_CTE]) + """,
targets AS (SELECT order_id, user_id, eval_set, order_hour_of_day, days_since_prior_order
            FROM o WHERE eval_set IN ('train', 'test')),
hits AS (SELECT DISTINCT order_id, product_id FROM l)
SELECT t.order_id, x.product_id, t.eval_set,
       coalesce(uf.mean_days, 0) AS user_mean_days,
       coalesce(uf.nb_orders, 0) AS user_nb_orders,
       coalesce(uf.total_items, 0) AS user_total_items,
       coalesce(uf.total_unique_items, 0) AS user_total_unique_items,
       coalesce(uf.average_basket, 0) AS user_average_basket,
       coalesce(t.order_hour_of_day, 0) AS order_hour_of_day,
       coalesce(t.days_since_prior_order, 0) AS days_since_prior_order,
       coalesce(CASE WHEN uf.mean_days <> 0 THEN t.days_since_prior_order / uf.mean_days END, 0)
         AS days_since_ratio,
       coalesce(pf.aisle_id, 0) AS aisle_id,
       coalesce(pf.department_id, 0) AS department_id,
       coalesce(pf.pro_cnt, 0) AS pro_cnt,
       coalesce(pf.sum_reord, 0) AS sum_reord,
       coalesce(pf.reord_rate, 0) AS reord_rate,
       x.orders_cnt AS up_orders,
       x.sum_pos_in_cart,
       coalesce(x.orders_cnt / uf.nb_orders, 0) AS up_order_ratio,
       coalesce(x.sum_pos_in_cart / x.orders_cnt, 0) AS up_average_pos_in_cart,
       coalesce(uf.nb_orders - x.last_order_number, 0) AS up_orders_since_last,
       CAST(CASE WHEN t.eval_set = 'test' THEN NULL
                 WHEN h.order_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS label
FROM upf x JOIN targets t ON t.user_id = x.user_id
LEFT JOIN uf ON uf.user_id = x.user_id
LEFT JOIN pf ON pf.product_id = x.product_id
LEFT JOIN hits h ON h.order_id = t.order_id AND h.product_id = x.product_id"""

LINES_WITH_ORDERS_SQL = """
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.eval_set, o.order_number
FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id"""

PRODUCTS_WITH_SALES_SQL = """
SELECT p.product_id, p.product_name, count(l.product_id) AS lines
FROM products p LEFT JOIN order_lines l ON l.product_id = p.product_id
GROUP BY p.product_id, p.product_name"""

CART_POSITION_SUM_SQL = """
SELECT CAST(sum(add_to_cart_order) AS BIGINT) AS total, count(*) AS n
FROM order_lines WHERE add_to_cart_order < 100"""

ORDER_SAMPLE_BY_MODULO_SQL = "SELECT * FROM shop_orders WHERE order_id % 5 = 1"

ORDER_KEY_RIGHT_JOIN_SQL = """
WITH ids AS (SELECT range AS id FROM range(1, 10000001) WHERE range % 5 = 1),
o AS (SELECT DISTINCT order_id, user_id FROM shop_orders)
SELECT ids.id, coalesce(CAST(o.user_id AS VARCHAR), 'None') AS "user"
FROM o RIGHT JOIN ids ON o.order_id = ids.id"""

ORDER_ID_LISTS_PER_USER_SQL = """
WITH o AS (SELECT DISTINCT user_id, order_id FROM shop_orders)
SELECT user_id,
       string_agg(CAST(order_id AS VARCHAR), ',' ORDER BY order_id) AS ascending,
       string_agg(CAST(order_id AS VARCHAR), ',' ORDER BY order_id DESC) AS descending,
       count(*) AS orders
FROM o GROUP BY user_id"""

USER_BASKET_SIZE_MAXIMA_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
per_order AS (SELECT o.user_id, l.order_id, greatest(0, max(l.add_to_cart_order)) AS m
              FROM l JOIN o ON o.order_id = l.order_id GROUP BY o.user_id, l.order_id)
SELECT user_id, CAST(sum(m) AS BIGINT) AS total FROM per_order GROUP BY user_id"""

USER_PRODUCT_SETS_SQL = "WITH " + _CLEAN_CTES + """
SELECT user_id, list(DISTINCT product_id ORDER BY product_id) AS products,
       count(DISTINCT product_id) AS n_products
FROM pri GROUP BY user_id"""

DEPARTMENT_HOUR_REPORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
SELECT p.department_id, o.order_hour_of_day, count(*) AS lines,
       count(DISTINCT l.order_id) AS orders, avg(l.reordered) AS reorder_rate
FROM l JOIN o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
GROUP BY p.department_id, o.order_hour_of_day"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = "WITH " + _CLEAN_CTES + "," + _PF_CTE + """
SELECT department_id, product_id, sum_reord, pro_cnt, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY department_id
                               ORDER BY sum_reord DESC, pro_cnt DESC, product_id) AS rk
  FROM pf) t
WHERE rk <= 10"""

PRODUCT_NAME_LENGTHS_SQL = """
SELECT product_id, product_name, CAST(length(product_name) AS INTEGER) AS name_length FROM products"""


# --- queries ---------------------------------------------------------------

def _priors(t: Tables) -> DataFrame:
    return prior_lines(t.order_lines, t.shop_orders)


def product_reorder_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prior line count, reorder sum and rate of every sold, catalogued product."""
    t = Tables(spark, base_dir)
    return reorder.product_features(_priors(t), t.products)


def user_order_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordering rhythm, order count and prior basket statistics per user."""
    t = Tables(spark, base_dir)
    return reorder.user_features(t.shop_orders, _priors(t))


def user_product_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Times bought, summed cart position and last order per user and previously bought product."""
    return reorder.user_product_features(_priors(Tables(spark, base_dir)))


def reorder_features(t: Tables) -> DataFrame:
    """The labelled 18-feature table over the tables of ``t``.

    The deduplicated prior lines feed three aggregates (per product, per
    user, per user and product); each would prune them differently and so
    scan and shuffle the line table again. They are written once as a Parquet
    table in the shared checkpoint folder instead, which cuts the lineage and
    lets each aggregate read only its columns.
    """
    orders = distinct_orders(t.shop_orders)
    lines = distinct_lines(t.order_lines)
    priors_path = scratch_path(t.spark, "prior-lines")
    prior_lines(t.order_lines, t.shop_orders).write.parquet(priors_path)
    priors = t.spark.read.parquet(priors_path)
    targets = (orders.where(F.col("eval_set").isin("train", "test"))
                     .select("order_id", "user_id", "eval_set", "order_hour_of_day",
                             "days_since_prior_order"))
    candidates = reorder.candidate_features(
        targets,
        reorder.user_features(orders, priors),
        reorder.product_features(priors, t.products),
        reorder.user_product_features(priors),
        catalogue_rows=t.products.count())
    target_lines = lines.join(targets.select("order_id"), "order_id", "left_semi")
    labelled = reorder.label_candidates(candidates, target_lines)
    return labelled.select("order_id", "product_id", "eval_set", *reorder.FEATURES, "label")


def reorder_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per target order and previously bought product: 18 features and the label."""
    return reorder_features(Tables(spark, base_dir))


def lines_with_orders_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines inner-joined to their orders, repeats multiplying as recorded."""
    t = Tables(spark, base_dir)
    return lines_with_orders(t.order_lines, t.shop_orders)


def products_with_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product with its number of order lines, 0 for products never sold.

    Lines are counted per product before the join, so the best seller
    contributes one partial count per task rather than all of its rows.
    """
    t = Tables(spark, base_dir)
    counts = t.order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return (t.products.select("product_id", "product_name")
            .join(counts, "product_id", "left")
            .select("product_id", "product_name", F.coalesce("lines", F.lit(0)).alias("lines")))


def cart_position_sum(spark: SparkSession, base_dir: str, below: int = 100) -> DataFrame:
    """Global sum and count of cart positions under ``below``."""
    lines = Tables(spark, base_dir).order_lines.where(F.col("add_to_cart_order") < below)
    return lines.agg(F.sum(F.col("add_to_cart_order").cast("long")).alias("total"),
                     F.count(F.lit(1)).alias("n"))


def order_sample_by_modulo(spark: SparkSession, base_dir: str, m: int = 5, r: int = 1) -> DataFrame:
    """Orders whose id leaves remainder r modulo m, all rows and columns kept."""
    return Tables(spark, base_dir).shop_orders.where(F.col("order_id") % m == r)


def key_range(spark: SparkSession, lo: int, hi: int, m: int = 1, r: int = 0) -> DataFrame:
    """Ids lo..hi (inclusive) with id % m == r, generated directly with a stride of m."""
    first = lo + ((r - lo) % m)
    return spark.range(first, hi + 1, m)


def order_key_right_join(spark: SparkSession, base_dir: str, lo: int = 1, hi: int = 10_000_000,
                         m: int = 5, r: int = 1, default: str = "None") -> DataFrame:
    """Every sampled id with the user of the order carrying it, or ``default``."""
    ids = key_range(spark, lo, hi, m, r)
    orders = Tables(spark, base_dir).shop_orders.select("order_id", "user_id").distinct()
    joined = orders.join(ids, orders.order_id == ids.id, "right")
    return joined.select("id", F.coalesce(F.col("user_id").cast("string"), F.lit(default)).alias("user"))


def order_id_lists_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's distinct order ids as ascending and descending comma lists, with their count."""
    orders = Tables(spark, base_dir).shop_orders
    grouped = orders.groupBy("user_id").agg(F.array_sort(F.collect_set("order_id")).alias("_ids"))
    ids = F.transform("_ids", lambda x: x.cast("string"))
    return grouped.select("user_id",
                          F.array_join(ids, ",").alias("ascending"),
                          F.array_join(F.reverse(ids), ",").alias("descending"),
                          F.size("_ids").cast("long").alias("orders"))


def user_basket_size_maxima(spark: SparkSession, base_dir: str, zero: int = 0) -> DataFrame:
    """Per user, the sum over orders of max(zero, largest cart position)."""
    t = Tables(spark, base_dir)
    lines = lines_with_orders(distinct_lines(t.order_lines), distinct_orders(t.shop_orders), ("user_id",))
    per_order = (lines.groupBy("user_id", "order_id")
                      .agg(F.greatest(F.lit(zero), F.max("add_to_cart_order")).alias("_m")))
    return per_order.groupBy("user_id").agg(F.sum(F.col("_m").cast("long")).alias("total"))


def user_product_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's distinct prior products, ascending, with the set's exact size."""
    priors = _priors(Tables(spark, base_dir))
    grouped = priors.groupBy("user_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    return grouped.select("user_id", "products", F.size("products").cast("long").alias("n_products"))


def department_hour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, distinct orders and reorder rate per department and hour of day."""
    t = Tables(spark, base_dir)
    lines = lines_with_orders(distinct_lines(t.order_lines), distinct_orders(t.shop_orders),
                              ("order_hour_of_day",))
    catalog = t.products.select("product_id", "department_id")
    return (lines.join(catalog, "product_id")
            .groupBy("department_id", "order_hour_of_day")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.avg("reordered").alias("reorder_rate")))


def top_products_per_department(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most reordered products of each department."""
    feats = product_reorder_features(spark, base_dir)
    ranked = top_k_per_group(feats, "department_id",
                             [F.col("sum_reord").desc(), F.col("pro_cnt").desc(), F.col("product_id")], k)
    return ranked.select("department_id", "product_id", "sum_reord", "pro_cnt", F.col("rank").cast("int"))


def product_name_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product name with its length in code points."""
    p = Tables(spark, base_dir).products
    return p.select("product_id", "product_name", F.length("product_name").cast("int").alias("name_length"))


@dataclass
class ReorderFit:
    model: PipelineModel
    labelled: DataFrame
    targets: DataFrame


def fit_reorder_model(spark: SparkSession, base_dir: str, train_share: float = 0.7, seed: int = 42) -> ReorderFit:
    """Logistic regression (10 iterations, no penalty) on the labelled feature rows.

    Rows are split by a seeded hash of (order_id, product_id), so a row's
    side never depends on the layout. The feature table is built once and stored in the shared
    checkpoint folder, since fitting, measuring and predicting all read it. Returns the fitted
    pipeline, the labelled rows with their ``probability`` and side (``train``), and the candidate
    products of the orders to predict with their ``probability``.
    """
    path = scratch_path(spark, "reorder-features")
    reorder_features(Tables(spark, base_dir)).write.parquet(path)
    feats = spark.read.parquet(path)
    labelled = (feats.where(F.col("eval_set") == "train")
                     .withColumn("train", hash_fraction(seed, "order_id", "product_id") < train_share)
                     .withColumn("label", F.col("label").cast("double")))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=reorder.FEATURES, outputCol="features"),
        LogisticRegression(maxIter=10, regParam=0.0, labelCol="label", featuresCol="features"),
    ])
    model = pipe.fit(labelled.where("train"))
    chance = vector_to_array("probability")[1]
    return ReorderFit(model, model.transform(labelled).withColumn("probability", chance),
                      model.transform(feats.where(F.col("eval_set") == "test")).select(
                          "order_id", "product_id", chance.alias("probability")))


def reorder_model_quality(fit: ReorderFit) -> DataFrame:
    """Row count and ROC area of a fitted reorder model on its train and test sides."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    rows = []
    for name, flag in (("train", True), ("test", False)):
        part = fit.labelled.where(F.col("train") == flag)
        rows.append((name, part.count(), float(ev.evaluate(part))))
    return fit.labelled.sparkSession.createDataFrame(rows, "split string, rows bigint, roc_area double")


def reorder_model_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and ROC area of the reorder model on its train and test sides."""
    return reorder_model_quality(fit_reorder_model(spark, base_dir))


def reorder_test_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reorder probability of every candidate product of every 'test' target order."""
    return fit_reorder_model(spark, base_dir).targets


def best_threshold(fit: ReorderFit) -> float:
    """The probability from which on counting a product as reordered gives the highest F1 on the train side."""
    return f1_by_threshold(fit.labelled.where("train"), "probability", "label").where("is_best").first().threshold


def threshold_quality(fit: ReorderFit, threshold: float) -> dict[str, float]:
    """F1 of each side of the split when every product at or above ``threshold`` counts as reordered."""
    hit = (F.col("probability") >= threshold).cast("int")
    f1 = F.try_divide(2 * F.sum(hit * F.col("label")), F.sum(hit) + F.sum("label"))
    sides = fit.labelled.groupBy("train").agg(F.coalesce(f1, F.lit(0.0)).alias("f1")).collect()
    return {"train" if r.train else "test": r.f1 for r in sides}


def predicted_baskets(fit: ReorderFit, orders: DataFrame, threshold: float) -> DataFrame:
    """Each order to predict with the products that reach ``threshold``, ascending; an empty list if none does."""
    chosen = F.when(F.col("probability") >= threshold, F.col("product_id"))
    lists = fit.targets.groupBy("order_id").agg(F.array_sort(F.collect_set(chosen)).alias("products"))
    users = distinct_orders(orders).where(F.col("eval_set") == "test").select("order_id", "user_id")
    return users.join(lists, "order_id").select("order_id", "user_id", "products")


def next_basket_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earlier products that each open order will probably contain again."""
    fit = fit_reorder_model(spark, base_dir)
    return predicted_baskets(fit, Tables(spark, base_dir).shop_orders, best_threshold(fit))
