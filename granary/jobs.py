"""Runnable jobs: a query plus what it stores and reports.

Each job takes a SparkSession, the folder of input tables and an output
folder, writes its results under the output folder (never touching anything
else) and returns a small report dict. ``python -m granary run <job>``
runs one from the command line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import cells as C
from granary.operators.factorization import factor_tables, top_users
from granary.operators.metrics import regression_metrics
from granary.operators.parted import PartedTable
from granary.operators.ratings import clean_ratings
from granary.plans import (baskets, factorization, feature_files, heart, keyed, logs, names, recommend, shop, text,
                           text_models)
from granary.sources import files
from granary.streaming.received import lost_ranges, next_positions


def _parquet(df: DataFrame, path: str) -> int:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def recommendations(spark: SparkSession, base_dir: str, out: str) -> dict:
    """User-CF top-10 recommendations, written as a table."""
    return {"rows": _parquet(recommend.user_cf_recommendations(spark, base_dir), f"{out}/recommendations")}


def next_items(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Recommendations that leave out purchased products, written as a table."""
    return {"rows": _parquet(recommend.next_items_per_user(spark, base_dir), f"{out}/next_items")}


def user_item_lists(spark: SparkSession, base_dir: str, out: str, excluded_user: int | None = None) -> dict:
    """Each user's dot-joined item ids in time order, as tab-separated text."""
    df = recommend.user_item_concat(spark, base_dir, excluded_user).select("user_id", "items")
    files.write_lines(df, f"{out}/user_items", order=["user_id"])
    return {"users": df.count()}


def word_counts(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Token counts of the segmented corpus as ``word<TAB>count`` lines."""
    df = text.word_count_files(spark, base_dir)
    files.write_lines(df, f"{out}/word_counts")
    return {"words": df.count()}


def order_id_lists(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Ascending and descending order-id lists per user as text sorted by user."""
    df = shop.order_id_lists_per_user(spark, base_dir)
    files.write_lines(df.select("user_id", "ascending", "descending"), f"{out}/order_ids", order=["user_id"])
    return {"users": df.count()}


def order_key_join(spark: SparkSession, base_dir: str, out: str) -> dict:
    """The sampled id range right-joined to orders, as text sorted by id."""
    df = shop.order_key_right_join(spark, base_dir)
    files.write_lines(df, f"{out}/order_keys", order=["id"])
    return {"ids": df.count()}


def reorder_features(spark: SparkSession, base_dir: str, out: str) -> dict:
    """The labelled reorder feature table."""
    return {"rows": _parquet(shop.reorder_feature_table(spark, base_dir), f"{out}/reorder_features")}


def reorder_model(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Fits the reorder model once, saves it, scores the orders to predict, lists their products, reports quality."""
    fit = shop.fit_reorder_model(spark, base_dir)
    fit.model.write().overwrite().save(f"{out}/reorder_model")
    threshold = shop.best_threshold(fit)
    orders = spark.read.parquet(f"{base_dir.rstrip('/')}/shop_orders.parquet")
    return {"scored_test_rows": _parquet(fit.targets, f"{out}/test_order_probabilities"),
            "predicted_orders": _parquet(shop.predicted_baskets(fit, orders, threshold), f"{out}/next_baskets"),
            "roc": {r.split: (r.rows, r.roc_area) for r in shop.reorder_model_quality(fit).collect()},
            "threshold": threshold, "f1": shop.threshold_quality(fit, threshold)}


def corpus_tfidf(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Corpus-wide tf-idf per word."""
    return {"words": _parquet(text.corpus_tfidf_table(spark, base_dir), f"{out}/tfidf")}


def segmentation(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Segmented news articles."""
    return {"articles": _parquet(text.news_segmentation(spark, base_dir), f"{out}/segmented_articles")}


def news_keywords(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Keyword messages of the news articles, one JSON object a line."""
    text.keyword_messages(text.news_keyword_messages(spark, base_dir)).select("value").write.mode("errorifexists").text(f"{out}/messages")
    return {"messages": spark.read.text(f"{out}/messages").count()}


def segmented_load(spark: SparkSession, base_dir: str, out: str, table: str = "segmented_news") -> dict:
    """Stores the corpus lines as text files, declares a table over them and overwrites ``table`` with
    the lines, their words and their categories."""
    lines = spark.read.parquet(f"{base_dir.rstrip('/')}/segmented_lines.parquet").select("line")
    staged = f"{out}/segmented_lines_text"
    lines.write.mode("errorifexists").text(staged)
    files.external_table(spark, f"{table}_lines", "line string", staged, sep=None)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (content string, words array<string>, category string) USING parquet")
    files.load_overwrite(text.split_lines(spark.table(f"{table}_lines")), table)
    loaded = spark.table(table)
    return {"rows": loaded.count()}


def name_similarity(spark: SparkSession, base_dir: str, out: str, min_score: float = 0.0) -> dict:
    """Pairs of names with LCS similarity at or above ``min_score``."""
    df = names.name_cross_similarity(spark, base_dir, min_score)
    return {"pairs": _parquet(df, f"{out}/name_similarity")}


def contact_cell_table(spark: SparkSession, base_dir: str, out: str) -> dict:
    """The contact cell table, written range-partitioned and sorted by row key."""
    cells = keyed.contacts_to_cells(spark, base_dir)
    C.write_cells(cells, f"{out}/contact_cells")
    return {"cells": spark.read.parquet(f"{out}/contact_cells").count()}


def merge_contact_cells(spark: SparkSession, base_dir: str, out: str, base_path: str | None = None) -> dict:
    """Puts newer contact cells into a cell table and writes the merge as a new snapshot."""
    if base_path is None:
        merged = keyed.cell_table_merge(spark, base_dir)
    else:
        contacts = spark.read.parquet(f"{base_dir.rstrip('/')}/contacts.parquet")
        puts = C.rows_to_cells(contacts, "phone", keyed.CONTACT_CELLS, "updated_at")
        merged = C.put_cells(spark.read.parquet(base_path), puts, keyed.CONTACT_FAMILIES, keyed.CONTACT_CELLS)
    C.write_cells(merged, f"{out}/contact_cells_merged")
    return {"cells": spark.read.parquet(f"{out}/contact_cells_merged").count()}


def search_export(spark: SparkSession, base_dir: str, out: str, records_per_file: int = 10_000) -> dict:
    """Bulk-index files: each record as its action line followed by its document line."""
    pairs = keyed.cells_to_search_documents(spark, base_dir)
    body = pairs.select(F.concat_ws("\n", "action", "document").alias("value"))
    body.write.option("maxRecordsPerFile", records_per_file).mode("errorifexists").text(f"{out}/bulk")
    return {"documents": spark.read.text(f"{out}/bulk").count() // 2}


def contacts_upsert(spark: SparkSession, base_dir: str, out: str, base_path: str | None = None) -> dict:
    """Upserts contacts into the keyed table and writes a new snapshot next to the one read."""
    contacts = spark.read.parquet(f"{base_dir.rstrip('/')}/contacts.parquet").select(
        *keyed.CONTACT_FIELDS, "updated_at")
    base = spark.read.parquet(base_path) if base_path else None
    order = [F.col(c) for c in ("updated_at", "name", "address", "gps", "geohash")]
    snapshot = C.upsert_by_key(base, contacts, "phone", order)
    target = f"{out}/contacts_keyed"
    if base_path and target.rstrip("/") == base_path.rstrip("/"):
        raise ValueError("the new snapshot must not overwrite the snapshot being read")
    return {"rows": _parquet(snapshot, target)}


def contact_delivery(spark: SparkSession, base_dir: str, out: str, parts: int = 256) -> dict:
    """Adds a delivery of contacts to the tables kept in ``out``: each phone's latest details and its history.

    Run it with the same ``out`` for every delivery. Only the parts that hold phones of the delivery are written.
    """
    contacts = spark.read.parquet(f"{base_dir.rstrip('/')}/contacts.parquet").select(*keyed.CONTACT_FIELDS, "updated_at")
    order = [F.col("updated_at"), *[F.col(c) for c in keyed.CONTACT_DETAILS]]
    latest = PartedTable(spark, f"{out}/contacts", contacts.schema, "phone", parts)
    written = latest.apply(contacts, lambda base, new: C.upsert_by_key(base, new, "phone", order))
    history = PartedTable(spark, f"{out}/contact_history", keyed.merge_contact_versions(None, contacts).schema, "phone", parts)
    history.apply(contacts, keyed.merge_contact_versions)
    return {"parts_written": written, "contacts": latest.rows().count(),
            "periods": keyed.contact_periods(history.rows()).count()}


def keyword_ingest(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Runs the streaming ingest into ``out``; a rerun resumes from the checkpoint."""
    log_path, dead_path = logs.run_ingest(spark, base_dir, root=out)
    return {"logs": spark.read.parquet(log_path).count(), "dead_letters": spark.read.parquet(dead_path).count()}


def bus_ingest(spark: SparkSession, base_dir: str, out: str, servers: str | None = None,
               topics: str = ",".join(logs.BUS_TOPICS)) -> dict:
    """Stores the unread records of a message bus in ``out``; a rerun resumes, lost offsets are reported."""
    store = logs.run_bus_ingest(spark, base_dir, out, topics.split(","), servers)
    ranges = store.received()
    return {"positions": {f"{r.topic}/{r.kafka_partition}": r.next_offset for r in next_positions(ranges).collect()},
            "lost_offsets": lost_ranges(ranges).agg(F.coalesce(F.sum("lost"), F.lit(0))).first()[0]}


def als_explicit(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Explicit ALS: test RMSE, top 10 items per user and users per item, saved model."""
    fit = factorization.fit_explicit(spark, base_dir)
    fit.model.write().overwrite().save(f"{out}/als_model")
    for column, table in fit.ids.items():
        _parquet(table, f"{out}/als_numbers_{column}")
    _parquet(factorization.fx.top_items(fit.model, 10, ids=fit.ids), f"{out}/items_per_user")
    _parquet(top_users(fit.model, 10, fit.ids), f"{out}/users_per_item")
    return {"test_rmse": factorization.holdout_rmse(fit)}


def rating_import(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Imports rating lines, sets unusable ones aside and trains the recommender on the rest."""
    _parquet(factorization.rating_file_import(spark, base_dir), f"{out}/rating_lines")
    lines = spark.read.parquet(f"{out}/rating_lines")
    unusable = _parquet(lines.where("NOT valid").select("line_no", "line"), f"{out}/unusable_lines")
    fit = factorization.fit_ratings(clean_ratings(lines.where("valid")).select("user_id", "item_id", "rating"))
    _parquet(factorization.fx.top_items(fit.model, 10, ids=fit.ids), f"{out}/items_per_user")
    _parquet(top_users(fit.model, 10, fit.ids), f"{out}/users_per_item")
    report = {"unusable_lines": unusable, "test_rmse": factorization.holdout_rmse(fit)}
    fit.train.unpersist()
    return report


def backtest(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Measures past recommendations by what users rated later: per user, and on average."""
    _parquet(recommend.recommendation_backtest(spark, base_dir), f"{out}/backtest")
    return spark.read.parquet(f"{out}/backtest").agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall")).first().asDict()


def als_implicit(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Implicit ALS: id maps, factor tables and the (ungated) test RMSE."""
    fit = factorization.fit_implicit(spark, base_dir)
    fit.extra["user_map"].write.parquet(f"{out}/user_index")
    fit.extra["item_map"].write.parquet(f"{out}/item_index")
    _parquet(factor_tables(fit.model), f"{out}/factors")
    return {"test_rmse": factorization.holdout_rmse(fit)}


def basket_rules(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Frequent itemsets, rules and completions of order baskets."""
    basket_df, rules = baskets.mine_orders(spark, base_dir)
    return {"itemsets": _parquet(rules.itemsets, f"{out}/itemsets"),
            "rules": _parquet(rules.rules, f"{out}/rules"),
            "completions": _parquet(baskets.B.complete(rules, basket_df), f"{out}/completions")}


def news_classifier(spark: SparkSession, base_dir: str, out: str) -> dict:
    """News naive Bayes: saved model and per-split metrics."""
    run = text_models.fit_news_bayes(spark, base_dir)
    run.model.write().overwrite().save(f"{out}/news_bayes")
    return {r.split: r.asDict() for r in text_models.news_bayes_classifier(spark, base_dir).collect()}


def _write_centres(spark: SparkSession, centres, path: str) -> None:
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(centres)]
    spark.createDataFrame(rows, "cluster int, centre array<double>").write.parquet(path)


def news_clusters(spark: SparkSession, base_dir: str, out: str) -> dict:
    """News k-means: assignments, centres and within-cluster sum of squares."""
    run = text_models.fit_news_kmeans(spark, base_dir)
    _parquet(run.output, f"{out}/news_clusters")
    _write_centres(spark, run.report["centres"], f"{out}/news_centres")
    return {"cost": run.report["cost"], "centres": len(run.report["centres"])}


def heart_clusters(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Screening k-means: each record's cluster and the eight centres."""
    fit = heart.fit_kmeans(spark, base_dir)
    _parquet(fit.output, f"{out}/heart_clusters")
    _write_centres(spark, fit.report["centres"], f"{out}/heart_centres")
    return {"centres": fit.report["centres"]}


def heart_logistic(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Screening logistic regression: hold-out scores, coefficients, intercept and loss history."""
    fit = heart.fit_logistic_regression(spark, base_dir)
    _parquet(fit.output, f"{out}/heart_logistic_scores")
    return dict(fit.report, test_roc_area=heart.roc_area_check(fit.output, "probability", "label"))


def heart_bayes(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Screening naive Bayes: hold-out predictions and test accuracy."""
    fit = heart.fit_naive_bayes(spark, base_dir)
    _parquet(fit.output, f"{out}/heart_bayes_predictions")
    return {"test_accuracy": heart.accuracy(fit.output)}


def als_training(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Explicit ALS on all ratings: predicted next to observed ratings, with training MSE and RMSE."""
    preds = factorization.als_training_predictions(spark, base_dir)
    _parquet(preds, f"{out}/als_training_predictions")
    err = regression_metrics(spark.read.parquet(f"{out}/als_training_predictions"), "rating", "prediction").first()
    return {"mse": err.mse, "rmse": err.rmse}


def heart_tree(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Decision tree: test error and the learned rules as text."""
    fit = heart.fit_decision_tree(spark, base_dir)
    err = 1.0 - heart.accuracy(fit.output, "chd", "predicted")
    spark.createDataFrame([(fit.report["rules"],)], "value string").write.text(f"{out}/tree_rules")
    return {"test_error": err}


def feature_tree(spark: SparkSession, base_dir: str, out: str) -> dict:
    """Tree on a sparse feature file: predictions, rules as text, lines set aside and the test error."""
    _parquet(feature_files.parsed_lines(spark, base_dir), f"{out}/checked_lines")
    lines = spark.read.parquet(f"{out}/checked_lines")
    aside = _parquet(lines.where("NOT valid").select("line_no", "line"), f"{out}/unusable_lines")
    fit = feature_files.fit_feature_tree(lines.where("valid"))
    _parquet(fit.predictions, f"{out}/predictions")
    spark.createDataFrame([(fit.rules,)], "value string").write.text(f"{out}/tree_rules")
    test = spark.read.parquet(f"{out}/predictions").where("part = 'test'")
    return {"unusable_lines": aside, "test_error": 1.0 - heart.accuracy(test, "label", "predicted")}


JOBS: dict[str, Callable[..., dict]] = {
    "recommendations": recommendations,
    "next_items": next_items,
    "user_item_lists": user_item_lists,
    "word_counts": word_counts,
    "order_id_lists": order_id_lists,
    "order_key_join": order_key_join,
    "reorder_features": reorder_features,
    "reorder_model": reorder_model,
    "corpus_tfidf": corpus_tfidf,
    "segmentation": segmentation,
    "news_keywords": news_keywords,
    "segmented_load": segmented_load,
    "name_similarity": name_similarity,
    "contact_cell_table": contact_cell_table,
    "merge_contact_cells": merge_contact_cells,
    "search_export": search_export,
    "contacts_upsert": contacts_upsert,
    "contact_delivery": contact_delivery,
    "keyword_ingest": keyword_ingest,
    "bus_ingest": bus_ingest,
    "als_explicit": als_explicit,
    "als_implicit": als_implicit,
    "rating_import": rating_import,
    "backtest": backtest,
    "basket_rules": basket_rules,
    "news_classifier": news_classifier,
    "news_clusters": news_clusters,
    "heart_tree": heart_tree,
    "feature_tree": feature_tree,
    "heart_clusters": heart_clusters,
    "heart_logistic": heart_logistic,
    "heart_bayes": heart_bayes,
    "als_training": als_training,
}
