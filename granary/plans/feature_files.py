"""Models trained on sparse feature files."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.keys import hash_fraction
from granary.operators.feature_lines import feature_vectors, parse_feature_lines, used_indices
from granary.sources.tables import Tables

SEED = 42


@dataclass
class TreeFit:
    predictions: DataFrame
    rules: str


def _readable_rules(rules: str, used: list[int], categories: dict[int, dict[int, float]], labels: list[str]) -> str:
    """The tree's text with the file's own indices, values and labels in place of the model's numbering."""
    def condition(m: re.Match) -> str:
        slot, test = int(m[1]), m[2]
        if slot in categories:
            test = re.sub(r"\d+\.\d+", lambda v: str(categories[slot][int(float(v[0]))]), test)
        return f"(feature {used[slot]} {test})"

    rules = re.sub(r"\(feature (\d+) ([^)]*)\)", condition, rules)
    return re.sub(r"Predict: ([\d.]+)", lambda m: f"Predict: {labels[int(float(m[1]))]}", rules)


def fit_feature_tree(lines: DataFrame, train_share: float = 0.7, max_depth: int = 5, max_categories: int = 4,
                     seed: int = SEED) -> TreeFit:
    """A gini tree on good feature lines (``line_no``, ``label``, ``indices``, ``values``).

    A seeded hash of ``line_no`` puts each line on its side of the split. An index with at most
    ``max_categories`` distinct values over all lines is a category. The rules name features by their
    index in the file and labels as the file has them.
    """
    used = used_indices(lines) or [1]
    rows = (feature_vectors(lines, used, "raw").select("line_no", "label", "raw")
            .withColumn("part", F.when(hash_fraction(seed, "line_no") < train_share, "train").otherwise("test")))
    indexer = VectorIndexer(inputCol="raw", outputCol="features", maxCategories=max_categories).fit(rows)
    rows = indexer.transform(rows)
    train = rows.where("part = 'train'")
    labels = StringIndexer(inputCol="label", outputCol="class").fit(train)
    model = Pipeline(stages=[
        labels,
        DecisionTreeClassifier(labelCol="class", featuresCol="features", impurity="gini", maxDepth=max_depth, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels),
    ]).fit(train)
    # Only the training side has all its labels numbered, so the other side is scored without that stage.
    scored = model.stages[2].transform(model.stages[1].transform(rows))
    categories = {slot: {number: value for value, number in found.items()} for slot, found in indexer.categoryMaps.items()}
    rules = _readable_rules(model.stages[1].toDebugString, used, categories, labels.labels)
    return TreeFit(scored.select("line_no", "part", "label", F.col("predicted").cast("double").alias("predicted")), rules)


def parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The checked lines of the table ``feature_lines``."""
    return parse_feature_lines(Tables(spark, base_dir).feature_lines.select("line_no", "line"))


def feature_file_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label that a decision tree predicts for every good line, next to the line's own."""
    return fit_feature_tree(parsed_lines(spark, base_dir).where("valid")).predictions
