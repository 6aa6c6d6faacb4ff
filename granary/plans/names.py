"""Product-name similarity by longest common subsequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.operators.similarity import score_pairs, similarity_join
from granary.sources.tables import Tables


def name_pair_lcs_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """LCS similarity of the two names of every distinct pair row (null sides give null)."""
    return score_pairs(Tables(spark, base_dir).name_pairs)


def name_cross_similarity(spark: SparkSession, base_dir: str, min_score: float = 0.0) -> DataFrame:
    """Every left name against every right name, keeping pairs scoring at least ``min_score``."""
    pairs = Tables(spark, base_dir).name_pairs
    return similarity_join(pairs, pairs, "item_a", "item_b", min_score)
