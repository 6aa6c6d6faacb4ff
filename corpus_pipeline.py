"""From raw documents to packed training sequences, one stored stage after the other.

``run(spark, sf_dir)`` applies ``STAGES`` to the table ``documents`` in ``sf_dir``. Each stage takes
(spark, docs, sf_dir) and returns a DataFrame; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import queries
from granary.llm.mixing import mix_documents
from granary.llm.quality_model import GOOD, features_of, score_quality
from granary.llm.shingle_join import drop_near_duplicates
from granary.session import scratch_path
from granary.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    model = queries.fit_document_quality(spark, docs, features_of(F.col("text")), sf_dir)
    return docs.where(score_quality(model, features_of(F.col("text"))) >= GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(spark, docs)


def hide_persons(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and secrets in the texts."""
    return queries.with_surrogates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks for."""
    return mix_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the mix into training sequences of token ids."""
    return queries.pack(docs, keep_words=False)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_copies),
    ("PII", hide_persons),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents``: a row for each piece of a document."""
    docs = read_table(spark, sf_dir, "documents")
    path = scratch_path(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{n}")
        docs = spark.read.parquet(f"{path}/{n}")
    return docs
