"""The corpus queries: each applies one operator to its whole table, (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.embedding_links import embedding_links as link_embeddings
from granary.llm.language_id import fit_languages, identify
from granary.llm.mixing import plan_mix
from granary.llm.packing import pack_documents
from granary.llm.periodic_runs import periodic_runs
from granary.llm.quality_model import GOOD, AdditiveModel, features_of, fit_quality, score_quality, training_rows
from granary.llm.rule_ledger import BASE_POLICY, POLICIES, passes, write_ledger
from granary.llm.sharding import assign_shards
from granary.llm.shingle_join import near_duplicates
from granary.llm.splits import is_held_out
from granary.llm.surrogates import replace_entities
from granary.llm.token_store import read_documents, write_tokens
from granary.llm.tokenizing import tokenizer_text
from granary.llm.word_model import score_texts
from granary.session import scratch_path
from granary.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 2
N_SHARDS = 40


def _tokenizer(name: str) -> str:
    return tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as directly addressable token ids and reads a digest of each back."""
    path = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), END_ID)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack(docs: DataFrame, keep_words: bool = True) -> DataFrame:
    """``docs`` as training sequences of at most 4096 tokens."""
    return pack_documents(docs, _tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS, END_ID, keep_words=keep_words)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into training sequences; a digest of each piece."""
    pieces = pack(read_table(spark, tables_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix of all sources takes each document, in words."""
    planned = plan_mix(spark, read_table(spark, tables_dir, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                          "copies", "finish")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule ledger of all documents and the newest policy's verdict."""
    ledger = write_ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return ledger.withColumns({"base_failed": ~passes(BASE_POLICY),
                               "kept": passes(POLICIES[max(POLICIES)])}).drop("text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document by its key, over 40 equal shards and with one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"))
    return assign_shards(docs, "doc_id", [1.0] * N_SHARDS, added=1.0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models that never saw the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", is_held_out("doc_id"))
    models = fit_languages(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", identify(models, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.cross_entropy", "found.rejected")


def fit_document_quality(spark: SparkSession, docs: DataFrame, features: Column, tables_dir: str) -> AdditiveModel:
    """The quality model of a bounded sample of labelled documents outside the held-out quarter."""
    labels = (read_table(spark, tables_dir, "labels").where("quality IS NOT NULL").where(~is_held_out("doc_id"))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    rows = docs.join(F.broadcast(training_rows(labels)), "doc_id")
    return fit_quality(rows.select(features.alias("features"), "quality"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; its features are computed once and stored."""
    path = scratch_path(spark, "quality-features")
    docs = read_table(spark, tables_dir, "documents")
    docs.select("doc_id", features_of(F.col("text")).alias("features")).write.parquet(path)
    features = spark.read.parquet(path)
    model = fit_document_quality(spark, features, F.col("features"), tables_dir)
    return (features.select("doc_id", is_held_out("doc_id").alias("held_out"),
                            score_quality(model, F.col("features")).alias("score"))
                    .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def with_surrogates(docs: DataFrame, count: str | None = None) -> DataFrame:
    """``docs`` with personal data and secrets replaced. The environment variable SURROGATE_KEY holds
    the secret key; runs with the same key agree. Without it, each run draws a key of its own."""
    return replace_entities(docs, os.environ.get("SURROGATE_KEY") or token_hex(16), count=count)


def private_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The texts of all documents without personal data and secrets, and how many were replaced."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_surrogates(docs, "n_replaced")


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return link_embeddings(spark, read_table(spark, tables_dir, "embeddings"))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document, its number of periodic runs, the longest one and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # The longest run; of equals the first, and of those the one with the shorter period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return (found.withColumns({"top": longest, "lines": F.concat(F.array_join(lines, "\n"), F.when(F.size(lines) > 0, "\n").otherwise(""))})
                 .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"),
                         F.col("top.length"), (-F.col("top.period")).alias("period"),
                         F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
                         F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model finds every document, learned from six documents in seven."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
