"""Text queries over the segmented corpus (``segmented_lines``) and the news articles."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.text import category_after_marker, line_words
from granary.functions.vectors import vector_entries
from granary.operators import tfidf
from granary.operators.related import nearest_documents
from granary.operators.segmentation import segment
from granary.session import scratch_path
from granary.sources.tables import Tables

# --- SQL statements of the same results -------------------------------------

_WORDS_CTE = """
docs AS (SELECT line, list_filter(regexp_split_to_array(
                  CASE WHEN strpos(line, '##@@##') > 0 THEN substr(line, 1, strpos(line, '##@@##') - 1)
                       ELSE line END, '[ \\t\\n\\r]+'), lambda x: x <> '') AS words
         FROM segmented_lines),
n AS (SELECT count(*) AS N FROM segmented_lines),
tf AS (SELECT w AS word, count(*) AS tf FROM (SELECT unnest(words) AS w FROM docs) GROUP BY w),
dfq AS (SELECT w AS word, count(*) AS df FROM (SELECT unnest(list_distinct(words)) AS w FROM docs) GROUP BY w),
freq AS (SELECT tf.word, tf.tf, dfq.df, ln(n.N / (dfq.df + 1)) AS idf
         FROM tf JOIN dfq ON dfq.word = tf.word CROSS JOIN n)"""

CORPUS_TFIDF_TABLE_SQL = "WITH " + _WORDS_CTE + """
SELECT word, tf, df, idf, tf * idf AS tfidf FROM freq"""

TERM_DOCUMENT_FREQUENCY_SQL = "WITH " + _WORDS_CTE + """
SELECT word, df, idf FROM freq"""

_VOCAB_CTE = """,
vocab AS (SELECT word, idf, CAST(row_number() OVER (ORDER BY word) - 1 AS INTEGER) AS "index"
          FROM freq WHERE idf > 3)"""

IDF_VOCABULARY_SQL = "WITH " + _WORDS_CTE + _VOCAB_CTE + """
SELECT word, idf, "index" FROM vocab"""

_COUNTS_CTE = """,
counts AS (SELECT d.line, v."index", count(*) AS "count"
           FROM (SELECT DISTINCT line, words FROM docs) d, unnest(d.words) AS u(w)
           JOIN vocab v ON v.word = u.w
           GROUP BY d.line, v."index")"""

DOCUMENT_TERM_COUNTS_SQL = "WITH " + _WORDS_CTE + _VOCAB_CTE + _COUNTS_CTE + """
SELECT line, "index", "count" FROM counts"""

DOCUMENT_TFIDF_WEIGHTS_SQL = "WITH " + _WORDS_CTE + _VOCAB_CTE + _COUNTS_CTE + """
SELECT c.line, c."index", c."count" * ln((n.N + 1) / (f.df + 1)) AS weight
FROM counts c JOIN vocab v ON v."index" = c."index" JOIN freq f ON f.word = v.word CROSS JOIN n"""

WORD_COUNT_FILES_SQL = """
SELECT word, count(*) AS "count" FROM (SELECT unnest(string_split(line, ' ')) AS word FROM segmented_lines)
WHERE word <> '' GROUP BY word"""

_WS_CHARS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

WHITESPACE_TOKEN_COUNTS_SQL = f"""
SELECT line, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM (
  SELECT DISTINCT line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(lower(line), {_WS_CHARS}) = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(rtrim(lower(line), {_WS_CHARS}), '[ \\t\\n\\r\\x0B\\f]')
         END AS tokens
  FROM segmented_lines)"""

REGEX_TOKEN_COUNTS_SQL = """
SELECT line, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM (
  SELECT DISTINCT line,
         list_filter(regexp_split_to_array(lower(line), '[^a-zA-Z0-9_]'), lambda x: x <> '') AS tokens
  FROM segmented_lines)"""

SEGMENTED_NEWS_LOAD_SQL = """
SELECT line AS content,
       list_filter(regexp_split_to_array(
         CASE WHEN strpos(line, '##@@##') > 0 THEN substr(line, 1, strpos(line, '##@@##') - 1)
              ELSE line END, '[ \\t\\n\\r]+'), lambda x: x <> '') AS words,
       CASE WHEN strpos(line, '##@@##') > 0 THEN trim(substr(line, strpos(line, '##@@##') + 6)) END
         AS category
FROM segmented_lines"""

CATEGORY_LABEL_INDEX_SQL = """
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS "index" FROM (
  SELECT label, count(*) AS n FROM news_articles WHERE label IS NOT NULL GROUP BY label)"""

INDEX_TO_LABEL_SQL = """
WITH idx AS (""" + CATEGORY_LABEL_INDEX_SQL + """)
SELECT a.doc_id, idx."index", idx.label AS label_back
FROM news_articles a JOIN idx ON idx.label = a.label"""


# --- segmented corpus --------------------------------------------------------

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).segmented_lines


def word_count_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every space-separated token of the corpus."""
    return tfidf.word_count(_lines(spark, base_dir), "line", " ")


def whitespace_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct line lower-cased and split on single white-space characters, with token count."""
    lines = _lines(spark, base_dir).select("line").distinct()
    tokens = Tokenizer(inputCol="line", outputCol="tokens").transform(lines)
    return tokens.select("line", "tokens", F.size("tokens").alias("n_tokens"))


def regex_token_counts(spark: SparkSession, base_dir: str, pattern: str = "\\W") -> DataFrame:
    """Each distinct line lower-cased and split on ``pattern``, empty tokens dropped, with count."""
    lines = _lines(spark, base_dir).select("line").distinct()
    tok = RegexTokenizer(inputCol="line", outputCol="tokens", pattern=pattern, gaps=True,
                         minTokenLength=1, toLowercase=True)
    return tok.transform(lines).select("line", "tokens", F.size("tokens").alias("n_tokens"))


def term_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document frequency and ``idf = ln(N / (df + 1))`` of every corpus word."""
    lines = _lines(spark, base_dir)
    return tfidf.with_idf(tfidf.term_frequencies(lines, "line"), lines).select("word", "df", "idf")


def corpus_tfidf_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus-wide tf, df, idf and tf-idf of every word."""
    return tfidf.corpus_tfidf(_lines(spark, base_dir), "line")


def idf_vocabulary(spark: SparkSession, base_dir: str, min_idf: float = 3.0) -> DataFrame:
    """Words with idf above ``min_idf``, numbered in word order."""
    return tfidf.idf_vocabulary(_lines(spark, base_dir), "line", min_idf)


def document_term_counts(spark: SparkSession, base_dir: str, min_idf: float = 3.0) -> DataFrame:
    """Raw vocabulary term counts per distinct line."""
    lines = _lines(spark, base_dir)
    vocab = tfidf.idf_vocabulary(lines, "line", min_idf)
    return tfidf.term_counts(lines, "line", vocab).select("line", "index", "count")


def document_tfidf_weights(spark: SparkSession, base_dir: str, min_idf: float = 3.0) -> DataFrame:
    """Smoothed tf-idf weight of every vocabulary term per distinct line."""
    lines = _lines(spark, base_dir)
    vocab = tfidf.idf_vocabulary(lines, "line", min_idf)
    return tfidf.tfidf_weights(lines, "line", vocab)


def segmented_news_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each corpus line as content, its words and its category (null without a marker)."""
    return split_lines(_lines(spark, base_dir))


def split_lines(lines: DataFrame) -> DataFrame:
    """Each ``line`` as content, words and category."""
    return lines.select(F.col("line").alias("content"), line_words("line").alias("words"),
                        category_after_marker("line").alias("category"))


# --- news articles -----------------------------------------------------------

def segmented_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles with their dictionary term lists in ``seg``."""
    t = Tables(spark, base_dir)
    arts = t.news_articles.select("doc_id", "label", "content")
    return segment(arts, "doc_id", "content", t.word_dictionary)


def news_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, stored label and the ordered dictionary terms of every article."""
    return segmented_articles(spark, base_dir).select("doc_id", "label", "seg")


def news_keyword_messages(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` leading keywords of every article, with the article's label."""
    # Segmented once: the keywords need the articles' terms, their number and their labels.
    path = scratch_path(spark, "segmented")
    news_segmentation(spark, base_dir).write.parquet(path)
    articles = spark.read.parquet(path)
    return tfidf.leading_terms(articles, "doc_id", "seg", k).join(articles.select("doc_id", "label"), "doc_id")


def keyword_messages(keywords: DataFrame) -> DataFrame:
    """One JSON message for each article, as the log ingest reads them: ``term_weight`` pairs by rank, and the label."""
    pairs = F.transform(F.array_sort(F.collect_list(F.struct("rank", "term", "weight"))),
                        lambda x: F.concat(x.term, F.lit("_"), F.format_string("%.6f", x.weight)))
    return keywords.groupBy("doc_id").agg(F.to_json(F.struct(F.array_join(pairs, ",").alias("word"), F.first("label").alias("label"))).alias("value"))


def related_articles(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each article, the ``k`` others closest to it in wording, for 'related news' links."""
    return nearest_documents(news_segmentation(spark, base_dir), "doc_id", "seg", k)


def hashed_term_counts(spark: SparkSession, base_dir: str, num_features: int = 1 << 18) -> DataFrame:
    """Per article and hash slot, the number of its terms in that slot.

    ``HashingTF`` assigns the slots (MurmurHash3 of the term's UTF-8 bytes,
    seed 42, modulo ``num_features``); its sparse vectors are read back as
    (slot, count) entries without densifying.
    """
    seg = segmented_articles(spark, base_dir).select("doc_id", "seg")
    hashed = HashingTF(inputCol="seg", outputCol="tf", numFeatures=num_features).transform(seg)
    entries = hashed.select("doc_id", F.explode(vector_entries("tf")).alias("e"))
    return entries.select("doc_id", F.col("e.index").alias("slot"), F.col("e.value").alias("count"))


def _label_indexer(articles: DataFrame) -> StringIndexer:
    return StringIndexer(inputCol="label", outputCol="index", stringOrderType="frequencyDesc",
                         handleInvalid="error")


def category_label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct stored label with its count and index, most frequent first."""
    arts = Tables(spark, base_dir).news_articles.where(F.col("label").isNotNull())
    counts = arts.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    model = _label_indexer(arts).fit(arts)
    return model.transform(counts).select("label", "n", "index")


def index_to_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled article's index and the label that index maps back to."""
    arts = Tables(spark, base_dir).news_articles.where(F.col("label").isNotNull())
    model = _label_indexer(arts).fit(arts)
    indexed = model.transform(arts.select("doc_id", "label"))
    back = IndexToString(inputCol="index", outputCol="label_back", labels=model.labels)
    return back.transform(indexed).select("doc_id", "index", "label_back")
