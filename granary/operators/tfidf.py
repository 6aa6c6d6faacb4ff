"""Word counts, document frequency, corpus tf-idf, vocabularies and per-document weights.

A corpus is a DataFrame with one document per row in a text column. Repeated
documents count again, so every job first folds identical texts into one row
with their multiplicity ``m``: a text copied a million times is tokenized once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.text import line_words


def fold_copies(docs: DataFrame, col: str) -> DataFrame:
    """Distinct texts with their number of copies ``m``; partial counts combine map-side."""
    return docs.groupBy(col).agg(F.count(F.lit(1)).alias("m"))


def word_count(docs: DataFrame, col: str, sep: str = " ") -> DataFrame:
    """Occurrences of every token split on the literal ``sep``; empty tokens dropped."""
    pattern = "\\Q" + sep + "\\E"
    folded = fold_copies(docs, col)
    tokens = folded.select(F.explode(F.split(F.col(col), pattern)).alias("word"), "m")
    return (tokens.where(F.col("word") != "")
                  .groupBy("word").agg(F.sum("m").alias("count")))


def corpus_size(docs: DataFrame) -> DataFrame:
    """A one-row table holding N, the number of documents."""
    return docs.agg(F.count(F.lit(1)).alias("N"))


def term_frequencies(docs: DataFrame, col: str, words: Column | None = None) -> DataFrame:
    """(word, tf, df) over a corpus: total occurrences and documents containing the word.

    ``words`` maps the text column to its word array (by default the words of
    a segmented line). tf and df are two partial aggregates over the folded
    corpus, joined on the word.
    """
    words = line_words(col) if words is None else words
    folded = fold_copies(docs, col).select(words.alias("_w"), "m")
    tf = (folded.select(F.explode("_w").alias("word"), "m")
                .groupBy("word").agg(F.sum("m").alias("tf")))
    df = (folded.select(F.explode(F.array_distinct("_w")).alias("word"), "m")
                .groupBy("word").agg(F.sum("m").alias("df")))
    return tf.join(df, "word")


def with_idf(freqs: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds ``idf = ln(N / (df + 1))``; N arrives as a one-row broadcast."""
    n = F.broadcast(corpus_size(docs))
    return (freqs.crossJoin(n)
                 .withColumn("idf", F.log(F.col("N") / (F.col("df") + 1)))
                 .drop("N"))


def corpus_tfidf(docs: DataFrame, col: str) -> DataFrame:
    """One row per word: tf, df, idf and ``tfidf = tf * idf`` over the whole corpus."""
    scored = with_idf(term_frequencies(docs, col), docs)
    return scored.select("word", "tf", "df", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def global_index(df: DataFrame, col: str, index_col: str = "index", prefix_len: int = 2) -> DataFrame:
    """Numbers the rows 0..n-1 in ascending order of ``col`` without a single-task sort.

    Rows are bucketed by a prefix of ``col`` (prefix order agrees with full
    order); each bucket is numbered on its own, and the buckets' running
    offsets come from their counts, a table no larger than the number of
    distinct prefixes.
    """
    bucketed = df.withColumn("_b", F.substring(F.col(col), 1, prefix_len))
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    local = F.row_number().over(Window.partitionBy("_b").orderBy(col)) - 1
    # A plain join on the bucket: the window below partitions by the bucket
    # too, so one shuffle serves both, and AQE broadcasts the offsets at run
    # time once their (tiny) size is known.
    return (bucketed.join(offsets, "_b")
                    .withColumn(index_col, (F.coalesce(F.col("_off"), F.lit(0)) + local).cast("int"))
                    .drop("_b", "_off"))


def frequency_index(df: DataFrame, col: str, index_col: str = "index") -> DataFrame:
    """(value, count, index): distinct values of ``col`` numbered from 0, most frequent first,
    ties by the value as text, without collecting the values anywhere.

    The order is encoded as one sortable text key (zero-padded count deficit,
    then the value) and numbered with ``global_index``, bucketed by the count
    and the first four characters of the value, so even the most common count
    is spread over many buckets.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    top = counts.agg(F.max("count")).first()[0] or 0
    width = len(str(top))
    key = F.concat(F.lpad((F.lit(top) - F.col("count")).cast("string"), width, "0"),
                   F.col(col).cast("string"))
    keyed = counts.withColumn("_key", key)
    return global_index(keyed, "_key", index_col, prefix_len=width + 4).drop("_key")


def idf_vocabulary(docs: DataFrame, col: str, min_idf: float = 3.0) -> DataFrame:
    """Words with ``idf > min_idf``, numbered from 0 in ascending word order."""
    freqs = with_idf(term_frequencies(docs, col), docs)
    kept = freqs.where(F.col("idf") > min_idf).select("word", "idf")
    return global_index(kept, "word").select("word", "idf", "index")


def _distinct_texts(docs: DataFrame, col: str) -> DataFrame:
    """The distinct texts with a short key each, so that a text is not shuffled once for each of its words."""
    return docs.select(col).distinct().withColumn("_text", F.sha2(F.col(col), 256))


def _keyed_counts(texts: DataFrame, col: str, vocabulary: DataFrame) -> DataFrame:
    """Counts of vocabulary words by text key: (_text, word, index, count).

    Unknown words drop out at the join. The vocabulary is derived from the
    whole corpus, so it is not counted up front (that would compute it twice);
    AQE turns the join into a broadcast at run time when it is small.
    """
    words = texts.select("_text", F.explode(line_words(col)).alias("word"))
    counts = words.groupBy("_text", "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(vocabulary.select("word", "index"), "word")


def term_counts(docs: DataFrame, col: str, vocabulary: DataFrame) -> DataFrame:
    """Raw counts of vocabulary words per distinct text: (text, index, count)."""
    texts = _distinct_texts(docs, col)
    return _keyed_counts(texts, col, vocabulary).join(texts, "_text").select(col, "index", "count")


def tfidf_weights(docs: DataFrame, col: str, vocabulary: DataFrame) -> DataFrame:
    """``count * ln((N + 1) / (df + 1))`` per distinct text and vocabulary index (smoothed idf)."""
    freqs = term_frequencies(docs, col).select("word", "df")
    idf = (vocabulary.select("word").join(freqs, "word").crossJoin(F.broadcast(corpus_size(docs)))
           .select("word", F.log((F.col("N") + 1) / (F.col("df") + 1)).alias("_idf")))
    texts = _distinct_texts(docs, col)
    weights = _keyed_counts(texts, col, vocabulary).join(idf, "word")
    return weights.join(texts, "_text").select(col, "index", (F.col("count") * F.col("_idf")).alias("weight"))


def leading_terms(docs: DataFrame, key: str, terms: str, k: int = 5) -> DataFrame:
    """(key, rank, term, weight): each document's ``k`` terms of largest weight, ties by the smaller term.

    A term weighs its share of the document's terms times ln(N / (df + 1)), with N the number of all documents.
    """
    counts = (docs.select(key, F.size(terms).alias("_all"), F.explode(terms).alias("term"))
                  .groupBy(key, "_all", "term").agg(F.count(F.lit(1)).alias("_n")))
    idf = (counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df")).crossJoin(F.broadcast(corpus_size(docs)))
                 .select("term", F.log(F.col("N") / (F.col("_df") + 1)).alias("_idf")))
    weighed = counts.join(idf, "term").withColumn("weight", F.col("_n") / F.col("_all") * F.col("_idf"))
    # Weights are compared to 12 decimals, so that equal ones tie whatever the order of their factors.
    best = Window.partitionBy(key).orderBy(F.round("weight", 12).desc(), "term")
    return weighed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(key, "rank", "term", "weight")
