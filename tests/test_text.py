import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from granary.operators import tfidf
from granary.operators.logs import classify, message_terms
from granary.plans import text
from oracle_compare import compare


@pytest.fixture
def four_docs(spark):
    return spark.createDataFrame([("x x y",), ("x z",), ("x",), ("x w",)], "line string")


def test_corpus_tfidf_small_example(four_docs):
    got = {r.word: r for r in tfidf.corpus_tfidf(four_docs, "line").collect()}
    assert (got["x"].tf, got["x"].df) == (5, 4)
    assert got["x"].tfidf == pytest.approx(-1.115718, abs=1e-6)
    for w in "yzw":
        assert got[w].tfidf == pytest.approx(0.693147, abs=1e-6)


def test_smoothed_weights_small_example(four_docs):
    vocab = tfidf.idf_vocabulary(four_docs, "line", min_idf=-100)
    counts = tfidf.term_counts(four_docs, "line", vocab)
    w = {(r.line, r["index"]): r.weight for r in tfidf.tfidf_weights(four_docs, "line", vocab).collect()}
    idx = {r.word: r["index"] for r in vocab.collect()}
    assert idx == {"w": 0, "x": 1, "y": 2, "z": 3}
    assert w[("x x y", idx["x"])] == pytest.approx(0.0)
    assert w[("x x y", idx["y"])] == pytest.approx(0.916291, abs=1e-6)


def test_global_index_matches_sorted_order(spark):
    words = ["b", "a", "ab", "ba", "bb", "c", "aa", "éa", "中文", "中"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = sorted((r["index"], r.w) for r in tfidf.global_index(df, "w", prefix_len=1).collect())
    assert [w for _, w in got] == sorted(words, key=lambda s: s.encode("utf-8"))
    assert [i for i, _ in got] == list(range(len(words)))


def test_vector_entries_read_sparse_and_dense(spark):
    from pyspark.ml.linalg import Vectors

    from granary.functions.vectors import vector_entries
    df = spark.createDataFrame([(Vectors.sparse(5, [1, 3], [2.0, 1.0]),), (Vectors.dense([0.0, 4.0, 5.0]),)], ["v"])
    got = [[(e["index"], e["value"]) for e in r.e] for r in df.select(vector_entries("v").alias("e")).collect()]
    assert got == [[(1, 2.0), (3, 1.0)], [(1, 4.0), (2, 5.0)]]


def test_hashed_counts_use_hashing_tf_slots(spark):
    # Slots are MurmurHash3 (x86, 32 bit, seed 42) of the UTF-8 bytes modulo n; two known values.
    df = spark.createDataFrame([(1, ["a", "a", "数据"])], "id long, seg array<string>")
    from granary.functions.vectors import vector_entries
    v = HashingTF(inputCol="seg", outputCol="tf", numFeatures=1 << 18).transform(df)
    got = {e["index"]: e["value"] for e in v.select(vector_entries("tf").alias("e")).first().e}
    assert sum(got.values()) == 3.0 and 2.0 in got.values()


def test_hashed_counts_sum_to_term_counts(spark, tiny):
    counts = text.hashed_term_counts(spark, tiny).groupBy("doc_id").agg(F.sum("count").alias("c"))
    seg = text.news_segmentation(spark, tiny).select("doc_id", F.size("seg").alias("n"))
    joined = seg.join(counts, "doc_id", "left").collect()
    assert all((r.c or 0) == r.n for r in joined)


def test_word_count_drops_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("a\tb a",)], "line string")
    got = {r.word: r["count"] for r in tfidf.word_count(df, "line").collect()}
    assert got == {"a": 2, "b": 1, "a\tb": 1}


def test_tokenizers_on_odd_rows(spark, odd):
    compare(text.whitespace_token_counts(spark, odd), odd, text.WHITESPACE_TOKEN_COUNTS_SQL)
    compare(text.regex_token_counts(spark, odd), odd, text.REGEX_TOKEN_COUNTS_SQL)
    compare(text.corpus_tfidf_table(spark, odd), odd, text.CORPUS_TFIDF_TABLE_SQL)
    compare(text.document_tfidf_weights(spark, odd), odd, text.DOCUMENT_TFIDF_WEIGHTS_SQL)


def test_frequency_index_orders_by_count_then_text(spark):
    vals = ["z", "b", "z", "b", "a", "k", "10", "9", "9", "10"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = {r.v: r["index"] for r in tfidf.frequency_index(df, "v").collect()}
    assert got == {"10": 0, "9": 1, "b": 2, "z": 3, "a": 4, "k": 5}


def _segment_plain(text, words, max_len):
    import regex
    out = []
    if not text:
        return out
    for run in regex.findall(r"\p{Han}+|[\p{L}\p{N}--\p{Han}]+", text, flags=regex.V1):
        if regex.fullmatch(r"\p{Han}+", run):
            for start in range(len(run)):
                for n in range(2, max_len + 1):
                    if start + n <= len(run) and run[start:start + n] in words:
                        out.append(run[start:start + n])
        elif len(run) > 1:
            out.append(run)
    return out


def test_segmentation_matches_plain_python(spark, small):
    words = {r.word for r in spark.read.parquet(f"{small}/word_dictionary.parquet").collect()
             if len(r.word) >= 2}
    max_len = max(len(w) for w in words)
    arts = {r.doc_id: r.content for r in spark.read.parquet(f"{small}/news_articles.parquet").collect()}
    got = {r.doc_id: r.seg for r in text.news_segmentation(spark, small).collect()}
    assert set(got) == set(arts)
    for doc_id, content in arts.items():
        assert got[doc_id] == _segment_plain(content, words, max_len), doc_id


def test_leading_terms_and_their_messages(spark):
    docs = spark.createDataFrame([(1, ["数据", "数据", "ETL"]), (2, ["a", "b"]), (3, []), (4, ["b", "a", "a"])], "doc_id long, seg array<string>")
    keywords = tfidf.leading_terms(docs, "doc_id", "seg", k=2).withColumn("label", F.lit("x"))
    got = {(r.doc_id, r["rank"]): (r.term, round(r.weight, 6)) for r in keywords.collect()}
    assert got == {(1, 1): ("数据", 0.462098), (1, 2): ("ETL", 0.231049), (2, 1): ("a", 0.143841), (2, 2): ("b", 0.143841),
                   (4, 1): ("a", 0.191788), (4, 2): ("b", 0.095894)}
    messages = text.keyword_messages(keywords).selectExpr("'t' AS topic", "0L AS kafka_partition", "doc_id AS kafka_offset", "value",
                                                          "timestamp'2026-01-01' AS kafka_ts")
    terms = message_terms(classify(messages), extra=("kafka_offset",)).collect()
    assert sorted(map(tuple, terms)) == sorted((d, t) for (d, _), (t, _) in got.items())


def test_keywords_segment_the_articles_once(spark, tiny):
    plan = text.news_keyword_messages(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan and "regexp_extract_all" in text.news_segmentation(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
