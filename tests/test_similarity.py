import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from granary.operators import similarity
from granary.operators.similarity import lcs_length, lcs_score_value, similarity_join
from granary.plans import names


def lcs_table(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


ALPHABET = st.sampled_from(list("abcAB xé数据"))


@settings(max_examples=300, deadline=None)
@given(st.text(ALPHABET, max_size=90), st.text(ALPHABET, max_size=90))
def test_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == lcs_table(a, b)
    s = lcs_score_value(a, b)
    if a or b:
        assert 0.0 <= s <= 1.0
        assert s == lcs_score_value(b, a)
        assert (s == 1.0) == (a == b)


def test_known_scores():
    assert lcs_score_value("abcde", "ace") == 0.75
    assert lcs_score_value("ab", "ba") == 0.5
    assert lcs_score_value("a", "") == 0.0
    assert lcs_score_value("", "") is None
    assert lcs_score_value(None, "a") is None


def test_similarity_join_keeps_every_pair(spark):
    left = spark.createDataFrame([("abcde",), ("ab",), ("",), (None,), ("ab",)], "item_a string")
    right = spark.createDataFrame([("ace",), ("ba",), ("",)], "item_b string")
    got = {(r.item_a, r.item_b): r.score for r in similarity_join(left, right).collect()}
    assert len(got) == 3 * 3 - 1
    assert ("", "") not in got
    assert got[("abcde", "ace")] == 0.75 and got[("ab", "ba")] == 0.5
    pruned = similarity_join(left, right, min_score=0.6).collect()
    assert {(r.item_a, r.item_b) for r in pruned} == {("abcde", "ace")}


def test_pair_scores_against_plain_python(spark, odd):
    df = names.name_pair_lcs_scores(spark, odd)
    rows = df.collect()
    assert len(rows) == spark.read.parquet(f"{odd}/name_pairs.parquet").distinct().count()
    for r in rows:
        want = lcs_score_value(r.item_a, r.item_b)
        assert (r.score is None and want is None) or abs(r.score - want) < 1e-12


def test_cross_similarity_counts(spark, tiny):
    pairs = spark.read.parquet(f"{tiny}/name_pairs.parquet")
    na = pairs.where(F.col("item_a").isNotNull()).select("item_a").distinct().count()
    nb = pairs.where(F.col("item_b").isNotNull()).select("item_b").distinct().count()
    both_empty = (pairs.where(F.col("item_a") == "").limit(1).count()
                  * pairs.where(F.col("item_b") == "").limit(1).count())
    assert names.name_cross_similarity(spark, tiny).count() == na * nb - both_empty


@settings(max_examples=200, deadline=None)
@given(st.text(ALPHABET, max_size=63), st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=120)),
                                                 min_size=0, max_size=40))
def test_vectorized_batches_match_pairwise(a, bs):
    import pandas as pd

    from granary.operators.similarity import _score_batch
    got = _score_batch(pd.Series([a] * len(bs), dtype=object), pd.Series(bs, dtype=object)).tolist()
    for g, y in zip(got, bs):
        want = lcs_score_value(a, y)
        assert (want is None and g != g) or abs(g - want) < 1e-12


def test_batches_with_repeated_right_side():
    import pandas as pd

    from granary.operators.similarity import _score_batch
    left = ["abcde", "ace", "", "xyz", "数据仓库", None, "ab"] * 3
    got = _score_batch(pd.Series(left, dtype=object), pd.Series(["ace"] * len(left), dtype=object)).tolist()
    for g, x in zip(got, left):
        want = lcs_score_value(x, "ace")
        assert (want is None and g != g) or abs(g - want) < 1e-12


def test_block_lengths_equal_single_pairs():
    """Made-up strings around the widths of a machine word."""
    r = random.Random(3)
    xs, ys = (["".join(r.choices("abcd 水果", k=n)) for n in (0, 1, 7, 20, 31, 32, 33, 40, 63, 64, 65, 90)] for _ in range(2))
    assert similarity._lcs_block(xs, ys).tolist() == [[similarity.lcs_length(x, y) for x in xs] for y in ys]


def test_cross_product_sends_lists_to_python(spark):
    names = spark.range(300).selectExpr("concat('a', id) AS item_a", "concat('b', id % 7) AS item_b")
    scored = similarity.similarity_join(names, names)
    assert "ArrowEvalPython" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.count() == 300 * 7
