"""Counts and single-word scores against plain Python; the model by its laws and on texts it never saw. All texts are made up."""

import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.llm import word_model
from granary.llm.word_model import LogBilinear, Vocabulary, count_tokens, score_texts

ODD = [None, "", " \n\t", "One", "one ONE É é", "漢字 仮名", "a\0b c", "w" * 50_000, "one " * 30_000, "unseen1 unseen2 unseen1"]


def made_rows():
    r = np.random.default_rng(2)
    words = {lang: [f"{lang}{i}{'xyz'[i % 3]}{lang}" for i in range(300)] for lang in "pqrs"}  # four made-up languages
    texts = [" ".join(r.choice(words["pqrs"[i % 4]], r.integers(20, 120), p=np.arange(300, 0, -1) / 45150)) for i in range(400)]
    rows = [(i, t, i % 5 != 2, "clash") for i, t in enumerate(texts + ODD)]
    return [*rows, (None, "one", True, "no key"), (3, "one", False, "repeated key"), *rows[:3]]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(made_rows(), "doc_id long, text string, learned boolean, score string").repartition(3)


def test_counts_match_and_unseen_texts_are_predicted(spark, table, monkeypatch):
    monkeypatch.setattr(word_model, "FREQUENT", 200)
    monkeypatch.setattr(word_model, "OWN_UNITS", 20)
    tokens = [(k, [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), ""], held)
              for k, t, held, _ in made_rows()]
    counts = Counter(w for _, ws, learned in tokens if learned for w in ws)
    n, room = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    expected = sorted((-1 if k is None else k, len(ws), sum(counts[w] > 0 for w in ws), n, round(sum(log10((counts[w] + 1) / room) for w in ws), 4))
                      for k, ws, _ in tokens)
    got = score_texts(spark, table, F.col("learned")).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == expected
    unseen = [r for r in got if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 5 == 2]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.3 * sum(r.n_tokens for r in unseen)
    assert all(r.score <= 1e-6 for r in got)


def test_probabilities_add_up_to_one(spark, table, monkeypatch):
    monkeypatch.setattr(word_model, "OWN_UNITS", 20)
    monkeypatch.setattr(word_model, "GROUPS", 3)
    counts = count_tokens(table.select(F.col("text").cast("binary").alias("text"))).cache()
    vocabulary = Vocabulary(counts)
    model = LogBilinear(vocabulary.seen, vocabulary.end)
    model.train([(vocabulary.encode([b"p1yp", b"p2zp", b"q1yq"] * 50)[1], np.array([100, 50]))])
    words = list(vocabulary.ids)
    ids, units, rare = vocabulary.encode(words)
    assert not len(rare)
    for before in (b"p1yp", b"one", b""):
        context = vocabulary.encode([before])[1]
        units_after = [model.log10_of(np.append(context, u), np.array([2]))[1] for u in range(len(vocabulary.seen))]
        assert sum(10 ** x for x in units_after) == pytest.approx(1, abs=1e-4)
        shares = 10 ** (vocabulary.log_share[ids] - np.log10(vocabulary.room)[units])
        unseen = 1 / vocabulary.room[20:]  # each group keeps room for a word it has not seen
        assert np.bincount(units, shares, len(vocabulary.seen))[20:] + unseen == pytest.approx(1)


def test_nothing_to_learn_from(spark, table):
    assert {(r.n_known, r.train_tokens, r.base_score, r.score) for r in score_texts(spark, table, F.lit(False)).collect()} == {(0, 0, 0.0, 0.0)}
    assert score_texts(spark, table.limit(0), F.lit(True)).isEmpty()
