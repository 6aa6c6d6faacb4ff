"""Runs against a search of every period at every place, on texts made up here."""

import random

import pytest
from pyspark.sql import functions as F

from granary.llm.periodic_runs import collapse, periodic_runs, runs_of


def by_brute_force(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            if length >= max(least, 2 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def made_words(r: random.Random) -> list[bytes]:
    n = r.randint(0, 70)
    words = [r.choice(b"abcdefgh"[:r.choice([1, 2, 3, 8])].decode()).encode() for _ in range(n)]
    if n and r.random() < 0.6:  # the rest of the text repeats a part of it
        start = r.randrange(n)
        period = 1 + r.randrange(max(1, (n - start) // 2))
        words = words[:start] + [words[start + i % period] for i in range(n - start)]
    return words


@pytest.mark.parametrize("least", [2, 5, 12])
def test_equals_brute_force(least):
    r = random.Random(least)
    for _ in range(500):
        words = made_words(r)
        expected = by_brute_force(words, least)
        assert runs_of(words, least) == expected
        n, runs, rest = collapse(b" \n".join(words), least)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert (n, runs) == (len(words), expected)
        assert rest == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_whole_texts_of_a_table(spark):
    texts = [None, "", " \n", "one", "a b " * 6, "a b " * 6, "x " + "a b " * 5, "é\u00a0ü " * 13 + "end", "la " * 200_000 + "end"]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = table.select("doc_id", "runs", periodic_runs(F.col("text")).alias("found")).orderBy("doc_id").collect()
    assert [r.found.n_words for r in got] == [0, 0, 0, 1, 12, 12, 11, 14, 200_001]
    assert [[tuple(x) for x in r.found.runs] for r in got] == [
        [], [], [], [], [(0, 12, 2)], [(0, 12, 2)], [], [(0, 13, 1)], [(0, 200_000, 1)]]
    assert [r.found.collapsed for r in got[3:]] == ["one", "a b", "a b", "x a b a b a b a b a b", "é\u00a0ü end", "la end"]
    assert table.limit(0).select(periodic_runs(F.col("text"))).isEmpty()
