from collections import Counter

import pytest

from granary import jobs
from granary.operators.feature_lines import feature_vectors, parse_feature_lines, used_indices
from granary.plans import feature_files


def test_lines_are_checked_and_typed(spark):
    good = {"1 1:2 3:0.5": (1.0, {1: 2.0, 3: 0.5}), "-0": (0.0, {}), "2.5 7:-1e2": (2.5, {7: -100.0})}
    bad = ["1 3:1 2:1", "1 2:1 2:1", "1 0:1", "x 1:1", "1 1:", "1 1:NaN", "1 1:1e999", "1 a:1", "1 1.5:1", None]
    skipped = ["", "  ", "# 1 1:2"]
    lines = [*good, *bad, *skipped]  # made-up lines
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    rows = {r.line: r for r in parse_feature_lines(df).collect()}
    assert set(rows) == {*good, *bad}
    for line, (label, entries) in good.items():
        assert rows[line].valid and rows[line].label == label
        assert dict(zip(rows[line].indices, rows[line]["values"])) == entries
    assert not any(rows[b].valid or rows[b].label is not None for b in bad)
    valid = parse_feature_lines(df).where("valid")
    assert used_indices(valid) == [1, 3, 7]
    assert {tuple(r.features) for r in feature_vectors(valid, [1, 3, 7]).collect()} == {(2, 0.5, 0), (0, 0, 0), (0, 0, -100)}


def test_very_long_lines(spark):
    pairs = " ".join(f"{i}:123456" for i in range(1, 20_001))  # made-up lines
    df = spark.createDataFrame([(f"1 {pairs}",), (f"1 {pairs} x",)], "line string")
    assert sorted((r.valid, len(r.indices or [])) for r in parse_feature_lines(df).collect()) == [(False, 0), (True, 20_000)]


def test_tree_beats_the_most_frequent_label(spark, small, scratch):
    report = jobs.feature_tree(spark, small, scratch)
    rows = spark.read.parquet(f"{scratch}/predictions").collect()
    checked = spark.read.parquet(f"{scratch}/checked_lines")
    assert len({r.line_no for r in rows}) == len(rows) == checked.where("valid").count()
    assert report["unusable_lines"] == checked.count() - len(rows) > 0
    sides = {p: [r for r in rows if r.part == p] for p in ("train", "test")}
    common = Counter(r.label for r in sides["train"]).most_common(1)[0][0]
    assert {r.predicted for r in rows} <= {r.label for r in sides["train"]}
    wrong = sum(r.label != r.predicted for r in sides["test"])
    assert wrong < sum(r.label != common for r in sides["test"])
    assert report["test_error"] == pytest.approx(wrong / len(sides["test"]))
    rules = "\n".join(r.value for r in spark.read.text(f"{scratch}/tree_rules").collect())
    assert "If (feature " in rules and "Predict: 1.0" in rules


def test_rules_speak_of_indices_and_values_of_the_file(spark):
    lines = [f"{7 if i % 3 == 1 else 5} 4:{i * 10} 90:{i % 3 * 20}" for i in range(300)]  # made-up lines
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    rules = feature_files.fit_feature_tree(parse_feature_lines(df)).rules
    assert "(feature 90 in {0.0,40.0})\n   Predict: 5.0" in rules
    assert "(feature 90 not in {0.0,40.0})\n   Predict: 7.0" in rules


def test_lines_without_pairs_get_the_most_frequent_label(spark):
    df = spark.createDataFrame([(i, "3" if i % 5 else "4") for i in range(100)], "line_no long, line string")
    out = feature_files.fit_feature_tree(parse_feature_lines(df)).predictions.collect()
    assert {r.predicted for r in out} == {3.0} and len(out) == 100
