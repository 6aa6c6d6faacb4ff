"""Hard negatives against a brute-force version, on vectors made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.llm import hard_negatives as module
from granary.llm.hard_negatives import exact_products, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


def made_vectors() -> list[tuple]:
    r = np.random.default_rng(3)
    centres = r.normal(size=(4, 6))
    rows = []
    for i in range(260):
        vector = centres[i % 4] + r.normal(size=6) * 0.7
        rows.append((i, (vector / np.linalg.norm(vector)).tolist(), int(i % 4 if i % 7 else (i + 1) % 4), "clash"))
    rows += [(300 + i, rows[5][1], i % 3, None) for i in range(40)]  # one vector many times: ties
    rows += [(400, None, 1, None), (401, [1.0, None], 1, None), (402, [float("nan")] * 6, 2, None), (403, [float("inf")], 2, None),
             (404, [0.5, 0.5], None, None), (None, [0.5, 0.5], 1, None), (405, [], 1, None), (406, [0.0] * 6, 2, None), (407, [0.9], 3, None)]
    return rows + rows[:9]


def by_brute_force(rows) -> list[tuple]:
    usable = {}
    for key, vector, label, _ in rows:
        if key is not None and vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    found = []
    for anchor, (own, label) in usable.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), k, other) for k, (v, other) in usable.items() if k != anchor)
        for high, positive, _ in [x for x in scores if x[2] == label][:5]:
            near = [x for x in scores if x[2] != label and -30 * high <= -100 * x[0] <= -90 * high][:10]
            found += [(anchor, positive, n, k, -high, -low) for n, (low, k, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("anchors_in_a_pass", [32_768, 7])
def test_equals_brute_force(spark, monkeypatch, anchors_in_a_pass):
    monkeypatch.setattr(module, "PASS_ANCHORS", anchors_in_a_pass)
    rows = made_vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives(spark, table, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == by_brute_force(rows)


def test_nothing_to_mine(spark):
    rows = spark.createDataFrame(made_vectors()[:20], SCHEMA)
    assert hard_negatives(spark, rows, F.col("vec_id") < 0).isEmpty()
    assert hard_negatives(spark, rows.limit(0), F.lit(True)).isEmpty()


@pytest.mark.parametrize(("width", "size"), [(1, 5), (64, 300), (200, 2**20), (130, 2**24)])
def test_products_are_exact(width, size):
    r = np.random.default_rng(1)
    a, b = r.integers(-size, size + 1, (20, width)), r.integers(-size, size + 1, (31, width))
    a[0], b[0], b[1] = size, size, -size
    assert (exact_products(a, b) == a @ b.T).all()
