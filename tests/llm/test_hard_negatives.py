"""Hard negatives against a search in plain Python, and exact products against Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedstream.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


@pytest.mark.parametrize("largest,columns", [(3, 1), (300, 64), (2**21, 64), (900_000, 150), (5, 0)])
def test_products_are_exact(largest, columns):
    rng = np.random.default_rng(1)
    left, right = (rng.integers(-largest, largest + 1, (n, columns)).astype(np.int32) for n in (7, 9))
    right[:7] = left  # the largest possible scores
    right[0] = -left[0]
    exact = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in right] for x in left]
    assert hard_negatives.exact_products(left, right).tolist() == exact


def expected(rows, anchors) -> set:
    whole = {
        i: ([math.floor(256 * x) for x in v], label)
        for i, v, label, _ in rows
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for a in anchors & whole.keys():
        own, label = whole[a]
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (v, other) in whole.items() if i != a and len(v) == len(own))
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [(-s, i) for s, i, other in scores if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out |= {(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(near[:5], 1)}
    return out


def test_mined_negatives_equal_a_full_search(spark, monkeypatch):
    rng = random.Random(2)
    vector = lambda: [float(np.float32(rng.gauss(0, 0.3))) for _ in range(8)]
    rows = [(i, vector(), rng.randint(0, 3), "x") for i in range(500)]
    frequent = vector()
    rows[100:250] = [(i, frequent, i % 4, "x") for i in range(100, 250)]  # ties
    rows += [(600, None, 1, "x"), (610, vector(), None, "x"), (620, [float("nan")] * 8, 1, "x"), (630, [None, *vector()[1:]], 1, "x")]
    rows += [(640, [0.0] * 8, 1, "x"), (650, [0.5, 0.5], 1, "x"), (651, [0.5, 0.5], 1, "x"), (652, [0.4, 0.5], 2, "x"), (660, [], 1, "x"), (661, [], 2, "x"), (670, [math.inf] * 8, 1, "x")]
    anchors = {r[0] for r in rows if r[0] % 10 == 0}
    monkeypatch.setattr(hard_negatives, "AT_ONCE", (16, 100))
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    vectors = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert set(found) == expected(rows, anchors) and len(found) == len(set(found)) > 500


def test_no_vectors(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
