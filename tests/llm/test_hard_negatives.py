"""Hard negatives against a search that scores every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import hard_negatives as hn


def brute(rows, anchors, k=5, least=80):
    known = {}
    for i, label, v in sorted((r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])),
                              key=lambda r: (r[0], r[1], [math.floor(256 * x) for x in r[2]])):
        known.setdefault(i, (label, [math.floor(256 * x) for x in v]))
    out = set()
    for a in filter(anchors, known):
        label, vector = known[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in known.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:k]:
            fits = [s for s in scores if s[2] != label and least * -p <= 100 * -s[0] <= 100 * -p][:k]
            out |= {(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("size, spread", [(3, 0.2), (20, 0.6), (70, 1.0)])
def test_same_as_scoring_every_pair(spark, monkeypatch, size, spread):
    monkeypatch.setattr(hn, "BLOCK", 150)
    pick = random.Random(size)
    centres = [[pick.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = [(i, pick.randrange(3), [c + pick.gauss(0, spread) for c in pick.choice(centres)]) for i in range(400)]
    # Ties, repeated rows, one id with two labels, rows to leave out, an all-zero vector and a label of its own.
    rows += [(1000 + i, i % 3, rows[5][2]) for i in range(12)] + rows[:3] + [(7, 2, rows[9][2])]
    rows += [(500, None, rows[1][2]), (501, 1, None), (502, 1, [None] * size), (503, 1, [math.nan] * size),
             (504, 1, [math.inf] * size), (None, 1, rows[1][2]), (510, 1, [0.0] * size), (520, 9, rows[2][2]), (530, 1, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, label int, embedding array<float>, id string")
    exact = [tuple(r) for r in table.select("vec_id", "label", "embedding").collect()]
    found = hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute(exact, lambda i: i % 10 == 0)


def test_bounds_hold_and_are_narrow():
    draw = np.random.default_rng(1)
    vectors = np.floor(256 * draw.standard_normal((300, 64)) / 8).astype(np.int64)
    rows = hn.Rows(np.arange(300), np.zeros(300), vectors, *hn.coded(vectors))
    low, high = hn.Asked(vectors[:50]).bounds(rows)
    exact = vectors[:50] @ vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    lengths = np.linalg.norm(vectors, axis=1)
    assert np.median((high - low) / lengths[:50, None] / lengths) < 0.4


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert hn.hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
