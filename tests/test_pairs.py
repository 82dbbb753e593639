"""Jobs on pairs of customers and products: also bought, adjusted ratings and the dense core, against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from revlens.operators import also_bought, pairs
from revlens.operators.adjusted_rating import adjusted_ratings
from revlens.operators.dense_core import dense_core

SCHEMA = "reviewerID string, category string, asin string, overall double, verified boolean"


def random_reviews(seed, n=900):
    """Reviews made up for the test: a few accounts and products hold many of them."""
    pick = random.Random(seed)
    return [(pick.choice([None, *[f"u{int(pick.paretovariate(0.6)) % 60}"] * 30]), pick.choice(["office", "movies"]),
             f"p{int(pick.paretovariate(0.7)) % 40}", pick.choice([None, 1.0, 3.0, 4.0, 5.0, 5.0]),
             pick.choice([None, False, *[True] * 8])) for _ in range(n)]


@pytest.mark.parametrize("block", [3, 1000])
def test_all_pairs_of_large_and_small_keys(spark, block):
    rows = [("a", i, i % 3) for i in range(50)] + [("b", 1, 0), ("b", 2, 0), ("c", 1, 0)]
    table = spark.createDataFrame(rows, "k string, n int, x int")
    found = pairs.pairs_within(table, ["k"], "n", block=block).select("k", "a_n", "b_n", "a_x", "b_x").collect()
    assert Counter(map(tuple, found)) == Counter(
        (a[0], a[1], b[1], a[2], b[2]) for a, b in combinations(rows, 2) if a[0] == b[0])


def test_also_bought_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK", 4)
    rows = random_reviews(1) + [("big", "office", f"p{i}", 5.0, True) for i in range(300)] + [
        ("second", "office", f"p{i}", 5.0, True) for i in range(0, 300, 2)]
    baskets = defaultdict(set)
    for user, category, asin, _, verified in rows:
        if user and verified:
            baskets[user].add((category, asin))
    buyers = Counter(p for own in baskets.values() for p in own)
    both = Counter(pair for own in baskets.values() for a, b in combinations(own, 2) for pair in ((a, b), (b, a)))
    want = set()
    for product in buyers:
        others = sorted((-n, buyers[b], b) for (a, b), n in both.items() if a == product and n >= 2)[:10]
        want |= {(*product, rank, *b, -n, count) for rank, (n, count, b) in enumerate(others, 1)}
    got = also_bought.also_bought(also_bought.purchases(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def exact_ratings(rows, penalty):
    """The minimum from one dense system of equations per category."""
    out = {}
    for category in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == category and r[0] is not None and r[3] is not None and r[4]]
        products, users = sorted({r[2] for r in own}), sorted({r[0] for r in own})
        a = np.zeros((len(own), len(products) + len(users)))
        for i, r in enumerate(own):
            a[i, products.index(r[2])] = a[i, len(products) + users.index(r[0])] = 1
        stars = np.array([r[3] for r in own])
        offsets = np.linalg.solve(a.T @ a + penalty * np.eye(a.shape[1]), a.T @ (stars - stars.mean()))
        for j, p in enumerate(products):
            out[category, p] = (stars.mean() + offsets[j], stars[a[:, j] > 0].mean(), int(a[:, j].sum()))
    return out


@pytest.mark.parametrize("penalty", [5.0, 0.5])
def test_adjusted_ratings_match_a_direct_solution(spark, penalty):
    rows = random_reviews(2) + [("mild", "office", "p1", 5.0, True)] * 40
    want = exact_ratings(rows, penalty)
    got = adjusted_ratings(spark.createDataFrame(rows, SCHEMA), penalty).collect()
    assert len(got) == len(want)
    for r in got:
        adjusted, plain, n = want[r.category, r.asin]
        assert r.adjusted_rating == pytest.approx(adjusted, rel=1e-3) and r.plain_rating == pytest.approx(plain)
        assert r.reviews == n


def test_equal_ratings_stay_and_no_ratings_give_no_rows(spark):
    rows = [("u1", "office", "A", 4.0, True), ("u2", "office", "A", 4.0, True), ("u2", "office", "B", 4.0, True)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert {(r.asin, r.adjusted_rating) for r in adjusted_ratings(table).collect()} == {("A", 4.0), ("B", 4.0)}
    assert adjusted_ratings(table.limit(0)).count() == 0


@pytest.mark.parametrize("k", [1, 3, 5])
def test_dense_core_matches_peeling_one_row_at_a_time(spark, k):
    rows = random_reviews(3, 500)
    core = [r for r in rows if r[0] is not None]
    while True:
        products, users = Counter(r[1:3] for r in core), Counter((r[1], r[0]) for r in core)
        weak = next((r for r in core if products[r[1:3]] < k or users[r[1], r[0]] < k), None)
        if weak is None:
            break
        core.remove(weak)
    got = dense_core(spark.createDataFrame(rows, SCHEMA), k)
    assert got.columns == SCHEMA.replace(",", "").split()[::2]
    assert Counter(map(tuple, got.collect())) == Counter(core) and (core or k == 5)
