"""The test of recommendations on past purchases, by hand and against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from revlens.plans.preferences import recommendation_backtest

SCHEMA = ("reviewerID string, category string, asin string, overall double, verified boolean, unixReviewTime bigint, "
          "vote string, image array<string>")
DAY = 86400
CATEGORIES = ["office", "movies"]


def table(spark, rows):
    """Reviews made up for the test: (customer, category, asin, stars, verified, second)."""
    return spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)


def brute_force(rows, k, days, more_than):
    cut = (max(r[5] for r in rows if r[5] is not None) // DAY + 1 - days) * DAY
    past = [r for r in rows if r[5] is not None and r[5] < cut]
    known, owned, later = defaultdict(set), defaultdict(set), defaultdict(set)
    stars, own_categories = defaultdict(list), defaultdict(list)
    for user, category, asin, rating, verified, _ in past:
        known[user].add((category, asin))
        if verified:
            owned[user].add((category, asin))
            stars[category, asin].append(rating)
            own_categories[user].append(category)
    for user, category, asin, _, verified, second in rows:
        if verified and second is not None and second >= cut:
            later[user].add((category, asin))
    customers = [u for u in owned if u is not None and later[u] - known[u]]
    both = Counter(pair for u, own in owned.items() if u is not None for a, b in combinations(own, 2) for pair in ((a, b), (b, a)))
    buyers = Counter(p for u, own in owned.items() if u is not None for p in own)
    also = {p: sorted((-n, buyers[b], b) for (a, b), n in both.items() if a == p and n >= 2)[:10] for p in buyers}
    offers = defaultdict(dict)
    for u in customers:
        favourite = max(CATEGORIES, key=own_categories[u].count)
        best = sorted((-round(sum(s) / len(s), 6), -len(s), p[1], p) for p, s in stars.items()
                      if p[0] == favourite and len(s) > more_than and p not in known[u])
        offers["preferred_category"][u] = [x[-1] for x in best[:k]]
        weights = Counter()
        for p in owned[u]:
            for n, _, other in also[p]:
                weights[other] += n
        offers["also_bought"][u] = [p for _, p in sorted((n, p) for p, n in weights.items() if p not in known[u])[:k]]
        offers["most_purchased"][u] = [p for _, p in sorted((-len(s), p) for p, s in stars.items() if p not in known[u])[:k]]
    want = set()
    for method, lists in offers.items():
        hits = [len(later[u].intersection(own)) for u, own in lists.items()]
        want.add((method, len(customers), sum(map(len, lists.values())), sum(hits), sum(h > 0 for h in hits),
                  sum(h > 0 for h in hits) / len(customers)))
    return want


@pytest.mark.parametrize("seed", [1, 2])
def test_hit_rates_match_brute_force(spark, seed):
    pick = random.Random(seed)
    rows = [(pick.choice([None, *[f"u{int(pick.paretovariate(0.6)) % 50}"] * 20]), pick.choice(CATEGORIES),
             f"p{int(pick.paretovariate(0.5)) % 60}", float(pick.randint(1, 5)), pick.choice([None, False, *[True] * 6]),
             pick.choice([None, *[pick.randrange(200 * DAY)] * 30])) for _ in range(900)]
    got = recommendation_backtest(table(spark, rows), CATEGORIES, k=4, days=60, more_than=3).collect()
    want = brute_force(rows, 4, 60, 3)
    assert {tuple(r) for r in got} == want and len(got) == 3 and all(w[3] for w in want)


def test_the_cut_falls_between_two_days(spark):
    old, new = 10 * DAY - 1, 10 * DAY
    rows = [("a", "office", "A", 5.0, True, old), ("b", "office", "B", 5.0, True, old), ("b", "office", "B", 5.0, True, old),
            ("a", "office", "B", 5.0, True, new), ("b", "office", "B", 5.0, True, new), ("c", "office", "A", 5.0, True, new),
            ("d", "office", "A", 5.0, False, old), ("d", "office", "B", 5.0, True, new), (None, "office", "A", 1.0, False, 12 * DAY)]
    got = recommendation_backtest(table(spark, rows), CATEGORIES, days=3, more_than=0)
    assert {tuple(r) for r in got.collect()} == {
        ("preferred_category", 1, 1, 1, 1, 1.0), ("also_bought", 1, 0, 0, 0, 0.0), ("most_purchased", 1, 1, 1, 1, 1.0)}


def test_no_customers_give_no_rate(spark):
    rows = [("a", "office", "A", 5.0, True, 5)]
    for reviews in (table(spark, rows), table(spark, rows).limit(0)):
        got = {tuple(r) for r in recommendation_backtest(reviews, CATEGORIES).collect()}
        assert got == {(m, 0, 0, 0, 0, None) for m in ("preferred_category", "also_bought", "most_purchased")}
