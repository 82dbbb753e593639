"""Recommendations, weight comparisons, phrase ratings and projections on small hand-worked tables."""

from __future__ import annotations

import random

from revlens.operators import filters, keyphrases
from revlens.plans import appraisal, cleaning, preferences

SCHEMA = ("reviewerID string, category string, asin string, overall double, verified boolean, vote string, "
          "image array<string>, reviewText string")


def table(spark, rows):
    # Reviews made up for the tests.
    return spark.createDataFrame([(*r, *[None] * (8 - len(r))) for r in rows], SCHEMA)


def test_recommendations_are_the_best_products_new_to_a_customer(spark):
    rows = [("u1", "office", "A", 5.0, True), ("u2", "office", "A", 5.0, True), ("u2", "office", "B", 4.0, True),
            ("u3", "office", "B", 4.0, True), ("u3", "office", "C", 1.0, True), ("u4", "office", "C", 1.0, True),
            ("u4", "office", "A", 5.0, False), (None, "office", "A", 5.0, True), ("u5", "office", "A", 5.0, False),
            ("u6", "movies", "M", 5.0, True)]
    got = preferences.customer_recommendations(table(spark, rows), ["office", "movies"], k=1, more_than=1)
    assert sorted((r.reviewerID, r["rank"], r.asin, r.weighted_avg, r.num_purchase) for r in got.collect()) == [
        ("u1", 1, "B", 4.0, 2), ("u2", 1, "C", 1.0, 2), ("u3", 1, "A", 5.0, 3), ("u4", 1, "B", 4.0, 2)]


def test_recommendations_match_brute_force(spark):
    pick = random.Random(5)
    rows = [(f"u{int(pick.paretovariate(0.6)) % 40}", pick.choice(["office", "movies"]),
             f"p{int(pick.paretovariate(0.7)) % 30}", float(pick.randint(1, 5)), pick.random() < 0.8) for _ in range(900)]
    by_product, by_customer = {}, {}
    for user, category, asin, stars, bought in rows:
        if bought:
            by_product.setdefault((category, asin), []).append(stars)
            by_customer.setdefault(user, []).append(category)
    expected = set()
    for user, own in by_customer.items():
        category = max(["office", "movies"], key=own.count)
        new = [(-round(sum(s) / len(s), 6), -len(s), asin) for (c, asin), s in by_product.items()
               if c == category and len(s) > 3 and not any(r[:3] == (user, c, asin) for r in rows)]
        expected |= {(user, i, x[2]) for i, x in enumerate(sorted(new)[:4], 1)}
    got = preferences.customer_recommendations(table(spark, rows), ["office", "movies"], k=4, more_than=3)
    assert {(r.reviewerID, r["rank"], r.asin) for r in got.collect()} == expected


def test_ranks_move_with_the_weights(spark):
    rows = [("u1", "office", "A", 5.0, True, "3", None), ("u2", "office", "A", 1.0, True, None, ["i"] * 9),
            ("u3", "office", "B", 3.0, True), ("u4", "office", "N", None, True), ("u5", "office", "B", 1.0, False)]
    got = appraisal.rating_weight_sensitivity(table(spark, rows), [(1, 1), (0, 0), (0, 1)])
    assert sorted((r.image_weight, r.vote_weight, r["rank"], r.asin, r.weighted_avg, r.rank_gain) for r in got.collect()) == [
        (0.0, 0.0, 1, "A", 3.0, 1), (0.0, 0.0, 2, "B", 3.0, -1), (0.0, 0.0, 3, "N", None, 0),
        (0.0, 1.0, 1, "A", 4.2, 1), (0.0, 1.0, 2, "B", 3.0, -1), (0.0, 1.0, 3, "N", None, 0),
        (1.0, 1.0, 1, "B", 3.0, 0), (1.0, 1.0, 2, "A", 30 / 14, 0), (1.0, 1.0, 3, "N", None, 0)]


def test_phrases_are_rated_once_per_review(spark):
    texts = [("Good pen. good pen!", 5.0), ("the good pen", 2.0), ("the", 1.0), ("model 7", 4.0), ("good pen", None), (None, 5.0)]
    rows = [("u", "office", "A", stars, None, None, None, text) for text, stars in texts]
    got = keyphrases.phrase_ratings(table(spark, rows), ["the"]).collect()
    assert [tuple(r) for r in got] == [("office", "good pen", 2, 1, 3.5, 3.0)]


def test_numbers_are_filled_and_columns_projected(spark):
    rows = [("u", "office", "A", None, None, " 12 "), (None, "office", "B", float("nan"), True, "1,234"),
            ("u", "office", "C", 4.0, True, None)]
    filled = filters.fill_numeric(table(spark, rows)).orderBy("asin").collect()
    assert [(r.reviewerID, r.overall, r.verified, r.vote) for r in filled] == [
        ("u", 0.0, None, " 12 "), (None, 0.0, True, "1,234"), ("u", 4.0, True, None)]
    cut = cleaning.rating_columns(table(spark, [rows[0], rows[1][:3] + (2.0, True, "1,234"), rows[2]]))
    assert cut.columns == ["category", "prod_id", "overall", "vote_value", "count"]
    assert sorted(map(tuple, cut.collect()), key=lambda r: r[1]) == [
        ("office", "A", None, 12, 1), ("office", "B", 2.0, None, 1), ("office", "C", 4.0, None, 1)]
