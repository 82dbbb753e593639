"""Customer preference on a hand-worked table."""

from __future__ import annotations

import pytest

from revlens.operators import preferences as prefs

CATEGORIES = ["office", "clothing", "movies", "home_garden"]
CELLS = {"U1": (2, 1, 0), "U2": (0, 2, 2), "U3": (1, 1, 1), "U4": (0, 0, 3)}


def reviews(spark):
    # Customers and reviews made up for the test.
    rows = []
    for user, counts in CELLS.items():
        for cat, n in zip(["office", "clothing", "movies"], counts):
            rows += [(user, cat, True)] * n
    rows += [("U1", "office", False), ("U9", "movies", None)]
    rows += [(None, "office", True), (None, "movies", True), (None, "movies", True)]
    return spark.createDataFrame(rows, "reviewerID string, category string, verified boolean")


def table(spark):
    return {(r["reviewerID"], r["most_often"]): r.asDict()
            for r in prefs.customer_category_preference(reviews(spark), CATEGORIES).collect()}


def test_counts_max_and_label(spark):
    t = table(spark)
    assert t[("U1", "office")]["max_value"] == 2
    assert t[("U2", "clothing")]["movies_count"] == 2
    assert t[("U3", "office")]["max_value"] == 1
    assert t[("U4", "movies")]["max_value"] == 3
    assert ("U9", "movies") not in t


def test_null_reviewers_stay_apart(spark):
    t = table(spark)
    assert t[(None, "office")]["office_count"] == 1
    assert t[(None, "office")]["movies_count"] == 0
    assert t[(None, "movies")]["movies_count"] == 2


def test_labels_strip_only_suffix(spark):
    matrix = prefs.customer_category_matrix(reviews(spark), CATEGORIES)
    labels = {r["reviewerID"]: (r["MAX"], r["most_often"]) for r in
              prefs.preferred_category_labels(matrix, CATEGORIES).collect() if r["reviewerID"]}
    assert labels["U2"] == ("clothing_count", "clothing")
    rows = [("Z", "home_garden", True)]
    only = spark.createDataFrame(rows, "reviewerID string, category string, verified boolean")
    m = prefs.customer_category_matrix(only, CATEGORIES)
    assert prefs.preferred_category_labels(m, CATEGORIES).collect()[0]["most_often"] == "home_garden"


def test_shares(spark):
    named = [r for r in prefs.customer_category_preference(reviews(spark), CATEGORIES).collect()]
    only_customers = spark.createDataFrame([r for r in named if r["reviewerID"]])
    shares = {r["category"]: (r["total"], r["share"]) for r in
              prefs.category_share(only_customers).collect()}
    assert shares["office"] == (3, pytest.approx(3 / 8))
    assert shares["clothing"] == (2, pytest.approx(2 / 8))
    assert shares["movies"] == (3, pytest.approx(3 / 8))
    first_two = prefs.category_share(prefs.first_customers(only_customers, 2))
    assert {r["category"]: r["share"] for r in first_two.collect()} == {"office": 0.5, "clothing": 0.5}
    assert prefs.category_share(prefs.first_customers(only_customers, 0)).count() == 0
