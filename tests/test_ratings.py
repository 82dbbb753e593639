"""Ratings, titles and product filters on small hand-worked tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.functions import columns as C
from revlens.operators import filters, prediction, ratings
from revlens.plans import appraisal

REVIEW_SCHEMA = ("reviewerID string, asin string, overall double, verified boolean, vote string, "
                 "image array<string>, reviewText string, category string")
PRODUCT_SCHEMA = "asin string, title string, price string, brand string, category string"


def reviews(spark):
    # Reviews made up for the test, with the usual damage.
    rows = [
        ("U1", "A", 5.0, True, "3", ["i1", "i2"], "great pen"),
        ("U2", "A", 1.0, True, None, None, "bad  ink"),
        ("U3", "A", 1.0, False, "50", None, "fake"),
        ("U1", "B", 4.0, True, "1,234", [], "ok"),
        ("U2", "B", 2.0, True, "2", None, ""),
        ("U3", "C", None, True, None, None, "no stars"),
        (None, "C", 4.0, True, None, None, None),
        ("U4", "D", 3.0, True, "1", None, None),
        ("U4", "E", 5.0, None, None, None, "x"),
        ("U5", "Z", 5.0, True, None, None, "orphan"),
    ]
    return spark.createDataFrame([(*r, "office") for r in rows], REVIEW_SCHEMA)


def products(spark):
    # Product listings made up for the test.
    rows = [
        ("A", "Pen", "$12.99", "Acme"), ("A", "Pen", "$12.99", "Acme"),
        ("B", "Pen", "$5.00 - $9.50", "Bolt"), ("C", None, "$1,299.00", "Bolt"),
        ("D", "Pad", "$3.00", "Acme"), ("E", "Ink", None, "Acme"),
        ("F", "Clip", "$1.00", ""), ("G", "Tape", ".a-box{margin:0}", None),
    ]
    return spark.createDataFrame([(*r, "office") for r in rows], PRODUCT_SCHEMA)


def by_asin(df, cols):
    return {r["asin"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_engagement_rating(spark):
    got = by_asin(ratings.product_engagement_rating(reviews(spark)), ["weighted_avg", "num_purchase"])
    assert got["A"] == (pytest.approx(31 / 7), 2)
    assert got["B"] == (2.5, 2)
    assert got["C"] == (2.0, 2)
    assert got["D"] == (3.0, 1)
    assert got["Z"] == (5.0, 1)
    assert "E" not in got


def test_text_weighted_rating(spark):
    got = by_asin(ratings.product_text_weighted_rating(reviews(spark)), ["weighted_avg", "num_purchase"])
    assert got["A"] == (3.8, 2)
    assert got["B"] == (2.0, 2)
    assert got["C"] == (-4.0, 1)
    assert got["D"] == (None, 1)
    assert got["Z"] == (5.0, 1)


def test_titles_and_threshold(spark):
    titled = ratings.attach_titles(ratings.product_engagement_rating(reviews(spark)), products(spark))
    per_title = {r["product_name"]: (r["num_purchases"], r["final_weighted_avg"])
                 for r in ratings.by_title(titled).collect()}
    assert per_title["Pen"] == (2, pytest.approx(31 / 7))
    assert per_title["Pad"] == (1, 3.0)
    assert per_title[None] == (2, 2.0)
    assert "Z" not in {r["asin"] for r in titled.collect()}
    one = appraisal.engagement_titles(reviews(spark), products(spark), more_than=1)
    assert {r["product_name"] for r in one.collect()} == {"Pen", None}
    assert appraisal.engagement_titles(reviews(spark), products(spark), more_than=2).count() == 0


def test_product_filters_and_price(spark):
    kept = filters.branded(filters.dollar_priced(products(spark)))
    assert sorted(r["asin"] for r in kept.collect()) == ["A", "A", "B", "C", "D"]
    prices = {r["asin"]: r["p"] for r in
              products(spark).select("asin", C.parse_price("price").alias("p")).collect()}
    assert prices["A"] == 12.99 and prices["B"] == 9.5 and prices["D"] == 3.0
    assert prices["C"] is None and prices["G"] is None and prices["E"] is None


def test_brand_mean_counts_duplicates(spark):
    joined = prediction.product_feature_join(reviews(spark), products(spark))
    means = {r["brand"]: (r["mean_purchase"], r["rows"]) for r in
             prediction.brand_mean_purchases(joined).collect()}
    assert means["Acme"] == (pytest.approx(5 / 3), 3)
    assert means["Bolt"] == (2.0, 2)
    rows = prediction.purchase_feature_rows(joined).collect()
    assert sorted(r["asin"] for r in rows) == ["A", "B", "D"]


def test_vote_and_word_rules(spark):
    df = spark.createDataFrame(
        [(" 7 ",), ("1,234",), ("3.7",), (None,), ("+2",), ("99999999999",)], "vote string")
    got = [r[0] for r in df.select(C.vote_count("vote")).collect()]
    assert got == [7, 0, 0, 0, 2, 0]
    texts = spark.createDataFrame([("a b",), ("",), ("a  b",), (None,)], "t string")
    assert [r[0] for r in texts.select(C.word_count("t")).collect()] == [2, 1, 3, -1]


def test_salted_join_keeps_every_row(spark):
    rows = [("office", "HOT", f"U{i}") for i in range(500)] + [("office", f"P{i}", "U") for i in range(50)]
    big = spark.createDataFrame(rows, "category string, asin string, reviewerID string")
    counts = big.groupBy("category", "asin").agg(F.count(F.lit(1)).alias("rows"))
    small = counts.select("category", "asin", F.col("rows").alias("n"))
    from revlens.operators.joins import salted_join
    out = salted_join(big, small, ["category", "asin"], counts, hot_share=0.1, rows_per_salt=50)
    assert out.count() == 550
    assert {r["n"] for r in out.where("asin = 'HOT'").collect()} == {500}
