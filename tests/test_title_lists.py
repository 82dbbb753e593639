"""Ranked title lists, purchase shares and filled defaults, worked out by hand."""

from __future__ import annotations

from revlens.operators import filters
from revlens.plans import appraisal

TITLES = "category string, product_name string, num_purchases bigint, final_weighted_avg double"


def titles(spark):
    # Titles made up for the test, with ties and products without a name or rating.
    return spark.createDataFrame([
        ("office", "Pen", 7, 4.0), ("office", "Ink", 7, 4.5), ("office", None, 7, 4.5), ("office", "Pad", 9, None),
        ("office", "Clip", 2, 4.5), ("movies", "Film", 0, 1.0), (None, "Lost", 3, 2.0)], TITLES)


def ranked(lists, name):
    return {(r.category, r["rank"]): r.product_name for r in lists.where(lists.list == name).collect()}


def test_ties_go_by_title_and_missing_values_come_last(spark):
    lists = appraisal.title_lists(titles(spark), k_purchased=4, k_rated=5)
    assert ranked(lists, "most_purchased") == {
        ("office", 1): "Pad", ("office", 2): "Ink", ("office", 3): "Pen", ("office", 4): None,
        ("movies", 1): "Film", (None, 1): "Lost"}
    assert ranked(lists, "best_rated") == {
        ("office", 1): "Clip", ("office", 2): "Ink", ("office", 3): None, ("office", 4): "Pen", ("office", 5): "Pad",
        ("movies", 1): "Film", (None, 1): "Lost"}


def test_shares_cover_the_listed_titles_only(spark):
    lists = appraisal.title_lists(titles(spark), k_purchased=2)
    got = {(r.category, r["rank"]): (r.product_name, r.num_purchases, r.share)
           for r in appraisal.purchase_share(lists).collect()}
    assert got == {("office", 1): ("Pad", 9, 9 / 16), ("office", 2): ("Ink", 7, 7 / 16), ("movies", 1): ("Film", 0, None),
                   (None, 1): ("Lost", 3, 1.0)}


def test_only_missing_ratings_and_votes_are_filled(spark):
    rows = [("A", None, None), ("B", 2.0, ""), (None, 5.0, "1,234")]
    table = spark.createDataFrame(rows, "asin string, overall double, vote string")
    assert [tuple(r) for r in filters.fill_defaults(table).collect()] == [("A", 0.0, "0"), ("B", 2.0, ""), (None, 5.0, "1,234")]
    assert filters.fill_defaults(table, {"asin": "?"}).collect()[2].asin == "?"
