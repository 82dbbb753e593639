"""Properties: repartitioning changes nothing, shares sum to 1, splits are clean, means stay in range."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.operators import keyphrases as kp
from revlens.operators import prediction, preferences, ratings
from revlens.sources import tables

SCHEMA = ("reviewID string, category string, asin string, reviewerID string, overall double, "
          "verified boolean, vote string, image array<string>, reviewText string")

# Generated reviews, made up for the test.
review_rows = st.lists(st.tuples(
    st.sampled_from(["r1", "r2", None]),
    st.sampled_from(["office", "movies"]),
    st.sampled_from(["A", "B", "C"]),
    st.sampled_from(["U1", "U2", None]),
    st.sampled_from([1.0, 3.0, 5.0]),
    st.sampled_from([True, False, None]),
    st.sampled_from([None, "2", "1,234", " 7 ", "x"]),
    st.sampled_from([None, [], ["a"], ["a", "b"]]),
    st.sampled_from([None, "", "gel pen", "gel ink, the pen!", "Café crème"]),
), min_size=1, max_size=40)

FAST = settings(max_examples=15, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(rows=review_rows)
def test_rating_between_lowest_and_highest(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    rated = {(r["category"], r["asin"]): r["weighted_avg"]
             for r in ratings.product_engagement_rating(df).collect()}
    for (cat, asin), value in rated.items():
        stars = [r[4] for r in rows if r[1] == cat and r[2] == asin and r[5] is True]
        assert min(stars) - 1e-9 <= value <= max(stars) + 1e-9


@FAST
@given(rows=review_rows)
def test_results_do_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    spread = df.repartition(5)
    assert Counter(map(tuple, ratings.product_text_weighted_rating(df).collect())) == \
        Counter(map(tuple, ratings.product_text_weighted_rating(spread).collect()))

    def phrases(d):
        return Counter((r["reviewID"], str(r["key_words"])) for r in
                       kp.review_keyphrases(d, ["the"]).collect())
    assert phrases(df) == phrases(spread)


@FAST
@given(rows=review_rows)
def test_shares_sum_to_one(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    prefs = preferences.customer_category_preference(df, ["office", "movies"])
    shares = [r["share"] for r in preferences.category_share(prefs).collect()]
    if shares:
        assert abs(sum(shares) - 1.0) < 1e-9


def test_split_is_disjoint_and_complete(spark, sf001):
    rows = prediction.purchase_feature_rows(prediction.product_feature_join(
        tables.load(spark, sf001, "reviews"), tables.load(spark, sf001, "products")))
    sided = prediction.train_validation_split(rows)
    assert sided.count() == rows.count()
    both = sided.groupBy("asin").agg(F.count_distinct("side").alias("n")).where("n > 1")
    assert both.count() == 0
