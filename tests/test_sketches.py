"""Approximate figures against exact counts and their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.operators import filters, ratings, sketches
from revlens.sources import tables

def test_distinct_estimates_within_bounds(spark):
    rows = [("big", f"U{i % 30000}", True) for i in range(60000)]
    rows += [("small", f"U{i % 700}", True) for i in range(2000)] + [("small", None, True)]
    df = spark.createDataFrame(rows, "category string, reviewerID string, verified boolean")
    got = {r["category"]: r["reviewers_est"] for r in sketches.approx_distinct_reviewers(df).collect()}
    assert got["small"] == 700.0
    assert abs(got["big"] - 30000) <= 0.05 * 30000

def test_reach_exact_when_small(spark, sf001):
    reviews = tables.load(spark, sf001, "reviews")
    exact = {(r[0], r[1]): r[2] for r in reviews.groupBy("category", "asin").agg(
        F.count_distinct("reviewerID")).collect()}
    for r in sketches.approx_product_reach(reviews).collect():
        want = exact[(r["category"], r["asin"])]
        assert r["reach_est"] == want if want < 100 else abs(r["reach_est"] - want) <= 0.05 * want

def test_quantiles_rank_error(spark, sf001):
    rated = ratings.product_engagement_rating(tables.load(spark, sf001, "reviews"))
    out = {r["category"]: r for r in sketches.approx_purchase_quantiles(rated).collect()}
    for cat, row in out.items():
        values = sorted(r[0] for r in rated.where(F.col("category") == cat).select("num_purchase").collect())
        n = len(values)
        assert row["products"] == n
        for q, col in [(0.5, "purchases_q50"), (0.9, "purchases_q90"), (0.99, "purchases_q99")]:
            v = row[col]
            lo = sum(x < v for x in values) + 1
            hi = sum(x <= v for x in values)
            slack = max(1, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack

def test_hot_products_bounds(spark, sf001):
    reviews = tables.load(spark, sf001, "reviews")
    verified = filters.verified_only(reviews)
    total = verified.count()
    shares = {(r[0], r[1]): r[2] / total for r in verified.groupBy("category", "asin").count().collect()}
    got = {(r["category"], r["asin"]): r["share_est"] for r in sketches.hot_products(reviews).collect()}
    assert all(k in got for k, v in shares.items() if v >= 0.01)
    assert all(shares[k] >= 0.009 and abs(v - shares[k]) <= 0.001 for k, v in got.items())

def test_sample_is_reproducible_and_near_fraction(spark):
    rows = [("c1" if i % 3 else "c2", f"R{i}", True) for i in range(60000)]
    df = spark.createDataFrame(rows, "category string, reviewID string, verified boolean")
    df = df.withColumn("asin", F.lit("A")).withColumn("reviewerID", F.lit("U")) \
        .withColumn("overall", F.lit(5.0)).withColumn("crawled_at", F.current_timestamp())
    a = sketches.stratified_review_sample(df, [F.col("reviewID")], 0.1, seed=3)
    b = sketches.stratified_review_sample(df.repartition(7), [F.col("reviewID")], 0.1, seed=3)
    ids_a = sorted(r["reviewID"] for r in a.collect())
    assert ids_a == sorted(r["reviewID"] for r in b.collect())
    for cat, n in [("c1", 40000), ("c2", 20000)]:
        k = a.where(F.col("category") == cat).count()
        assert abs(k - 0.1 * n) <= 4 * (n * 0.1) ** 0.5

def test_top_keyphrases_are_heavy(spark, sf001):
    from revlens.operators import keyphrases as kp
    reviews = tables.load(spark, sf001, "reviews")
    stop = kp.stop_word_list(tables.load(spark, sf001, "stop_words"))
    approx = sketches.approx_top_keyphrases(reviews, stop, k=20)
    exact = kp.top_keywords(kp.alphabetic_weights(kp.positive_review_keyphrases(reviews, stop)), 20)
    got = {(r["category"], r["text"]) for r in approx.collect()}
    want = {(r["category"], r["text"]) for r in exact.collect()}
    assert len(got & want) >= 0.9 * len(want)


def test_crawl_lag_quantiles_rank_error(spark, sf001):
    reviews = tables.load(spark, sf001, "reviews")
    out = {r["category"]: r for r in sketches.crawl_lag_quantiles(reviews).collect()}
    lag = (F.unix_seconds("crawled_at") - F.col("unixReviewTime")) / 86400.0
    for cat, row in out.items():
        values = sorted(r[0] for r in reviews.where(F.col("category") == cat).select(lag).collect())
        n = len(values)
        assert row["rows"] == n and row["max_lag_days"] == values[-1]
        assert row["late_rows"] == sum(v > 90 for v in values)
        for q, col in [(0.5, "lag_days_q50"), (0.9, "lag_days_q90"), (0.99, "lag_days_q99")]:
            v = row[col]
            lo = sum(x < v for x in values) + 1
            hi = sum(x <= v for x in values)
            assert lo - max(1, 0.01 * n) <= q * n <= hi + max(1, 0.01 * n)
