"""Streaming jobs on made-up arrival files: final results equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import preferences, ratings
from revlens.operators.latest import latest_versions
from revlens.streaming import jobs


def arrivals(spark):
    # Crawled reviews made up for the test: repeats, a late row, a re-crawl.
    t0 = dt.datetime(2021, 3, 1, 10, 15)
    rows = [
        ("v1", "office", "A", "U1", "n", 5.0, True, "3", ["i"], None, "great pen", "s", "t", 1614556800, t0),
        ("v1", "office", "A", "U1", "n", 5.0, True, "3", ["i"], None, "great pen", "s", "t", 1614556800, t0),
        ("v2", "office", "A", "U2", "n", 1.0, True, None, None, None, "bad ink", "s", "t", 1614556800,
         t0 + dt.timedelta(minutes=50)),
        ("v3", "movies", "B", None, "n", None, True, "1,234", [], None, None, "s", "t", 1500000000,
         t0 + dt.timedelta(hours=2)),
        ("v1", "office", "A", "U1", "n", 5.0, True, "7", ["i"], None, "great pen", "s", "t", 1614556800,
         t0 + dt.timedelta(hours=3)),
        ("v4", "movies", "B", "U3", "n", 4.0, False, None, None, None, "fine", "s", "t", 1614643200,
         t0 + dt.timedelta(hours=5)),
    ]
    return spark.createDataFrame(rows, schemas.REVIEWS)


def land(spark, df, folder, first):
    """Append the first ``first`` rows as one file, then the rest as another."""
    rows = df.collect()
    spark.createDataFrame(rows[:first], schemas.REVIEWS).coalesce(1).write.mode("append").parquet(folder)
    spark.createDataFrame(rows[first:], schemas.REVIEWS).coalesce(1).write.mode("append").parquet(folder)


def run(spark, scratch, start, name, **kwargs):
    folder = os.path.join(scratch, "in")
    land(spark, arrivals(spark), folder, 3)
    result = os.path.join(scratch, name)
    ckpt = os.path.join(scratch, name + "_ckpt")
    start(jobs.review_stream(spark, folder, 1), result, ckpt, **kwargs).awaitTermination()
    # A restart with nothing new changes nothing.
    start(jobs.review_stream(spark, folder, 1), result, ckpt, **kwargs).awaitTermination()
    return result


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_product_rating_stream_equals_batch(spark, scratch):
    path = run(spark, scratch, jobs.start_product_rating, "product_rating")
    got = jobs.read_result(spark, "product_rating", path,
                           ["category", "asin", "weighted_avg", "num_purchase"])
    assert rows(got) == rows(ratings.product_engagement_rating(arrivals(spark)))


def test_customer_counts_stream_equals_batch(spark, scratch):
    path = run(spark, scratch, jobs.start_customer_category_counts, "customer_category_counts")
    got = jobs.read_result(spark, "customer_category_counts", path,
                           ["reviewerID", "category", "reviews"])
    assert rows(got) == rows(preferences.customer_category_counts(arrivals(spark)))


def test_daily_activity_counts_late_rows_in_their_day(spark, scratch):
    path = run(spark, scratch, jobs.start_daily_activity, "daily_activity")
    got = {(r["category"], str(r["day"])): (r["reviews"], r["verified"], r["mean_overall"]) for r in
           jobs.read_result(spark, "daily_activity", path,
                            ["category", "day", "reviews", "verified", "mean_overall"]).collect()}
    assert got[("office", "2021-03-01")] == (4, 4, 4.0)
    assert got[("movies", "2017-07-14")] == (1, 1, None)
    assert got[("movies", "2021-03-02")] == (1, 0, 4.0)


def test_crawl_volume_hours(spark, scratch):
    path = run(spark, scratch, jobs.start_crawl_volume, "crawl_volume")
    got = {r["window_start"].hour: (r["rows"], r["late_rows"]) for r in
           jobs.read_result(spark, "crawl_volume", path,
                            ["category", "window_start", "rows", "late_rows"]).collect()}
    assert got == {10: (2, 0), 11: (1, 0), 12: (1, 1), 13: (1, 0), 15: (1, 0)}


def test_latest_reviews_stream_equals_batch(spark, scratch):
    path = run(spark, scratch, jobs.start_latest_reviews, "latest_reviews")
    cols = ["reviewID", "category", "asin", "reviewerID", "overall", "verified", "vote",
            "crawled_at", "versions"]
    got = jobs.read_result(spark, "latest_reviews", path, cols)
    assert rows(got) == rows(latest_versions(arrivals(spark)).select(*cols))
    assert {r["reviewID"]: r["vote"] for r in got.collect()}["v1"] == "7"


def test_dedupe_passes_each_distinct_row_once(spark, scratch):
    folder = os.path.join(scratch, "in")
    land(spark, arrivals(spark), folder, 1)
    sink = os.path.join(scratch, "dedupe")
    ckpt = os.path.join(scratch, "dedupe_ckpt")
    jobs.start_review_dedupe(jobs.review_stream(spark, folder, 1), sink, ckpt).awaitTermination()
    jobs.start_review_dedupe(jobs.review_stream(spark, folder, 1), sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink).select("reviewID", "vote").collect()
    assert Counter(map(tuple, got)) == Counter(
        {("v1", "3"): 1, ("v2", None): 1, ("v3", "1,234"): 1, ("v1", "7"): 1, ("v4", None): 1})


def test_crawls_far_out_of_order_still_count(spark, scratch):
    folder = os.path.join(scratch, "in")
    land(spark, arrivals(spark), folder, 3)
    result, ckpt = os.path.join(scratch, "volume"), os.path.join(scratch, "volume_ckpt")
    jobs.start_crawl_volume(jobs.review_stream(spark, folder, 1), result, ckpt).awaitTermination()
    # The latest crawl was at 15:15; this one, made up like the others, is from ten hours before.
    early = arrivals(spark).limit(1).withColumn("crawled_at", F.lit(dt.datetime(2021, 3, 1, 5, 15)))
    early.write.mode("append").parquet(folder)
    jobs.start_crawl_volume(jobs.review_stream(spark, folder, 1), result, ckpt).awaitTermination()
    got = {r["window_start"].hour: r["rows"] for r in
           jobs.read_result(spark, "crawl_volume", result, ["window_start", "rows"]).collect()}
    assert got == {5: 1, 10: 2, 11: 1, 12: 1, 13: 1, 15: 1}


def test_closed_hours_are_appended_once(spark, scratch):
    folder = os.path.join(scratch, "in")
    land(spark, arrivals(spark), folder, 3)
    closed, ckpt = os.path.join(scratch, "closed"), os.path.join(scratch, "closed_ckpt")

    def run_job():
        jobs.start_closed_crawl_hours(jobs.review_stream(spark, folder, 1), closed, ckpt,
                                      delay="1 hour").awaitTermination()
        return sorted((r["window_start"].hour, r["rows"], r["late_rows"])
                      for r in jobs.read_closed_hours(spark, closed).collect())

    # The latest crawl is at 15:15, so with a one-hour delay every hour ending
    # by 14:15 is closed: 10, 11, 12 and 13 o'clock.
    expected = [(10, 2, 0), (11, 1, 0), (12, 1, 1), (13, 1, 0)]
    assert run_job() == expected
    # Without its last commit, the job replays that batch.
    commits = os.path.join(ckpt, "commits")
    last = max((x for x in os.listdir(commits) if x.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    assert run_job() == expected


def test_rating_drops_are_reported_once(spark, scratch):
    # Ratings made up for the test: product A falls on day 120, B a little, C without enough earlier ratings.
    start = dt.datetime(2021, 1, 1, 23, 59)
    days = ([("A", d, 5.0) for d in range(5)] + [("A", 118, 3.0)] * 2 + [("A", 119, 3.0)] * 2 + [("A", 120, 5.0), ("A", 121, 1.0)]
            + [("B", d, 5.0) for d in range(5)] + [("B", 120, 4.5)] * 6 + [("C", 0, 5.0)] * 4 + [("C", 120, 1.0)] * 9)
    days = [*days[::2], *days[1::2]]  # out of order, over two files
    table = spark.createDataFrame([(None, "office", a, "U", "n", o, True, *[None] * 6, 0, start + dt.timedelta(days=d))
                                   for a, d, o in days] + [(None, "office", "A", "U", "n", 1.0, False, *[None] * 6, 0, start)],
                                  "reviewID string, category string, asin string, reviewerID string, reviewerName string, "
                                  "overall double, verified boolean, vote string, image array<string>, "
                                  "style struct<size:string,color:string,format:string>, reviewText string, summary string, "
                                  "reviewTime string, unixReviewTime bigint, crawled_at timestamp")
    folder, result = os.path.join(scratch, "in"), os.path.join(scratch, "drops")
    land(spark, table, folder, 15)
    for _ in range(2):
        jobs.start_rating_drops(jobs.review_stream(spark, folder, 1), result, f"{result}_ckpt").awaitTermination()
        assert [tuple(r) for r in jobs.read_rating_drops(spark, result).collect()] == [
            ("office", "A", dt.date(2021, 5, 1), 3.4, 5.0, 5, 5)]
