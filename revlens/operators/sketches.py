"""Approximate aggregates that stay cheap at full corpus size.

* Distinct counts use theta sketches: exact while a group holds fewer
  distinct values than the sketch's nominal entries, and within about 1% at
  ``lg_nom_entries=14`` beyond that. Sketches merge map-side, so a customer
  or product with millions of rows costs one small sketch per task.
* Quantiles use ``percentile_approx`` (a bounded-memory quantile summary
  whose answers are values from the data).
* Heavy phrases are nominated with bounded memory (a frequent-items sketch
  and a per-task top-k of single scores); only the nominees are weighed
  exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators import filters, keyphrases, ratings, topk
from revlens.operators.joins import hot_keys
from revlens.session import materialize

QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_nom_entries: int = 14) -> F.Column:
    """Estimated number of distinct non-NULL values of ``col`` (exact when small)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_nom_entries)).cast("double")


def approx_distinct_reviewers(reviews: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Per category, the estimated number of distinct customers with verified reviews."""
    return (filters.verified_only(reviews).groupBy("category")
            .agg(approx_distinct("reviewerID", lg_nom_entries).alias("reviewers_est")))


def approx_product_reach(reviews: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Per product, the estimated number of distinct reviewers over all its reviews.

    At 2^14 nominal entries the relative standard error is about 0.8%, so a
    5% error bound holds with a wide margin; a product's sketch only grows
    that large once it has that many reviewers.
    """
    return reviews.groupBy("category", "asin").agg(
        approx_distinct("reviewerID", lg_nom_entries).alias("reach_est"))


def approx_purchase_quantiles(product_ratings: DataFrame,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: products, purchase quantiles (50, 90, 99%) and the median rating."""
    q = F.percentile_approx("num_purchase", [0.5, 0.9, 0.99], accuracy)
    return product_ratings.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), q.alias("_q"),
        F.percentile_approx("weighted_avg", 0.5, accuracy).alias("rating_q50"),
    ).select("category", "products",
             F.col("_q")[0].cast("bigint").alias("purchases_q50"),
             F.col("_q")[1].cast("bigint").alias("purchases_q90"),
             F.col("_q")[2].cast("bigint").alias("purchases_q99"),
             "rating_q50")


def crawl_lag_quantiles(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: how long after their review time rows arrive, in days.

    Rows, rows more than 90 days late, and the 50th, 90th and 99th
    percentile and maximum of the delay; this sizes the streaming watermark
    and the late-row threshold. Quantiles come from a bounded-memory summary
    and are values from the data.
    """
    lag = (F.unix_seconds("crawled_at") - F.col("unixReviewTime")) / F.lit(86400.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return reviews.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > 90).alias("late_rows"),
        q.alias("_q"), F.max(lag).alias("max_lag_days"),
    ).select("category", "rows", "late_rows",
             F.col("_q")[0].alias("lag_days_q50"), F.col("_q")[1].alias("lag_days_q90"),
             F.col("_q")[2].alias("lag_days_q99"), "max_lag_days")


def hot_products(reviews: DataFrame, min_share: float = 0.0095) -> DataFrame:
    """Products holding at least ``min_share`` of all verified review rows.

    Per-product counts are exact and cheap (one partial aggregate); the
    result has at most ``1 / min_share`` rows, so it can be broadcast to
    split skewed joins.
    """
    counts = filters.verified_only(reviews).groupBy("category", "asin").agg(
        F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return (hot_keys(counts, ["category", "asin"], hot_share=min_share)
            .select("category", "asin", (F.col("rows") / total).alias("share_est")))


def hot_reviewers(reviews: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Accounts (and the NULL-id group) holding at least ``min_share`` of verified reviews.

    These keys skew any job grouped or joined by customer; the result has at
    most ``1 / min_share`` rows.
    """
    counts = filters.verified_only(reviews).groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return (hot_keys(counts, ["reviewerID"], hot_share=min_share)
            .select("reviewerID", "rows", (F.col("rows") / total).alias("share")))


def stratified_review_sample(reviews: DataFrame, row: list[Column],
                             fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """About ``fraction`` of each category's verified reviews, each row kept independently.

    ``row`` tells rows apart, for example by file and place in it. A row is
    drawn by a hash of these and the seed, so the same input and seed give the
    same sample however the input is split into tasks.
    """
    million = 1_000_000
    drawn = F.pmod(F.xxhash64(F.lit(seed), *row), F.lit(million)) < int(fraction * million)
    return filters.verified_only(reviews).where(drawn).select(
        "reviewID", "category", "asin", "reviewerID", "overall", "crawled_at")


def approx_top_keyphrases(reviews: DataFrame, stop: list[str], k: int = 100,
                          candidates: int = 1000, tracked: int = 10_000,
                          scale: float = 10.0) -> DataFrame:
    """Per category, the ``k`` heaviest alphabetic phrases, found with bounded memory.

    A phrase is heavy because it is frequent or because single occurrences
    score high, so candidates come from two bounded nominations per
    category: a frequent-items sketch (``approx_top_k``, tracking at most
    ``tracked`` items) and the ``candidates`` highest-scoring occurrences
    (a top-k that Spark limits per task before the shuffle). Only the
    nominated phrases, at most ``2 * candidates`` per category, are weighed
    exactly, through a broadcast semi-join.
    """
    # Checkpointed once: both nominations and the weighing read the occurrences.
    phrases = materialize(filters.alphabetic_phrases(
        keyphrases.flatten_keyphrases(keyphrases.positive_review_keyphrases(reviews, stop))))
    frequent = (phrases.groupBy("category")
                .agg(F.expr(f"approx_top_k(text, {candidates}, {tracked})").alias("_top"))
                .select("category", F.inline("_top")).select("category", F.col("item").alias("text")))
    high = topk.top_k_per_group(phrases, ["category"], [F.col("score").desc(), F.col("text")],
                                candidates).select("category", "text")
    nominated = frequent.unionByName(high).distinct()
    weighed = (phrases.join(F.broadcast(nominated), ["category", "text"], "left_semi")
               .groupBy("category", "text")
               .agg(F.sum(F.col("score") * F.lit(scale)).alias("value"),
                    F.count(F.lit(1)).alias("occurrences")))
    return keyphrases.top_keywords(weighed, k).join(
        weighed.select("category", "text", "occurrences"), ["category", "text"]).select(
        "category", "rank", "text", "value", "occurrences")


def product_rating_quantiles(reviews: DataFrame) -> DataFrame:
    """Quantiles over the engagement ratings of every product."""
    return approx_purchase_quantiles(ratings.product_engagement_rating(reviews))
