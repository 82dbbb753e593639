"""Corpus reports, data-quality gates, approximate figures and table maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import keyphrases as kp
from revlens.operators import quality, sketches
from revlens.operators.latest import latest_versions
from revlens.operators.linked_reviewers import linked_reviewers
from revlens.operators.same_titles import same_product_titles
from revlens.plans import appraisal
from revlens.session import work_path
from revlens.sources import canonical, current_table, tables


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "reviews")


def review_corpus_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline corpus figures per category."""
    return quality.review_corpus_summary(_reviews(spark, data_dir))


def review_validation_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each data rule, per category."""
    return quality.review_validation_report(_reviews(spark, data_dir),
                                            tables.load(spark, data_dir, "products"))


def duplicate_product_listings_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids on several metadata rows and whether they disagree."""
    return quality.duplicate_product_listings(tables.load(spark, data_dir, "products"))


def brand_spelling_variants_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands written several ways within a category."""
    return quality.brand_spelling_variants(tables.load(spark, data_dir, "products"))


def category_rating_trend_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reviews, verified share and mean rating per category."""
    return quality.category_rating_trend(_reviews(spark, data_dir))


def crawl_lag_quantiles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl delay quantiles per category."""
    return sketches.crawl_lag_quantiles(_reviews(spark, data_dir))


def hot_reviewers_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts holding an outsized share of verified reviews."""
    return sketches.hot_reviewers(_reviews(spark, data_dir))


def approx_distinct_reviewers_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers with verified reviews per category."""
    return sketches.approx_distinct_reviewers(_reviews(spark, data_dir))


def approx_product_reach_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per product."""
    return sketches.approx_product_reach(_reviews(spark, data_dir))


def approx_purchase_quantiles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate purchase and rating quantiles per category."""
    return sketches.product_rating_quantiles(_reviews(spark, data_dir))


def hot_products_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least about 1% of verified reviews."""
    return sketches.hot_products(_reviews(spark, data_dir))


def stratified_review_sample_at(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                                seed: int = 17) -> DataFrame:
    """A reproducible sample of about a tenth of each category's verified reviews."""
    row = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return sketches.stratified_review_sample(_reviews(spark, data_dir), row, fraction, seed)


def approx_top_keyphrases_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heaviest alphabetic phrases per category, found with bounded memory."""
    stop = kp.stop_word_list(tables.load(spark, data_dir, "stop_words"))
    return sketches.approx_top_keyphrases(_reviews(spark, data_dir), stop)


def canonical_review_table_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical review table, written by category and reloaded."""
    path = work_path(spark, "canonical_reviews")
    canonical.write_canonical(canonical.canonical_reviews(_reviews(spark, data_dir)), path)
    return canonical.read_canonical(spark, path)


def review_upsert_latest_at(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the review table into a fresh current-version table in crawl-time batches."""
    reviews = _reviews(spark, data_dir)
    path = work_path(spark, "current_reviews")
    bounds = reviews.select(F.unix_seconds(F.min("crawled_at")).alias("lo"),
                            F.unix_seconds(F.max("crawled_at")).alias("hi")).first()
    if bounds["lo"] is None:
        return latest_versions(reviews)
    step = max(1, (bounds["hi"] - bounds["lo"]) // batches + 1)
    for b in range(batches):
        lo, hi = (F.timestamp_seconds(F.lit(bounds["lo"] + i * step)) for i in (b, b + 1))
        part = reviews.where((F.col("crawled_at") >= lo) & (F.col("crawled_at") < hi))
        current_table.merge_latest(spark, path, part, b)
    return current_table.ResultTable(path, ["reviewID"], "latest").read(spark)


def result_csv_round_trip_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engagement lists after a CSV round trip."""
    return appraisal.run_engagement_appraisal(
        spark, tables.table_path(data_dir, "reviews"), tables.table_path(data_dir, "products"),
        work_path(spark, "appraisal_lists"))


def same_product_listings_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different titles of a category that share four fifths of their words or more."""
    return same_product_titles(tables.load(spark, data_dir, "products"))


def linked_reviewers_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that reviewed three or more products within 30 days of each other."""
    return linked_reviewers(tables.load(spark, data_dir, "reviews"))
