"""Record-level views of the raw tables: filters, filled defaults, weights, prices.

Each is a narrow projection or filter over one scan; Catalyst pushes the
predicates into the Parquet reader and prunes unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import columns as C
from revlens.operators import filters
from revlens.operators.dense_core import dense_core
from revlens.sources import tables

REVIEW_ROW = ["reviewID", "category", "asin", "overall", "reviewText"]
PRODUCT_ROW = ["asin", "category", "title", "brand", "price"]


def rating_columns(reviews: DataFrame) -> DataFrame:
    """Reviews cut to what a rating job needs: product, stars, votes as a number and a count of 1."""
    return filters.project_columns(reviews, {
        "category": "category", "prod_id": "asin", "overall": "overall",
        "vote_value": C.parse_int_text("vote"), "count": F.lit(1)})


def review_weights(reviews: DataFrame) -> DataFrame:
    """Per review: votes, images, words, and the engagement and text weights."""
    return reviews.select(
        "reviewID", "category", "asin",
        C.vote_count("vote").alias("votes"),
        C.image_count("image").alias("images"),
        C.word_count("reviewText").alias("words"),
        C.engagement_weight("image", "vote").alias("engagement_weight"),
        C.text_weight("reviewText", "image", "vote").alias("text_weight"))


def product_price_values(products: DataFrame) -> DataFrame:
    """Per product row, the parsed price (upper end of a range)."""
    return products.select("asin", "category", "price", C.parse_price("price").alias("price_num"))


def verified_reviews_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that are verified purchases."""
    reviews = tables.load(spark, data_dir, "reviews")
    return filters.verified_only(reviews).select(
        "reviewID", "category", "asin", "reviewerID", "overall", "verified", "vote", "image",
        "reviewText", "unixReviewTime", "crawled_at")


def positive_reviews_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews rated four stars or more."""
    return filters.positive_reviews(tables.load(spark, data_dir, "reviews")).select(*REVIEW_ROW)


def reviews_with_text_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that carry a text, even an empty one."""
    return filters.with_text(tables.load(spark, data_dir, "reviews")).select(*REVIEW_ROW)


def dollar_priced_products_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows whose price starts with '$'."""
    return filters.dollar_priced(tables.load(spark, data_dir, "products")).select(*PRODUCT_ROW)


def branded_products_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows with a non-empty brand."""
    return filters.branded(tables.load(spark, data_dir, "products")).select(*PRODUCT_ROW)


def review_defaults_filled_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with a missing rating as 0 and a missing vote as '0'."""
    reviews = tables.load(spark, data_dir, "reviews")
    return filters.fill_defaults(reviews.select("reviewID", "category", "asin", "overall", "vote"))


def review_weights_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review: votes, images, words and both weights."""
    return review_weights(tables.load(spark, data_dir, "reviews"))


def product_price_values_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product row: the parsed price."""
    return product_price_values(tables.load(spark, data_dir, "products"))


def numeric_nulls_filled_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with 0 for every missing number; texts, flags and lists keep their gaps."""
    return filters.fill_numeric(tables.load(spark, data_dir, "reviews"))


def review_projection_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews cut to the columns of a rating job."""
    return rating_columns(tables.load(spark, data_dir, "reviews"))


def dense_review_core_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of customers and products that keep at least five of each other."""
    return dense_core(tables.load(spark, data_dir, "reviews"))
