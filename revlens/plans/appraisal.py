"""Product appraisal: the most-bought and best-rated titles of each category.

Two variants share the title roll-up and the top-k lists:

* engagement: verified reviews weighted by ``1 + images + votes``, keeping
  products with more than ``more_than`` purchases;
* text-weighted: verified reviews weighted by ``words + images + votes``,
  with no popularity threshold.

Plan shape: scan -> filter -> partial/final aggregate per product -> join
with product titles (broadcast or sort-merge, chosen by adaptive execution
from the runtime size) -> one aggregate per title -> a per-category top-k
that Spark limits per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import filters, ratings, topk
from revlens.operators.adjusted_rating import adjusted_ratings
from revlens.operators.rating_history import rating_history
from revlens.session import materialize, work_path
from revlens.sources import results, tables

MOST_PURCHASED = "most_purchased"
BEST_RATED = "best_rated"
#: (image weight, vote weight) pairs compared by default.
WEIGHT_PAIRS = [(1, 1), (0, 0), (1, 0), (0, 1)]
LIST_COLUMNS = ["category", "list", "rank", "product_name", "num_purchases", "final_weighted_avg"]


def purchased_order() -> list:
    return [F.col("num_purchases").desc_nulls_last(), F.col("product_name").asc_nulls_last()]


def rated_order() -> list:
    return [F.col("final_weighted_avg").desc_nulls_last(), F.col("product_name").asc_nulls_last()]


def title_lists(titles: DataFrame, k_purchased: int = 100, k_rated: int = 1000) -> DataFrame:
    """Both ranked lists from the per-title roll-up, tagged by ``list``."""
    most = topk.top_k_per_group(titles, ["category"], purchased_order(), k_purchased)
    best = topk.top_k_per_group(titles, ["category"], rated_order(), k_rated)
    return (most.withColumn("list", F.lit(MOST_PURCHASED)).select(*LIST_COLUMNS)
            .unionByName(best.withColumn("list", F.lit(BEST_RATED)).select(*LIST_COLUMNS)))


def popular_product_ratings(reviews: DataFrame, more_than: int = 100,
                            image_weight: int = 1, vote_weight: int = 1) -> DataFrame:
    """Engagement ratings of products with more than ``more_than`` purchases."""
    return filters.popular_products(
        ratings.product_engagement_rating(reviews, image_weight, vote_weight), more_than)


def engagement_titles(reviews: DataFrame, products: DataFrame, more_than: int = 100,
                      image_weight: int = 1, vote_weight: int = 1) -> DataFrame:
    """Per (category, title): max purchases and max engagement rating of popular products."""
    titled = ratings.attach_titles(
        popular_product_ratings(reviews, more_than, image_weight, vote_weight), products)
    return ratings.by_title(titled)


def engagement_appraisal(reviews: DataFrame, products: DataFrame, more_than: int = 100,
                         k_purchased: int = 100, k_rated: int = 1000,
                         image_weight: int = 1, vote_weight: int = 1) -> DataFrame:
    """Most-purchased and best-rated titles per category by engagement rating."""
    titles = engagement_titles(reviews, products, more_than, image_weight, vote_weight)
    return title_lists(titles, k_purchased, k_rated)


def text_weighted_titles(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per (category, title): max purchases and max text-weighted rating."""
    rated = ratings.product_text_weighted_rating(reviews)
    return ratings.by_title(ratings.attach_titles(rated, products))


def text_weighted_appraisal(reviews: DataFrame, products: DataFrame,
                            k_purchased: int = 100, k_rated: int = 1000) -> DataFrame:
    """Most-purchased and best-rated titles per category by text-weighted rating."""
    return title_lists(text_weighted_titles(reviews, products), k_purchased, k_rated)


def top_purchased_titles(reviews: DataFrame, products: DataFrame, more_than: int = 100,
                         k: int = 100) -> DataFrame:
    """The k titles per category with the most purchases, after the threshold."""
    titles = engagement_titles(reviews, products, more_than)
    top = topk.top_k_per_group(titles, ["category"], purchased_order(), k)
    return top.select("category", "rank", "product_name",
                      F.col("num_purchases").alias("Num_purchases"))


def top_rated_titles(reviews: DataFrame, products: DataFrame, more_than: int = 100,
                     k: int = 1000) -> DataFrame:
    """The recommendation list: the k best-rated titles per category, after the threshold."""
    titles = engagement_titles(reviews, products, more_than)
    top = topk.top_k_per_group(titles, ["category"], rated_order(), k)
    return top.select("category", "rank", "product_name", "final_weighted_avg")


def products_by_popularity(reviews: DataFrame) -> DataFrame:
    """Every product ranked by text-weighted purchase count within its category."""
    rated = ratings.product_text_weighted_rating(reviews)
    order = [F.col("num_purchase").desc(), F.col("asin").asc_nulls_last()]
    return topk.rank_all(rated, ["category"], order).select(
        "category", F.col("rank").cast("bigint").alias("rank"), "asin", "num_purchase",
        "weighted_avg")


def rating_weight_sensitivity(reviews: DataFrame, weights: list[tuple[float, float]] = WEIGHT_PAIRS) -> DataFrame:
    """Every product's rating and rank for each (image weight, vote weight).

    ``rank_gain`` is how many places a product gains over its rank with both
    weights at 1.
    """
    pairs = list(dict.fromkeys((float(i), float(v)) for i, v in weights))
    rated = ratings.ratings_by_weights(reviews, list(dict.fromkeys([(1.0, 1.0), *pairs])))
    order = [F.round("weighted_avg", 6).desc_nulls_last(), F.col("asin").asc()]
    ranked = materialize(topk.rank_all(rated, ["category", "image_weight", "vote_weight"], order))
    usual = (ranked.where((F.col("image_weight") == 1) & (F.col("vote_weight") == 1))
             .select("category", "asin", F.col("rank").alias("_usual")))
    asked = ranked if (1.0, 1.0) in pairs else ranked.where((F.col("image_weight") != 1) | (F.col("vote_weight") != 1))
    return asked.join(usual, ["category", "asin"]).select(
        "category", "asin", "image_weight", "vote_weight", "weighted_avg",
        F.col("rank").cast("bigint").alias("rank"), (F.col("_usual") - F.col("rank")).cast("bigint").alias("rank_gain"))


def write_lists(lists: DataFrame, output_path: str) -> None:
    """Save the lists as CSV with a header, replacing earlier output.

    Rows are hash-partitioned by (list, category) and sorted within each
    task, so a rerun writes the same rows in the same order.
    """
    ordered = (lists.repartition("list", "category")
               .sortWithinPartitions("list", "category", "rank"))
    results.write_csv(ordered, output_path)


def read_lists(spark: SparkSession, output_path: str) -> DataFrame:
    """Reload saved lists with their declared schema."""
    return results.read_result_csv(spark, output_path, schemas.APPRAISAL_LISTS)


def run_engagement_appraisal(spark: SparkSession, reviews_path: str, products_path: str,
                             output_path: str, fmt: str = "parquet", more_than: int = 100,
                             k_purchased: int = 100, k_rated: int = 1000,
                             category: str | None = None,
                             image_weight: int = 1, vote_weight: int = 1) -> DataFrame:
    """Job entry point: read reviews and products, write both lists as CSV, return them.

    ``category`` tags every row when the files hold one category's records.
    """
    reviews = tables.tag_category(tables.read_reviews(spark, reviews_path, fmt), category)
    products = tables.tag_category(tables.read_products(spark, products_path, fmt), category)
    lists = engagement_appraisal(reviews, products, more_than, k_purchased, k_rated,
                                 image_weight, vote_weight)
    write_lists(lists, output_path)
    return read_lists(spark, output_path)


def run_text_weighted_appraisal(spark: SparkSession, reviews_path: str, products_path: str,
                                output_path: str, fmt: str = "parquet",
                                k_purchased: int = 100, k_rated: int = 1000,
                                category: str | None = None) -> DataFrame:
    """Job entry point for the text-weighted lists; writes CSV and returns the lists.

    JSON Lines reviews are read with ``image`` taken as JSON text, so image
    lists held in strings still count. ``category`` tags every row when the
    files hold one category's records.
    """
    reviews = tables.tag_category(tables.read_reviews(spark, reviews_path, fmt), category)
    products = tables.tag_category(tables.read_products(spark, products_path, fmt), category)
    lists = text_weighted_appraisal(reviews, products, k_purchased, k_rated)
    write_lists(lists, output_path)
    return read_lists(spark, output_path)


def purchase_share(lists: DataFrame) -> DataFrame:
    """Each most-purchased title's share of its category list's purchases.

    The list holds at most k rows per category, so the per-category window
    is bounded by k.
    """
    most = lists.where(F.col("list") == MOST_PURCHASED)
    total = F.sum("num_purchases").over(Window.partitionBy("category"))
    return most.select("category", "rank", "product_name", "num_purchases",
                       F.try_divide(F.col("num_purchases"), total).alias("share"))


# Jobs over a folder holding one Parquet file per table.

def engagement_appraisal_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-bought and best-rated titles per category (engagement-weighted, over 100 purchases), saved as CSV and reloaded."""
    return run_engagement_appraisal(
        spark, tables.table_path(data_dir, "reviews"), tables.table_path(data_dir, "products"),
        work_path(spark, "engagement_appraisal"))


def text_weighted_appraisal_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-bought and best-rated titles per category (text-weighted, no threshold), saved as CSV and reloaded."""
    return run_text_weighted_appraisal(
        spark, tables.table_path(data_dir, "reviews"), tables.table_path(data_dir, "products"),
        work_path(spark, "text_weighted_appraisal"))


def product_engagement_rating_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement-weighted rating and purchase count of every product."""
    return ratings.product_engagement_rating(tables.load(spark, data_dir, "reviews"))


def product_text_weighted_rating_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-weighted rating and reviewer count of every product."""
    return ratings.product_text_weighted_rating(tables.load(spark, data_dir, "reviews"))


def popular_products_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than 100 purchases and their engagement rating."""
    return popular_product_ratings(tables.load(spark, data_dir, "reviews")).select(
        "category", "asin", "weighted_avg", "num_purchase")


def titled_product_ratings_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ratings with their titles; repeated pairs collapse."""
    reviews = tables.load(spark, data_dir, "reviews")
    products = tables.load(spark, data_dir, "products")
    return ratings.attach_titles(ratings.product_engagement_rating(reviews), products)


def title_purchases_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest purchase count per title."""
    return ratings.purchases_by_title(titled_product_ratings_at(spark, data_dir))


def title_ratings_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest engagement rating per title."""
    return ratings.rating_by_title(titled_product_ratings_at(spark, data_dir))


def reviews_with_product_rating_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every verified review with its product's text-weighted rating (skew-safe join)."""
    return ratings.reviews_with_product_rating(tables.load(spark, data_dir, "reviews"))


def top_purchased_titles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-purchased titles per category."""
    return top_purchased_titles(tables.load(spark, data_dir, "reviews"),
                                tables.load(spark, data_dir, "products"))


def top_rated_titles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 best-rated titles per category: the recommendation list."""
    return top_rated_titles(tables.load(spark, data_dir, "reviews"),
                            tables.load(spark, data_dir, "products"))


def products_by_popularity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product ranked by purchase count within its category."""
    return products_by_popularity(tables.load(spark, data_dir, "reviews"))


def product_purchase_share_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares within the saved most-purchased lists, reloaded from their CSV."""
    return purchase_share(engagement_appraisal_at(spark, data_dir))


def title_product_overlap_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles shared by several products and the spread of their purchases and ratings."""
    return ratings.title_product_overlap(titled_product_ratings_at(spark, data_dir))


def rating_weight_sensitivity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ratings and ranks with images and votes weighing 1 or 0."""
    return rating_weight_sensitivity(tables.load(spark, data_dir, "reviews"))


def customer_adjusted_rating_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ratings freed of their customers' general mildness."""
    return adjusted_ratings(tables.load(spark, data_dir, "reviews"))


def product_rating_history_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's rating and purchases as they stood at the end of each month."""
    return rating_history(tables.load(spark, data_dir, "reviews"))
