"""Per-product ratings and their title-level roll-ups.

Both ratings are weighted means computed in one hash aggregate with partial
(map-side) aggregation, so a product holding a tenth of all reviews costs one
partial sum per task instead of a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import columns as C
from revlens.operators import filters
from revlens.operators.joins import salted_join
from revlens.session import materialize

PRODUCT_KEYS = ["category", "asin"]


def engagement_rating(reviews: DataFrame, keys: list[str] = PRODUCT_KEYS,
                      image_weight: int = 1, vote_weight: int = 1,
                      with_rows: bool = False) -> DataFrame:
    """Per product: ``weighted_avg = sum(overall * w) / sum(w)``, ``num_purchase = count``.

    ``w = 1 + images + votes``. A NULL rating adds nothing to the top but its
    weight to the bottom; when every rating is NULL the mean is NULL. Apply
    ``verified_only`` first to count purchases.
    """
    w = C.engagement_weight("image", "vote", image_weight, vote_weight)
    aggs = [F.try_divide(F.sum(F.col("overall") * w), F.sum(w)).alias("weighted_avg"),
            F.count(F.lit(1)).alias("num_purchase")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return reviews.groupBy(*keys).agg(*aggs)


def text_weighted_rating(reviews: DataFrame, keys: list[str] = PRODUCT_KEYS,
                         with_rows: bool = False) -> DataFrame:
    """Per product, the rating weighted by words + images + votes.

    A NULL rating counts as 0; rows whose weight is NULL (unreadable vote)
    leave the mean; a zero or missing weight sum gives NULL. ``num_purchase``
    counts non-NULL reviewer ids.
    """
    o = F.coalesce(F.col("overall"), F.lit(0.0))
    w = C.text_weight("reviewText", "image", "vote")
    aggs = [F.try_divide(F.sum(o * w), F.sum(w)).alias("weighted_avg"),
            F.count("reviewerID").alias("num_purchase")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return reviews.groupBy(*keys).agg(*aggs)


def product_engagement_rating(reviews: DataFrame, image_weight: int = 1, vote_weight: int = 1) -> DataFrame:
    """Engagement rating and purchase count of every product over verified reviews."""
    return engagement_rating(filters.verified_only(reviews), image_weight=image_weight, vote_weight=vote_weight)


def ratings_by_weights(reviews: DataFrame, weights: list[tuple[float, float]]) -> DataFrame:
    """Each product's engagement rating under every (image weight, vote weight).

    A weighted mean is linear in both weights, so one aggregate of six sums
    serves any number of pairs.
    """
    images, votes = C.image_count("image"), C.vote_count("vote").cast("bigint")
    o = F.col("overall")
    sums = filters.verified_only(reviews).groupBy(*PRODUCT_KEYS).agg(
        F.sum(o).alias("_o"), F.sum(o * images).alias("_oi"), F.sum(o * votes).alias("_ov"),
        F.count(F.lit(1)).alias("_n"), F.sum(images).alias("_i"), F.sum(votes).alias("_v"))
    pairs = F.array(*[F.struct(F.lit(float(i)).alias("image_weight"), F.lit(float(v)).alias("vote_weight"))
                      for i, v in weights])
    i, v = F.col("image_weight"), F.col("vote_weight")
    return sums.select("*", F.inline(pairs)).select(
        *PRODUCT_KEYS, "image_weight", "vote_weight",
        F.try_divide(F.col("_o") + i * F.col("_oi") + v * F.col("_ov"),
                     F.col("_n") + i * F.col("_i") + v * F.col("_v")).alias("weighted_avg"))


def product_text_weighted_rating(reviews: DataFrame) -> DataFrame:
    """Text-weighted rating and purchase count of every product over verified reviews."""
    return text_weighted_rating(filters.verified_only(reviews))


def attach_titles(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join adding each product's title as ``product_name``; repeated pairs collapse.

    Products without metadata vanish; an asin listed under two titles gives
    two rows. The distinct runs on the join's partitioning, so it adds no
    shuffle.
    """
    titles = products.select(*PRODUCT_KEYS, F.col("title").alias("product_name"))
    return (ratings.join(titles, PRODUCT_KEYS, "inner")
            .select(*PRODUCT_KEYS, "product_name", "weighted_avg", "num_purchase")
            .distinct())


def by_title(titled: DataFrame) -> DataFrame:
    """Per (category, title): the largest purchase count and the highest rating.

    Both maxima come from one aggregate; they may come from different
    products. NULL titles form one group per category.
    """
    return titled.groupBy("category", "product_name").agg(
        F.max("num_purchase").alias("num_purchases"),
        F.max("weighted_avg").alias("final_weighted_avg"))


def purchases_by_title(titled: DataFrame) -> DataFrame:
    """Per title, the maximum (not the sum) purchase count as ``Num_purchases``."""
    return titled.groupBy("category", "product_name").agg(
        F.max("num_purchase").alias("Num_purchases"))


def rating_by_title(titled: DataFrame) -> DataFrame:
    """Per title, the highest rating as ``final_weighted_avg``."""
    return titled.groupBy("category", "product_name").agg(
        F.max("weighted_avg").alias("final_weighted_avg"))


def reviews_with_product_rating(reviews: DataFrame, hot_share: float = 0.0001) -> DataFrame:
    """Each verified review with a product id, carrying its product's text-weighted rating.

    The per-product result is joined back with ``salted_join``, so the reviews
    of a very popular product are spread over several tasks.
    """
    verified = filters.verified_only(reviews).where(F.col("asin").isNotNull())
    # One row per product, read by both sides of the salted join.
    ratings = materialize(text_weighted_rating(verified, with_rows=True))
    # Extra columns only widen the salt hash, so one product's rows spread evenly.
    big = verified.select("category", "reviewerID", "asin", "reviewID", "crawled_at")
    joined = salted_join(big, ratings.drop("rows"), PRODUCT_KEYS,
                         ratings.select(*PRODUCT_KEYS, "rows"), hot_share=hot_share)
    return joined.select("category", "reviewerID", "asin", "weighted_avg", "num_purchase")


def title_product_overlap(titled: DataFrame) -> DataFrame:
    """Titles shared by two or more products, with the spread of their figures.

    The title lists keep the largest purchase count and the highest rating
    among a title's products, which may come from different products; this
    shows how far apart those products are. NULL titles form one group.
    """
    return (titled.groupBy("category", "product_name").agg(
        F.count_distinct("asin").alias("products"),
        F.min("num_purchase").alias("min_purchases"),
        F.max("num_purchase").alias("max_purchases"),
        F.min("weighted_avg").alias("min_rating"),
        F.max("weighted_avg").alias("max_rating"))
        .where(F.col("products") >= 2))
