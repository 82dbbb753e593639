"""Products whose recent ratings fell well below their earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators import filters

PRODUCT = ["category", "asin"]


def daily_ratings(reviews: DataFrame) -> DataFrame:
    """Sum and number of verified ratings per product and UTC day of crawling; also for streams."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("crawled_at") / 86400).cast("int"))
    return (filters.verified_only(reviews).where(F.col("overall").isNotNull())
            .groupBy(*PRODUCT, day.alias("day")).agg(F.sum("overall").alias("stars"), F.count(F.lit(1)).alias("ratings")))


def rating_drops(daily: DataFrame, days: int = 90, min_ratings: int = 5, drop: float = 1.0) -> DataFrame:
    """One row per product with a drop, for its first such day, from a table like ``daily_ratings``.

    A day's recent ratings are those of the last ``days`` days, this one
    included; earlier ones are all before. It is a drop if both have at least
    ``min_ratings`` and the mean fell by ``drop`` or more. A product has one row
    for each day with ratings, which bounds what a task sorts.
    """
    sums = ["stars", "ratings"]
    by_day = Window.partitionBy(*PRODUCT).orderBy(F.unix_date("day"))
    recent = by_day.rangeBetween(1 - days, Window.currentRow)
    earlier = by_day.rangeBetween(Window.unboundedPreceding, -days)
    means = daily.select(*PRODUCT, "day", *[F.sum(c).over(w).alias(f"{name}_{c}") for c in sums
                                            for name, w in (("recent", recent), ("earlier", earlier))])
    means = means.where((F.col("recent_ratings") >= min_ratings) & (F.col("earlier_ratings") >= min_ratings)).select(
        *PRODUCT, "day", (F.col("recent_stars") / F.col("recent_ratings")).alias("recent_mean"),
        (F.col("earlier_stars") / F.col("earlier_ratings")).alias("earlier_mean"), "recent_ratings", "earlier_ratings")
    fallen = means.where(F.round(F.col("earlier_mean") - F.col("recent_mean"), 6) >= drop)
    first = F.min(F.struct("day", "recent_mean", "earlier_mean", "recent_ratings", "earlier_ratings"))
    return fallen.groupBy(*PRODUCT).agg(first.alias("first")).select(*PRODUCT, "first.*")
