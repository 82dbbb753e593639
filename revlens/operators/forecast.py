"""Forecasts of next year's purchases from what was known at a cut day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import columns as C
from revlens.operators import filters
from revlens.operators import prediction as pred
from revlens.session import saved

YEAR = 365
FEATURES = ["weighted_avg", "recent", "older"]
DAY_SECONDS = 86400


def as_of(reviews: DataFrame, cuts: list[int]) -> DataFrame:
    """Per product and cut day, its features from earlier purchases and the purchases of the year after.

    Cut days count from 1970. ``recent`` covers the year before the cut, ``older``
    all before that. A product shows from the first cut after its first purchase.
    All cuts are counted in one aggregate over the reviews.
    """
    time, weight = F.col("unixReviewTime"), C.engagement_weight("image", "vote")

    def within(first: int | None, end: int) -> Column:
        before = time < end * DAY_SECONDS
        return before if first is None else before & (time >= first * DAY_SECONDS)

    def known(cut: int) -> list[Column]:
        past = within(None, cut)
        rating = F.try_divide(F.sum(F.when(past, F.col("overall") * weight)), F.sum(F.when(past, weight)))
        return [F.coalesce(rating, F.lit(0.0)).alias("weighted_avg"),
                F.count_if(within(cut - YEAR, cut)).alias("recent"), F.count_if(within(None, cut - YEAR)).alias("older"),
                F.count_if(within(cut, cut + YEAR)).alias("label")]

    wide = filters.verified_only(reviews).groupBy("category", "asin").agg(
        *[F.struct(F.lit(cut).alias("cut"), *known(cut)).alias(f"cut_{cut}") for cut in cuts])
    return (wide.select("category", "asin", F.inline(F.array(*[f"cut_{cut}" for cut in cuts])))
            .where(F.col("recent") + F.col("older") > 0))


def next_year_purchases(reviews: DataFrame, reg_param: float = 0.5) -> DataFrame:
    """Per product, last year's forecast beside what was bought, and the forecast for the coming year.

    The last cut is the day after the latest review. The model of a cut day is a
    ridge regression per category, fitted on the products of the cut one year
    earlier, whose following year is known by then. Categories without any have
    no forecast.
    """
    latest = reviews.agg(F.max("unixReviewTime")).first()[0]
    end = 0 if latest is None else latest // DAY_SECONDS + 1
    rows = saved(as_of(reviews, [end - 2 * YEAR, end - YEAR, end]), "purchase-history")

    def model(cut: Column) -> Column:
        return F.struct("category", cut.alias("cut"))

    fits = pred.ridge_fit(rows.where(F.col("cut") < end).withColumn("model", model(F.col("cut") + YEAR)),
                          reg_param, "model", FEATURES, "label", varying_only=False)
    asked = rows.where(F.col("cut") > end - 2 * YEAR).withColumn("model", model(F.col("cut")))
    return pred.ridge_predict(asked, fits, "model", FEATURES, "forecast", "left").select(
        "category", "asin", F.date_from_unix_date("cut").alias("cut_day"), "recent",
        F.when(F.col("cut") < end, F.col("label")).alias("actual"), "forecast")
