"""Product recommendations: the best products that a customer has not reviewed yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import salted_join
from revlens.operators.topk import rank_all, top_k_per_group
from revlens.session import materialize


def best_unseen(reviews: DataFrame, customers: DataFrame, rated: DataFrame, k: int = 10) -> DataFrame:
    """Per customer, the ``k`` best of ``rated`` in their category that they never reviewed.

    ``customers`` holds one (reviewerID, category) per customer.
    """
    order = [F.round("weighted_avg", 6).desc_nulls_last(), F.col("num_purchase").desc(), F.col("asin").asc()]
    products = rated.select("category", "asin", "weighted_avg", "num_purchase")
    return first_unseen(reviews, customers, products, order, ["category"], k).select(
        "reviewerID", "category", "rank", "asin", "weighted_avg", "num_purchase")


def first_unseen(reviews: DataFrame, customers: DataFrame, products: DataFrame, order: list[Column],
                 within: list[str], k: int = 10) -> DataFrame:
    """Per customer, the first ``k`` of ``products`` under ``order`` that they never reviewed.

    ``within`` names the columns that a customer's row and a product must share;
    without any, all products stand in one list. Products are numbered in order.
    A customer who has reviewed n of them finds the first k others among the
    first k + n, so only those places are laid out: the work grows with
    customers and reviews, not with customers times products.
    """
    placed = materialize(rank_all(products, within, order, "place"))
    customers = materialize(customers.select("reviewerID", *within))
    reviewed = (reviews.select("reviewerID", "category", "asin").distinct()
                .join(customers, ["reviewerID", *within]))
    seen = materialize(salted_join(
        reviewed, placed.select("category", "asin", "place"), ["category", "asin"],
        placed.select("category", "asin", F.col("num_purchase").alias("rows"))).select("reviewerID", "place"))
    known = seen.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("known"))
    places = F.sequence(F.lit(1).cast("bigint"), F.lit(k) + F.coalesce("known", F.lit(0)))
    unseen = (customers.join(known, "reviewerID", "left")
              .select("reviewerID", *within, F.explode(places).alias("place"))
              .join(seen, ["reviewerID", "place"], "left_anti"))
    best = materialize(top_k_per_group(unseen, ["reviewerID"], [F.col("place")], k))
    uses = best.groupBy(*within, "place").agg(F.count(F.lit(1)).alias("rows"))
    return salted_join(best, placed, [*within, "place"], uses)
