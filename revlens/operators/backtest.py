"""A test on past purchases: which recommendations would have foretold what customers bought next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.also_bought import PRODUCT, also_bought
from revlens.operators.joins import salted_join
from revlens.operators.recommendations import first_unseen
from revlens.operators.topk import top_k_per_group
from revlens.session import saved

DAY_SECONDS = 86400


def cut_time(reviews: DataFrame, days: int) -> int:
    """The second at which the last ``days`` days begin, counted back from the end of the latest review's UTC day."""
    latest = reviews.agg(F.max("unixReviewTime")).first()[0]
    return 0 if latest is None else (latest // DAY_SECONDS + 1 - days) * DAY_SECONDS


def customer_history(reviews: DataFrame, cut: int) -> DataFrame:
    """Per customer and product: whether they knew and had bought it before ``cut``, and bought it since.

    Reviews without a customer or a time are left out.
    """
    before, bought = F.col("unixReviewTime") < cut, F.coalesce("verified", F.lit(False))
    return (reviews.where(F.col("reviewerID").isNotNull() & F.col("unixReviewTime").isNotNull())
            .groupBy("reviewerID", *PRODUCT)
            .agg(F.bool_or(before).alias("known"), F.bool_or(before & bought).alias("owned"),
                 F.bool_or(~before & bought).alias("bought_since")))


def returning_customers(history: DataFrame) -> DataFrame:
    """Customers who had bought before the cut and bought something new to them since, with their ``rows`` of history."""
    return (history.groupBy("reviewerID")
            .agg(F.count(F.lit(1)).alias("rows"), F.bool_or("owned").alias("old"),
                 F.bool_or(F.col("bought_since") & ~F.col("known")).alias("new"))
            .where(F.col("old") & F.col("new")).select("reviewerID", "rows"))


def new_also_bought(owned: DataFrame, known: DataFrame, everyone: DataFrame, k: int) -> DataFrame:
    """Per customer, the ``k`` new products on the also-bought lists of what they own.

    Lists come from the purchases of ``everyone``. A product on several lists
    counts with the sum of their ``customers``; ties go to the smaller category,
    then asin.
    """
    lists = saved(also_bought(everyone), "also-bought-lists")
    lists = lists.groupBy(*PRODUCT).agg(F.collect_list(F.struct("also_category", "also_asin", "customers")).alias("also"))
    buyers = owned.groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("rows"))
    offered = (salted_join(owned, lists, PRODUCT, buyers).select("reviewerID", F.inline("also"))
               .toDF("reviewerID", *PRODUCT, "customers")
               .groupBy("reviewerID", *PRODUCT).agg(F.sum("customers").alias("customers"))
               .join(known, ["reviewerID", *PRODUCT], "left_anti"))
    return top_k_per_group(offered, ["reviewerID"], [F.col("customers").desc(), *map(F.col, PRODUCT)], k)


def new_most_purchased(past: DataFrame, customers: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """Per customer, the ``k`` products with the most purchases that are new to them; ties as above."""
    counts = past.where("verified").groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("num_purchase"))
    return first_unseen(known, customers, counts, [F.col("num_purchase").desc(), *map(F.col, PRODUCT)], [], k)


def hit_rates(offers: dict[str, DataFrame], customers: DataFrame, bought: DataFrame) -> DataFrame:
    """One row per method of ``offers``: products offered, those then ``bought``, and customers with such a hit.

    ``bought`` holds each (reviewerID, category, asin) once.
    """
    bought = bought.withColumn("hit", F.lit(1))

    def score(method: str) -> DataFrame:
        found = offers[method].select("reviewerID", *PRODUCT).join(bought, ["reviewerID", *PRODUCT], "left")
        each = found.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("offered"), F.count("hit").alias("hits"))
        return each.agg(F.lit(method).alias("method"), F.coalesce(F.sum("offered"), F.lit(0)).alias("recommended"),
                        F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
                        F.count_if(F.col("hits") > 0).alias("customers_hit"))

    total = customers.select(F.count(F.lit(1))).scalar()
    return (reduce(DataFrame.unionByName, map(score, offers)).withColumn("customers", total)
            .select("method", "customers", "recommended", "hits", "customers_hit",
                    F.try_divide("customers_hit", "customers").alias("hit_rate")))
