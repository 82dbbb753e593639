"""The dense core of a review table: customers and products that keep enough reviews of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import saved

PRODUCT = ["category", "asin"]
CUSTOMER = ["category", "reviewerID"]


def dense_core(reviews: DataFrame, k: int = 5) -> DataFrame:
    """The largest set of reviews in which every product and every customer has ``k`` rows or more.

    Each category stands alone; rows without a reviewerID are left out, repeated
    rows count each. Products and customers below ``k`` are peeled off, round by
    round, from a table of row counts per product and customer, until none is
    left. Then the reviews are read again, for those that remain.
    """
    pairs = saved(reviews.where(F.col("reviewerID").isNotNull())
                  .groupBy(*PRODUCT, "reviewerID").agg(F.count(F.lit(1)).alias("n")), "core")
    left, before = pairs.count(), None

    def below(keys: list[str]) -> DataFrame:
        return pairs.groupBy(*keys).agg(F.sum("n").alias("rows")).where(F.col("rows") < k).select(*keys)

    while left != before:
        pairs = saved(pairs.join(below(PRODUCT), PRODUCT, "left_anti")
                      .join(below(CUSTOMER), CUSTOMER, "left_anti"), "core")
        left, before = pairs.count(), left
    order = reviews.columns
    return (reviews.join(pairs.select(*PRODUCT).distinct(), PRODUCT, "left_semi")
            .join(pairs.select(*CUSTOMER).distinct(), CUSTOMER, "left_semi").select(*order))
