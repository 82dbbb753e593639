"""How each product's rating stood at the end of every month, from what had been crawled by then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import columns as C

PRODUCT = ["category", "asin"]
SUMS = ["stars", "weight", "rated", "bought"]


def rating_history(reviews: DataFrame) -> DataFrame:
    """Engagement rating and purchases per product and month of crawling with a review of it.

    Rows of a product with the same reviewID are versions of one review, of which
    the latest by then counts. A month adds what its last versions weigh and
    takes off what the versions before them weighed; the figures of a month are
    the sum of these changes so far. No review is read again for a later month.
    """
    month = F.trunc(F.to_date("crawled_at"), "month").alias("month")
    version = F.struct("crawled_at", C.vote_count("vote").alias("votes"), C.image_count("image").alias("images"),
                       "overall", "verified").alias("version")
    rows = reviews.select(*PRODUCT, "reviewID", month, version)
    named = rows.where(F.col("reviewID").isNotNull())
    last = named.groupBy(*PRODUCT, "reviewID", "month").agg(F.max("version").alias("version"))
    earlier = F.lag("version").over(Window.partitionBy(*PRODUCT, "reviewID").orderBy("month"))

    def weighed(v: Column) -> dict[str, Column]:
        bought = F.coalesce(v["verified"], F.lit(False))
        weight = 1 + v["votes"] + v["images"]
        values = {"stars": v["overall"] * weight, "weight": weight.cast("double"),
                  "rated": v["overall"].isNotNull().cast("long"), "bought": F.lit(1).cast("long")}
        return {name: F.coalesce(F.when(bought, x), F.lit(0)) for name, x in values.items()}

    new, old = weighed(F.col("version")), weighed(F.col("earlier"))
    changes = last.withColumn("earlier", earlier).select(*PRODUCT, "month", *[(new[c] - old[c]).alias(c) for c in SUMS])
    single = rows.where(F.col("reviewID").isNull()).select(*PRODUCT, "month", *[new[c].alias(c) for c in SUMS])
    monthly = changes.unionByName(single).groupBy(*PRODUCT, "month").agg(*[F.sum(c).alias(c) for c in SUMS])
    so_far = Window.partitionBy(*PRODUCT).orderBy("month")
    total = monthly.select(*PRODUCT, "month", *[F.sum(c).over(so_far).alias(c) for c in SUMS])
    return total.select(*PRODUCT, "month", F.when(F.col("rated") > 0, F.try_divide("stars", "weight")).alias("weighted_avg"),
                        F.col("bought").alias("num_purchase"))
