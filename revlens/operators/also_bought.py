"""Products bought by the same customers, counted over every pair of products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import filters
from revlens.operators.joins import salted_join
from revlens.operators.pairs import pairs_within
from revlens.operators.topk import top_k_per_group
from revlens.session import saved

PRODUCT = ["category", "asin"]


def purchases(reviews: DataFrame) -> DataFrame:
    """(reviewerID, category, asin): what every known customer bought, once each."""
    return (filters.verified_only(reviews).where(F.col("reviewerID").isNotNull())
            .select("reviewerID", *PRODUCT).distinct())


def also_bought(bought: DataFrame, k: int = 10, min_customers: int = 2) -> DataFrame:
    """Per product, the ``k`` others that most customers bought too, at least ``min_customers``.

    ``bought`` is a table like that of ``purchases``. ``customers`` counts those who
    bought both, ``also_buyers`` all who bought the other one. Ties go to the
    product with fewer buyers, then by category and asin.

    Products with fewer buyers than ``min_customers`` are in no pair and drop out
    first. The others are numbered in the order that breaks ties, so pairs are
    counted and ranked as two numbers, and names return for the final lists only.
    """
    bought = saved(bought, "purchases")
    buyers = bought.groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= min_customers)
    products = saved(buyers.orderBy("rows", *PRODUCT).withColumn("product", F.monotonically_increasing_id()),
                     "numbered-products")
    baskets = saved(salted_join(bought, products.select(*PRODUCT, "product"), PRODUCT, products.select(*PRODUCT, "rows"))
                    .select("reviewerID", "product"), "baskets")
    counts = (pairs_within(baskets, ["reviewerID"], "product").groupBy("a_product", "b_product")
              .agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= min_customers))
    both_ways = F.array(F.struct(F.col("a_product").alias("product"), F.col("b_product").alias("also")),
                        F.struct(F.col("b_product").alias("product"), F.col("a_product").alias("also")))
    ranked = saved(top_k_per_group(counts.select("customers", F.inline(both_ways)), ["product"],
                                   [F.col("customers").desc(), F.col("also")], k), "also-bought")
    named = ranked.join(products.select("product", *PRODUCT), "product")
    others = products.select(F.col("product").alias("also"), F.col("category").alias("also_category"),
                             F.col("asin").alias("also_asin"), F.col("rows").alias("also_buyers"))
    listed = ranked.groupBy("also").agg(F.count(F.lit(1)).alias("rows"))
    return salted_join(named, others, ["also"], listed).select(
        *PRODUCT, "rank", "also_category", "also_asin", "customers", "also_buyers")
