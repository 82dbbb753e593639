"""Recommendations from customers of similar taste, learned by matrix factorisation."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.also_bought import PRODUCT, also_bought
from revlens.operators.joins import salted_join
from revlens.operators.topk import rank_all, top_k_per_group
from revlens.session import saved


def similar_customer_recommendations(reviews: DataFrame, k: int = 10, rank: int = 16, rounds: int = 10,
                                     penalty: float = 0.1, neighbours: int = 20) -> DataFrame:
    """Up to ``k`` products for each customer, by the rating they are expected to give.

    A customer's rating of a product is the mean of their ratings of it. Each
    customer and each product gets ``rank`` factors whose product comes close to
    the known ratings. Scored are the ``neighbours`` products most often reviewed
    by the same customers as a product that the customer rated, without those
    they know, so the work grows with reviews and not with customers times
    products. Customers whose products nobody else reviewed get no rows.
    Ties go to the smaller category, then asin.
    """
    rated = saved(reviews.where(F.col("reviewerID").isNotNull() & F.col("overall").isNotNull())
                  .groupBy("reviewerID", *PRODUCT).agg(F.avg("overall").alias("rating")), "mean-ratings")

    def numbered(keys: list[str], name: str) -> DataFrame:
        """The different values of ``keys``, numbered from 1 as the factorisation needs them."""
        found = rated.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        return saved(rank_all(found, [], [F.col(c) for c in keys], name).withColumn(name, F.col(name).cast("int")), name)

    customers, products = numbered(["reviewerID"], "customer"), numbered(PRODUCT, "product")
    matrix = salted_join(rated, customers.drop("rows"), ["reviewerID"], customers)
    matrix = saved(salted_join(matrix, products.drop("rows"), PRODUCT, products)
                   .select("customer", "product", "rating", "reviewerID", *PRODUCT), "rating-matrix")
    model = ALS(rank=rank, maxIter=rounds, regParam=penalty, seed=7, userCol="customer", itemCol="product",
                ratingCol="rating").fit(matrix.select("customer", "product", "rating"))
    near = also_bought(matrix.select("reviewerID", *PRODUCT), neighbours)
    near = saved(near.select(*PRODUCT, F.col("also_category").alias("new_category"), F.col("also_asin").alias("new_asin")),
                 "neighbours")
    lists = near.groupBy(*PRODUCT).agg(F.collect_list(F.struct("new_category", "new_asin")).alias("new"))
    offered = (salted_join(matrix.select("customer", *PRODUCT), lists, PRODUCT, products)
               .select("customer", F.inline("new")).distinct().toDF("customer", *PRODUCT)
               .join(matrix.select("customer", *PRODUCT), ["customer", *PRODUCT], "left_anti"))
    offered = saved(offered, "offered-products")
    items = products.join(model.itemFactors.select(F.col("id").alias("product"), F.col("features").alias("item")), "product")
    uses = offered.groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("rows"))
    scored = (salted_join(offered, items.select(*PRODUCT, "item"), PRODUCT, uses)
              .join(model.userFactors.select(F.col("id").alias("customer"), F.col("features").alias("taste")), "customer")
              .select("customer", *PRODUCT, F.aggregate(
                  F.zip_with("taste", "item", lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda a, x: a + x)
                  .alias("expected_rating")))
    best = top_k_per_group(scored, ["customer"], [F.col("expected_rating").desc(), *map(F.col, PRODUCT)], k)
    return best.join(customers.select("customer", "reviewerID"), "customer").select(
        "reviewerID", "rank", *PRODUCT, "expected_rating")
