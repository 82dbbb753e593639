"""Product ratings freed of how mildly or harshly their customers rate in general.

A rating is the category's mean plus an offset of the product plus one of the
customer. The offsets minimise the squared error with a penalty on their size.
Customers' offsets follow from products' offsets, which leaves one equation for
each product. Conjugate gradients solve these equations; a step is two joins
with the table of ratings per product and customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators import filters
from revlens.operators.joins import salted_join
from revlens.session import saved

PRODUCT = ["category", "asin"]
CUSTOMER = ["category", "reviewerID"]


def adjusted_ratings(reviews: DataFrame, penalty: float = 5.0, tolerance: float = 5e-4) -> DataFrame:
    """Per product with verified, rated reviews of known customers: its adjusted and its plain rating.

    Each category stands alone. Solving stops when no adjusted rating can be
    further than ``tolerance`` from the exact one: what is missing in a product's
    equation, divided by the penalty, bounds that distance.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be above 0")
    rows = filters.verified_only(reviews).where(F.col("overall").isNotNull() & F.col("reviewerID").isNotNull())
    means = rows.groupBy("category").agg(F.avg("overall").alias("mean"))
    pairs = rows.groupBy(*PRODUCT, "reviewerID").agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("total"))
    pairs = saved(pairs.join(means, "category").withColumn("off", F.col("total") - F.col("n") * F.col("mean")), "ratings")
    products = saved(pairs.groupBy(*PRODUCT).agg(
        F.sum("n").alias("reviews"), F.sum("total").alias("total"), F.sum("off").alias("off"),
        F.first("mean").alias("mean"), F.count(F.lit(1)).alias("rows")), "rated-products")
    customers = saved(pairs.groupBy(*CUSTOMER).agg(
        F.sum("n").alias("n"), F.sum("off").alias("off"), F.count(F.lit(1)).alias("rows")), "rating-customers")
    share = F.col("sum") / (F.col("n") + F.lit(penalty))

    def by_product(sums: DataFrame) -> DataFrame:
        """What the customers' offsets, given the ``sum`` of their ratings' errors, add up to per product."""
        offsets = sums.join(customers.select(*CUSTOMER, "n"), CUSTOMER).select(*CUSTOMER, share.alias("offset"))
        return (salted_join(pairs.select(*PRODUCT, "reviewerID", "n"), offsets, CUSTOMER, customers)
                .groupBy(*PRODUCT).agg(F.sum(F.col("n") * F.col("offset")).alias("back")))

    def through_customers(values: DataFrame) -> DataFrame:
        joined = salted_join(pairs.select(*PRODUCT, "reviewerID", "n"), values, PRODUCT, products)
        return by_product(joined.groupBy(*CUSTOMER).agg(F.sum(F.col("n") * F.col("step")).alias("sum")))

    weight = F.col("reviews") + F.lit(penalty)

    def squares(missing: Column) -> Column:
        return F.sum(missing * missing / weight)

    state = saved(products.join(by_product(customers.select(*CUSTOMER, F.col("off").alias("sum"))), PRODUCT).select(
        *PRODUCT, "reviews", "mean", "total", F.lit(0.0).alias("offset"),
        (F.col("off") - F.col("back")).alias("missing"), ((F.col("off") - F.col("back")) / weight).alias("step")), "offsets")
    size, largest = state.agg(squares(F.col("missing")), F.max(F.abs("missing"))).first()
    while largest is not None and largest > tolerance * penalty:
        moved = saved(state.join(through_customers(state.select(*PRODUCT, "step")), PRODUCT)
                      .withColumn("change", weight * F.col("step") - F.col("back")).drop("back"), "offsets")
        along = moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        ahead = moved.withColumns({"offset": F.col("offset") + size / along * F.col("step"),
                                   "missing": F.col("missing") - size / along * F.col("change")})
        before, (size, largest) = size, ahead.agg(squares(F.col("missing")), F.max(F.abs("missing"))).first()
        state = ahead.withColumn("step", F.col("missing") / weight + size / before * F.col("step")).drop("change")
    return state.select(*PRODUCT, (F.col("mean") + F.col("offset")).alias("adjusted_rating"),
                        (F.col("total") / F.col("reviews")).alias("plain_rating"), "reviews")
