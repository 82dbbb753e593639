"""Pairs of accounts that keep reviewing the same products at about the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.joins import salted_join
from revlens.operators.pairs import pairs_within
from revlens.session import saved

PRODUCT = ["category", "asin"]


def _spans(day: str, days: int) -> Column:
    """The spans of time in which a review meets all those at most ``days`` days before or after it.

    Two reviews this close share the span of the earlier one. Spans are long, so that few reviews are in two.
    """
    length = 4 * (days + 1)
    return F.array_distinct(F.array(F.floor(F.col(day) / length), F.floor((F.col(day) - days) / length)))


def _close(days: int, *names: str) -> Column:
    near = F.col("a_customer") < F.col("b_customer")
    for name in names:
        near &= F.abs(F.col(f"a_{name}") - F.col(f"b_{name}")) <= days
    return near


def _sides(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    return tuple(rows.select(*keys, *[F.col(c).alias(f"{side}_{c}") for c in rows.columns if c not in keys])
                 for side in ("a", "b"))


def _shared_by_product(visits: DataFrame, days: int) -> DataFrame:
    """(a_customer, b_customer, product) of all that two customers share."""
    spans = visits.select("product", F.struct("customer", "day").alias("review"), F.explode(_spans("day", days)).alias("span"))
    met = pairs_within(spans, ["product", "span"], "review").select(
        "product", *[F.col(f"{side}_review.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("customer", "day")])
    return met.where(_close(days, "day")).select("a_customer", "b_customer", "product").distinct()


def _shared_by_two_products(visits: DataFrame, days: int) -> DataFrame:
    """(a_customer, b_customer, product) of all that two customers share, if they share three products or more.

    Very popular products are shared by far too many pairs to list them all.
    Products are numbered from rare to popular. Of three shared products, the two
    rarer ones are not the most popular product of either customer. So customers
    meet under every two of their products but that one, which few others bought
    at the same times. Only what a pair found in this way shares of the most
    popular product of either is looked up afterwards.
    """
    group = Window.partitionBy("product", "span")
    # A product that nobody else reviewed at the time is shared with nobody.
    met = (visits.withColumn("span", F.explode(_spans("day", days)))
           .select("customer", "product", "day", (F.min("customer").over(group) < F.max("customer").over(group)).alias("met"))
           .where("met"))
    own = met.groupBy("customer").agg(F.array_sort(F.collect_set(F.struct("product", "day"))).alias("own"))
    own = saved(own.withColumn("top", F.element_at("own", -1)["product"]), "customer-products")
    twos = (own.select("customer", "own", "top", F.explode("own").alias("one"))
            .select("customer", "one", F.explode(F.filter("own", lambda x: (x["product"] > F.col("one.product"))
                                                          & (x["product"] < F.col("top")))).alias("two"))
            .select("customer", F.col("one.product").alias("product"), F.col("two.product").alias("product_2"),
                    F.col("one.day").alias("day"), F.col("two.day").alias("day_2"))
            .withColumn("span", F.explode(_spans("day", days))).withColumn("span_2", F.explode(_spans("day_2", days))))
    keys = ["product", "product_2", "span", "span_2"]
    a, b = _sides(twos, keys)
    found = saved(a.join(b, keys).where(_close(days, "day", "day_2"))
                  .select("a_customer", "b_customer", F.explode(F.array("product", "product_2")).alias("product"))
                  .distinct(), "shared-products")
    pairs = found.select("a_customer", "b_customer").distinct()
    reviews = own.select("customer", "top", F.explode("own").alias("own")).select("customer", "top", "own.*")
    shared = found
    for one, other in (("a", "b"), ("b", "a")):
        top = reviews.where(F.col("product") == F.col("top")).select(
            F.col("customer").alias(f"{one}_customer"), "product", F.col("day").alias(f"{one}_day"))
        theirs = reviews.select(F.col("customer").alias(f"{other}_customer"), "product", F.col("day").alias(f"{other}_day"))
        shared = shared.unionByName(
            pairs.join(top, f"{one}_customer").join(theirs, [f"{other}_customer", "product"])
            .where(_close(days, "day")).select("a_customer", "b_customer", "product"))
    return shared.distinct()


def linked_reviewers(reviews: DataFrame, days: int = 30, min_products: int = 3) -> DataFrame:
    """Customers who reviewed ``min_products`` products or more within ``days`` days of each other.

    Accounts with fewer products are in no pair and drop out first.
    """
    day = F.floor(F.col("unixReviewTime") / 86400)
    dated = saved(reviews.where(F.col("reviewerID").isNotNull())
                  .select("reviewerID", *PRODUCT, day.alias("day")).distinct(), "review-days")
    reviewed = saved(dated.groupBy("reviewerID").agg(
        F.count_distinct(*PRODUCT).alias("products"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("products") >= min_products).withColumn("customer", F.monotonically_increasing_id()),
        "active-reviewers")
    # Sorted first, so that numbers grow with the number of reviews.
    products = saved(dated.groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("rows")).orderBy("rows", *PRODUCT)
                     .withColumn("product", F.monotonically_increasing_id()), "reviewed-products")
    active = salted_join(dated, reviewed.select("reviewerID", "customer"), ["reviewerID"], reviewed)
    visits = saved(salted_join(active, products.select(*PRODUCT, "product"), PRODUCT, products)
                   .select("customer", "product", "day"), "visits")
    shared = (_shared_by_product if min_products < 3 else _shared_by_two_products)(visits, days)
    linked = (shared.groupBy("a_customer", "b_customer").agg(F.count(F.lit(1)).alias("shared_products"))
              .where(F.col("shared_products") >= min_products))
    for side in ("a", "b"):
        linked = linked.join(reviewed.select(F.col("customer").alias(f"{side}_customer"), F.struct(
            "reviewerID", "products").alias(side)), f"{side}_customer")
    first, last = F.least("a", "b"), F.greatest("a", "b")
    return linked.select(first["reviewerID"].alias("reviewerID"), last["reviewerID"].alias("other_reviewerID"),
                         "shared_products", first["products"].alias("products"), last["products"].alias("other_products"))
