"""Customer preference: verified review counts per category and the preferred one.

The wide matrix is built by one aggregate with a conditional count per
category instead of a chain of full outer joins, so any number of categories
costs one shuffle, and partial aggregation absorbs accounts that post far
more than anyone else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import columns as C
from revlens.operators import filters

# Upper bound on the category dimension: its names become columns.
MAX_CATEGORIES = 1000


def category_order(categories: DataFrame) -> list[str]:
    """Category names in tie-breaking order (``tie_order`` ascending).

    The names become column names, so the dimension is read on the driver;
    it is refused when larger than ``MAX_CATEGORIES``.
    """
    rows = (categories.select("category", "tie_order")
            .orderBy(F.col("tie_order").asc_nulls_last(), "category")
            .limit(MAX_CATEGORIES + 1).collect())
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(f"more than {MAX_CATEGORIES} categories")
    return [r["category"] for r in rows]


def count_column(category: str) -> str:
    return f"{category}_count"


def customer_category_counts(reviews: DataFrame) -> DataFrame:
    """Verified reviews per (reviewerID, category), repeated rows counting each time."""
    return (filters.verified_only(reviews)
            .groupBy("reviewerID", "category")
            .agg(F.count(F.lit(1)).alias("reviews")))


def customer_category_matrix(reviews: DataFrame, categories: list[str]) -> DataFrame:
    """One row per customer with a zero-filled verified count per category.

    Reviews without a reviewer id never match each other across categories:
    they give one row per category, with a NULL id and zeros elsewhere.
    """
    verified = filters.verified_only(reviews).where(F.col("category").isin(categories))
    null_group = F.when(F.col("reviewerID").isNull(), F.col("category")).alias("_null_group")
    counts = [F.count_if(F.col("category") == F.lit(c)).alias(count_column(c)) for c in categories]
    return (verified.groupBy("reviewerID", null_group).agg(*counts)
            .select("reviewerID", *[count_column(c) for c in categories]))


def preferred_category_labels(matrix: DataFrame, categories: list[str]) -> DataFrame:
    """Largest count, the first column holding it (``MAX``) and its category (``most_often``)."""
    names = [count_column(c) for c in categories]
    return matrix.select(
        "reviewerID",
        C.max_category_count(*names).alias("max_value"),
        C.argmax_category(names).alias("MAX"),
    ).withColumn("most_often", C.category_label("MAX"))


def customer_category_preference(reviews: DataFrame, categories: list[str]) -> DataFrame:
    """Per customer: the count columns, the largest count and the preferred category."""
    names = [count_column(c) for c in categories]
    matrix = customer_category_matrix(reviews, categories)
    # Ties go to the first category in order; the label strips only '_count'.
    preferred = F.when(F.col(names[0]) == F.col("max_value"), F.lit(categories[0]))
    for c in categories[1:]:
        preferred = preferred.when(F.col(count_column(c)) == F.col("max_value"), F.lit(c))
    return (matrix.withColumn("max_value", C.max_category_count(*names))
            .withColumn("most_often", preferred))


def first_customers(preferences: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` customers by id; NULL-id rows last, ordered by category."""
    order = [F.col("reviewerID").asc_nulls_last(), F.col("most_often").asc_nulls_last()]
    return preferences.orderBy(*order).limit(n)


def category_share(preferences: DataFrame) -> DataFrame:
    """Per preferred category: the summed largest counts and their share of the total.

    The grand total is a scalar subquery over the per-category totals.
    """
    totals = preferences.groupBy(F.col("most_often").alias("category")).agg(
        F.sum("max_value").alias("total"))
    grand = totals.select(F.sum("total")).scalar()
    return totals.withColumn("share", F.try_divide(F.col("total"), grand))
