"""Row filters and column clean-up used before weighting and modelling.

All are simple predicates or projections, so Catalyst pushes them into the
scan (``PushedFilters``) where the source allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases made only of ASCII letters and white space, checked after lower-casing.
ALPHABETIC = r"^[a-z\s]+$"


def verified_only(reviews: DataFrame) -> DataFrame:
    """Keep verified purchases; ``verified`` false or NULL is dropped."""
    return reviews.where(F.col("verified"))


def positive_reviews(reviews: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Keep reviews rated ``min_rating`` or more, verified or not; NULL ratings drop."""
    return reviews.where(F.col("overall") >= F.lit(min_rating))


def with_text(reviews: DataFrame) -> DataFrame:
    """Keep reviews carrying a text, even an empty or blank one."""
    return reviews.where(F.col("reviewText").isNotNull())


def popular_products(ratings: DataFrame, more_than: int = 100) -> DataFrame:
    """Keep products with strictly more than ``more_than`` purchases."""
    return ratings.where(F.col("num_purchase") > F.lit(more_than))


def dollar_priced(products: DataFrame) -> DataFrame:
    """Keep rows whose price text starts with '$' (no trimming)."""
    return products.where(F.col("price").startswith("$"))


def branded(products: DataFrame) -> DataFrame:
    """Keep rows with a non-NULL, non-empty brand (no trimming)."""
    return products.where(F.length("brand") > 0)


def alphabetic_phrases(phrases: DataFrame, column: str = "text") -> DataFrame:
    """Lower-case phrases and keep those made only of ASCII letters and white space."""
    lowered = phrases.withColumn(column, F.lower(column))
    return lowered.where(F.col(column).rlike(ALPHABETIC))


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Fill named columns: by default a NULL rating becomes 0.0 and a NULL vote '0'."""
    defaults = defaults if defaults is not None else {"overall": 0.0, "vote": "0"}
    return df.fillna(defaults)


def fill_numeric(df: DataFrame, value: int | float = 0) -> DataFrame:
    """Fill NULL and NaN in every numeric column with ``value``; all other columns stay as they are."""
    return df.fillna(value)


def project_columns(df: DataFrame, columns: dict) -> DataFrame:
    """Select and rename: ``{output_name: column name or Column}``."""
    return df.select([(F.col(c) if isinstance(c, str) else c).alias(name)
                      for name, c in columns.items()])
