"""Fixed schemas for the review data model.

Readers apply these instead of inferring types, so a malformed record never
changes a column's type and only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import types as T

STYLE = T.StructType([
    T.StructField("size", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("format", T.StringType()),
])

# One row per crawled review record.
REVIEWS = T.StructType([
    T.StructField("reviewID", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("vote", T.StringType()),
    T.StructField("image", T.ArrayType(T.StringType())),
    T.StructField("style", STYLE),
    T.StructField("reviewText", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("crawled_at", T.TimestampType()),
])

# One row per product metadata record; asin is not unique.
PRODUCTS = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("tie_order", T.IntegerType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("review_file", T.StringType()),
    T.StructField("meta_file", T.StringType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SOURCE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

# A review line in the raw JSON Lines files, before it is tagged with its
# category. Numbers that may arrive as text are read as text and parsed later.
RAW_REVIEW_LINE = T.StructType([
    T.StructField("overall", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("vote", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("unixReviewTime", T.StringType()),
])

RAW_PRODUCT_LINE = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("brand", T.StringType()),
])

# Raw lines set aside by ingestion, with the first failing reason.
QUARANTINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
])

KEY_PHRASE = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("keywords", T.StringType()),
])

# Saved per-review key phrase lists.
REVIEW_KEY_PHRASES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("reviewID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("key_words", T.ArrayType(KEY_PHRASE)),
])

# Saved title lists of the appraisal jobs.
APPRAISAL_LISTS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("list", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("num_purchases", T.LongType()),
    T.StructField("final_weighted_avg", T.DoubleType()),
])

# Saved actual and predicted purchase counts of the purchase regression.
REGRESSION_OUTPUT = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("num_purchase", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])


def preference_schema(categories: list[str]) -> T.StructType:
    """Schema of the saved customer preference table for the given categories."""
    fields = [T.StructField("reviewerID", T.StringType())]
    fields += [T.StructField(f"{c}_count", T.LongType()) for c in categories]
    fields += [T.StructField("max_value", T.LongType()),
               T.StructField("most_often", T.StringType())]
    return T.StructType(fields)
