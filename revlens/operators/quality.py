"""Data-quality reports: corpus figures, rule violations and duplicate listings.

The validation report scans the reviews once: rows collapse by content key,
and every rule, the repeated-row count and the orphan check are computed from
that compact table. The orphan check joins per-product review counts, not
reviews, to product ids, so a product holding a tenth of all reviews is one
row of that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import columns as C
from revlens.session import materialize

LATE_AFTER_SECONDS = 90 * 86400
STAR_VALUES = [1.0, 2.0, 3.0, 4.0, 5.0]
RULES = ["null_rating", "bad_rating", "null_verified", "bad_vote", "null_text", "blank_text",
         "null_reviewer", "orphan_product", "repeated_row", "late_row"]


def lateness_seconds() -> F.Column:
    """Seconds between the review time and the crawl time."""
    return F.unix_seconds(F.col("crawled_at")) - F.col("unixReviewTime")


def is_late(after_seconds: int = LATE_AFTER_SECONDS) -> F.Column:
    """True when the row was crawled more than ``after_seconds`` after its review time."""
    return lateness_seconds() > F.lit(after_seconds)


def review_corpus_summary(reviews: DataFrame) -> DataFrame:
    """Per category: rows, verified rows, distinct products and reviewers, mean rating."""
    return reviews.groupBy("category").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count_if(F.col("verified")).alias("verified_rows"),
        F.count_distinct("asin").alias("products"),
        F.count_distinct("reviewerID").alias("reviewers"),
        F.avg("overall").alias("mean_overall"))


def review_validation_report(reviews: DataFrame, products: DataFrame,
                             late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """One row per (category, rule) with the violation count and the category's rows.

    One scan: rows are grouped by (category, asin, 128-bit content key), so
    identical copies collapse map-side and no text crosses the shuffle; each
    group keeps its copy count and the row rules' flags. That compact table
    is checkpointed, and the rule totals, repeated rows and orphan products
    (per-product counts joined to product ids) all come from it.
    """
    o = F.col("overall")
    text = F.col("reviewText")
    flags = {
        "null_rating": o.isNull(),
        "bad_rating": o.isNotNull() & ~o.isin(STAR_VALUES),
        "null_verified": F.col("verified").isNull(),
        "bad_vote": F.col("vote").isNotNull() & C.parse_int_text("vote").isNull(),
        "null_text": text.isNull(),
        "blank_text": F.coalesce(text.rlike(r"^\s*$"), F.lit(False)),
        "null_reviewer": F.col("reviewerID").isNull(),
        "late_row": F.coalesce(is_late(late_after_seconds), F.lit(False)),
    }
    keys = [k.alias(f"_k{i}") for i, k in enumerate(C.content_key(reviews, reviews.columns))]
    per_row = materialize(reviews.groupBy("category", "asin", *keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(flag.cast("int")).alias(name) for name, flag in flags.items()]))
    row_rules = per_row.groupBy("category").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("repeated_row"),
        *[F.sum(F.col("_n") * F.col(name)).alias(name) for name in flags])
    per_product = per_row.groupBy("category", "asin").agg(F.sum("_n").alias("n"))
    known = products.select("category", "asin").distinct().withColumn("_known", F.lit(True))
    orphans = (per_product.join(known, ["category", "asin"], "left")
               .groupBy("category")
               .agg(F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0))
                    .alias("orphan_product")))
    wide = row_rules.join(orphans, "category", "left")
    stacked = wide.select("category", "rows", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("violations"))
        for r in RULES])).alias("_r"))
    return stacked.select("category", "_r.rule", "_r.violations", F.col("rows").cast("bigint"))


def duplicate_product_listings(products: DataFrame) -> DataFrame:
    """Product ids on two or more metadata rows, and whether the copies disagree."""
    whole_row = F.struct(*[F.col(c) for c in products.columns])
    return (products.groupBy("category", "asin").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct("price").alias("prices"),
        (F.count_distinct(whole_row) > 1).alias("conflicting"))
        .where(F.col("listing_rows") >= 2))


def brand_spelling_variants(products: DataFrame) -> DataFrame:
    """Brands written several ways (case, padding) within a category.

    The brand feature of the purchase model compares brands exactly, so each
    spelling forms its own group; this lists the groups that are one brand.
    Per (category, lower-cased trimmed brand) with two or more spellings:
    the spellings (sorted), their count and the listing rows.
    """
    key = F.lower(F.trim(F.col("brand")))
    named = products.where(F.length(F.trim(F.col("brand"))) > 0)
    return (named.groupBy("category", key.alias("brand_key")).agg(
        F.count_distinct("brand").alias("spellings"),
        F.count(F.lit(1)).alias("listing_rows"),
        F.sort_array(F.collect_set("brand")).alias("variants"))
        .where(F.col("spellings") >= 2))


def category_rating_trend(reviews: DataFrame) -> DataFrame:
    """Per category and UTC review month: reviews, verified share and mean rating.

    Rows count in the month of their review time however late they were
    crawled.
    """
    day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    return (reviews.groupBy("category", F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.count_if(F.col("verified")) / F.count(F.lit(1))).alias("verified_share"),
        F.avg("overall").alias("mean_overall")))
