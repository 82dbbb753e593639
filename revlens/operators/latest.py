"""Latest version per review id, for re-crawled reviews.

A review id comes back with a newer ``crawled_at`` and a changed vote. The
current version is the row with the latest crawl time; among rows crawled at
the same instant the larger integer vote wins (NULL lowest), then a hash of
the whole row, so the choice never depends on row order or batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import columns as C

LATEST_COLUMNS = ["reviewID", "category", "asin", "reviewerID", "overall", "verified", "vote",
                  "crawled_at"]


def latest_versions(reviews: DataFrame, cols: list[str] = LATEST_COLUMNS,
                    versions_col: str = "versions") -> DataFrame:
    """One row per non-NULL review id: its current version and how many rows it had.

    When the input already carries ``versions_col`` (a merged table), those
    counts are summed instead of counting rows. The pick is the maximum of
    (crawl time, integer vote, row hash, row) in one aggregate, so Spark
    reduces each review id inside every task before the shuffle, however
    many copies of it there are.
    """
    rows = reviews.where(F.col("reviewID").isNotNull())
    weight = F.col(versions_col) if versions_col in rows.columns else F.lit(1).cast("bigint")
    rank = F.struct(
        F.col("crawled_at").alias("t"),
        C.parse_int_text("vote").alias("v"),
        F.xxhash64(*[F.col(c) for c in cols]).alias("h"),
        F.struct(*[F.col(c) for c in cols]).alias("row"))
    best = (rows.groupBy("reviewID")
            .agg(F.max(rank).alias("_best"), F.sum(weight).alias("_versions")))
    return best.select(*[F.col("_best.row")[c].alias(c) for c in cols],
                       F.col("_versions").cast("bigint").alias(versions_col))
