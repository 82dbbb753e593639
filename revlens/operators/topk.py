"""Top-k per group and ordered extracts.

``top_k_per_group`` filters on ``row_number() <= k``; Spark plans that as a
``WindowGroupLimit`` before the shuffle, so each task forwards at most k rows
per group and a group with millions of candidates never lands in one task
whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with a 1-based rank."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def rank_all(df: DataFrame, group_cols: list[str], order: list[Column],
             rank_col: str = "rank") -> DataFrame:
    """Number every row of each group 1..n under ``order`` (no gaps, no ties).

    A window per group would sort each group in a single task. Instead the
    rows are range-partitioned on (group, order) and checkpointed, so every
    task sorts one contiguous slice. Each row's position inside its slice
    comes from ``monotonically_increasing_id`` (stable, since it reads the
    checkpoint), and a small table of per-(slice, group) counts gives each
    slice's offset. That table has at most ``partitions + groups`` rows and
    is broadcast.
    """
    from revlens.session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*[F.col(c).asc_nulls_last() for c in group_cols], *order]
    ranged = (df.repartitionByRange(partitions, *sort_cols)
              .sortWithinPartitions(*sort_cols).checkpoint())
    placed = (ranged.withColumn("_slice", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    spans = placed.groupBy("_slice", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    spans = F.broadcast(spans.select(
        F.col("_slice").alias("_s"), *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        "_first", "_offset"))
    cond = placed["_slice"] == spans["_s"]
    for c in group_cols:
        cond = cond & placed[c].eqNullSafe(spans[f"_g_{c}"])
    return (placed.join(spans, cond, "inner")
            .withColumn(rank_col, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
            .drop("_slice", "_pos", "_s", "_first", "_offset", *[f"_g_{c}" for c in group_cols]))
