"""Loads raw review and metadata files into tables that grow, each delivered line once.

Below one folder lie three Parquet tables: ``reviews`` and ``products``,
partitioned by category, and ``quarantine``. Every row carries its file and a
digest of its line. A load appends only lines whose file and digest its table
lacks, so loading the same files again adds nothing, grown files add their new
lines, and a load that failed halfway is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import saved
from revlens.sources import raw_lines, runs

LINE_KEY = ["source_file", "digest"]


def _append(spark: SparkSession, rows: DataFrame, path: str, partition: list[str]) -> None:
    """Append the rows whose line the table at ``path`` lacks."""
    if runs.exists(spark, path):
        known = spark.read.schema("source_file string, digest binary").parquet(path)
        rows = rows.join(known, LINE_KEY, "left_anti")
    rows.write.mode("append").partitionBy(*partition).parquet(path)


def _delivered_once(rows: DataFrame) -> DataFrame:
    """Without lines that repeat an earlier one (by line_id) of the same file.

    Only the repeated lines are joined back, usually few, so texts stay where they are.
    """
    repeated = (rows.groupBy(*LINE_KEY).agg(F.min("line_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                .where("copies > 1").drop("copies"))
    return (rows.join(repeated, LINE_KEY, "left")
            .where(F.col("first").isNull() | (F.col("line_id") == F.col("first"))).drop("first"))


def load_files(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Load the lines of ``reviews/...`` and ``meta/...`` files into the tables below ``path``.

    ``lines`` has line_id, source_file and line (see ``raw_lines.read_source_lines``).
    Returns one row per file: its ``lines`` are ``loaded``, ``repeated`` (the same
    text came earlier in the file) or ``quarantined``. The quarantine keeps each
    bad line of a file once, with its number of copies. The figures describe the
    delivered files, not what this call added.
    """
    files = F.col("source_file")
    ours = lines.where(files.startswith(raw_lines.REVIEW_PREFIX) | files.startswith(raw_lines.META_PREFIX))
    decoded = saved(raw_lines.decoded_lines(ours), "decoded-lines")
    good = decoded.where(F.col("reason").isNull())
    for kind, table in (("review", "reviews"), ("product", "products")):
        rows = _delivered_once(good.where(F.col(kind).isNotNull()))
        _append(spark, rows.select(*LINE_KEY, "line_id", "category", f"{kind}.*"), f"{path}/{table}", ["category"])
    bad = (decoded.where(F.col("reason").isNotNull()).groupBy(*LINE_KEY, "reason")
           .agg(F.min("line_id").alias("line_id"), F.first("line").alias("line"), F.count(F.lit(1)).alias("copies")))
    _append(spark, bad, f"{path}/quarantine", [])
    texts = decoded.groupBy("source_file", "category", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.count("reason").alias("bad"))
    return texts.groupBy("source_file", "category").agg(
        F.sum("copies").alias("lines"), F.count_if(F.col("bad") == 0).alias("loaded"),
        (F.sum("copies") - F.sum("bad") - F.count_if(F.col("bad") == 0)).alias("repeated"),
        F.sum("bad").alias("quarantined"))


def loaded(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The ``reviews`` or ``products`` loaded below ``path``, with the columns of parsed lines."""
    rows = spark.read.parquet(f"{path}/{table}")
    return rows.select("line_id", F.col("category").cast("string"), *[c for c in rows.columns if c not in (*LINE_KEY, "line_id", "category")])
