"""Ingestion jobs: raw crawl lines to typed review and product rows, plus quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens import schemas
from revlens.session import work_path
from revlens.sources import file_load, raw_lines, tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "source_lines")


def parse_review_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows parsed from the raw review lines."""
    return raw_lines.parse_review_lines(_lines(spark, data_dir))


def parse_product_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows parsed from the raw metadata lines."""
    return raw_lines.parse_product_lines(_lines(spark, data_dir))


def quarantine_bad_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the folder's bad lines into their own folder and reload them."""
    out = work_path(spark, "ingest")
    raw_lines.run_ingest(spark, _lines(spark, data_dir), out)
    return spark.read.schema(schemas.QUARANTINE).parquet(raw_lines.latest_ingest(spark, out)["quarantine"])


def source_file_load_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's source files into new tables and account for their lines."""
    return file_load.load_files(spark, _lines(spark, data_dir), work_path(spark, "loaded"))
