"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.session import work_path


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` once to the shared work folder and go on from its files.

    What reads the result neither repeats the work nor depends on an executor
    that has been lost. Files are Parquet with zstd, far smaller than rows in a
    checkpoint, and readers take only the columns they need.
    """
    path = work_path(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
