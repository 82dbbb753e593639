"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARES = 1 << 40


def drawn(doc_id: str, rows: int, of: Column | int) -> Column:
    """Whether a document is among about ``rows`` out of ``of``, by a hash of its id."""
    place = F.pmod(F.xxhash64(doc_id), F.lit(SHARES)).cast("double")
    return place * F.lit(of) < float(SHARES) * rows


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to: CRC-32 of its id as text, modulo the folds."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds)), F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` documents at most, as (text, label), drawn by a hash of their id.

    ``labels`` holds doc_id and ``label`` of the rows that may be learned from.
    Ids without a document and NULL labels are left out. The drawn labels are
    broadcast: ``rows`` bounds them.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).alias("label"))
    few = known.filter(drawn("doc_id", rows, known.count()))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(few), "doc_id").select("text", "label")
