"""Removes lines that many documents share: headers, licences, menus, disclaimers.

Lines are compared by a normalised key. Every document contributes the hashes
of its long lines; counting them tells which lines are shared, and the places
of those lines come back to their documents, which are put together again
without them. Only hashes and places are shuffled by line; a line found in a
large share of all documents is counted before the shuffle and spread after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import saved
from revlens.operators.joins import salted_join

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINE_KEY = ["h1", "h2"]
ROW_KEY = ["id", "t1", "t2"]


def _lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased; ``lower`` does just that where all is ASCII, and faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def _hashes(text: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes: together they tell texts apart at any table size."""
    return F.xxhash64(text), F.xxhash64(F.lit(1), text)


def _identified(docs: DataFrame) -> DataFrame:
    """Rows as (doc, id, t1, t2, text): the id and the text's hashes tell rows apart."""
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    t1, t2 = _hashes(F.col("text"))
    return rows.select("doc", "id", t1.alias("t1"), t2.alias("t2"), "text")


def long_lines(docs: DataFrame, min_length: int = 40) -> DataFrame:
    """One row per line whose key has ``min_length`` characters or more.

    Columns: the row's identity, the key's two hashes, the line's number from 0,
    and ``first``, whether it is the document's first line with this key.
    """
    keys = F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        F.btrim(x, F.lit(BLANKS)).alias("key"), i.alias("line")))
    long = F.filter(keys, lambda x: F.length(x["key"]) >= min_length)

    def hashed(x: Column) -> Column:
        h1, h2 = _hashes(x["key"])
        return F.struct(h1.alias("h1"), h2.alias("h2"), x["line"].alias("line"))

    folded = F.transform(long, lambda x: F.struct(_lower_ascii(x["key"]).alias("key"), x["line"].alias("line")))
    places = _identified(docs).select(*ROW_KEY, F.sort_array(F.transform(folded, hashed)).alias("places"))

    def marked(x: Column, i: Column) -> Column:
        before = F.get("places", i - 1)
        first = (before["h1"] != x["h1"]) | (before["h2"] != x["h2"])
        return F.struct(x["h1"].alias("h1"), x["h2"].alias("h2"), x["line"].alias("line"),
                        F.coalesce(first, F.lit(True)).alias("first"))

    return places.filter(F.size("places") > 0).select(*ROW_KEY, F.inline(F.transform("places", marked)))


def shared_line_places(docs: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """Per row of ``docs`` that loses lines, their numbers in order, as ``dropped``.

    A key in ``min_documents`` documents or more stays in the one of the largest
    doc_id only.
    """
    lines = saved(long_lines(docs, min_length), "lines")
    shared = saved(lines.groupBy(*LINE_KEY).agg(
        F.count_if("first").alias("documents"), F.count(F.lit(1)).alias("rows"), F.max("id").alias("keeper"))
        .filter(F.col("documents") >= min_documents).drop("documents"), "shared-lines")
    found = salted_join(lines.drop("first"), shared.drop("rows"), LINE_KEY, shared, hot_share=0.001)
    return (found.filter(~F.col("id").eqNullSafe(F.col("keeper")))
            .groupBy(*ROW_KEY).agg(F.sort_array(F.collect_set("line")).alias("dropped")))


def line_report(docs: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``n_lines``, ``n_dropped`` and its ``kept`` text.

    Lines end at line feeds. A line's key is the line without ASCII white space
    at its ends and with A-Z lower-cased; keys under ``min_length`` characters
    are never shared. Kept lines stay as they were. A NULL text counts as one
    empty line. Every row is a document: repeated rows count each, and rows
    that share the largest doc_id all keep the line. So do rows without a
    doc_id if no other document has the line; otherwise they lose it.
    """
    places = shared_line_places(docs, min_length, min_documents).select(
        *[F.col(c).alias(f"at_{c}") for c in ROW_KEY], "dropped")
    same = F.lit(True)
    for c in ROW_KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"at_{c}"))
    rows = _identified(docs).join(places, same, "left").select(
        "doc", "text", "dropped", F.split("text", "\n").alias("lines"))
    cuts = rows.withColumn("cuts", F.concat("dropped", F.array(F.size("lines"))))

    def between(cut: Column, i: Column) -> Column:
        before = F.coalesce(F.get("cuts", i - 1), F.lit(-1))
        return F.slice("lines", before + 2, cut - before - 1)

    kept = F.array_join(F.flatten(F.transform("cuts", between)), "\n")
    return cuts.select(
        "doc", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept"))


def without_shared_lines(docs: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``; rows and other columns stay."""
    report = line_report(docs, min_length, min_documents)
    text = F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("doc")["text"])
    return report.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return line_report(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
