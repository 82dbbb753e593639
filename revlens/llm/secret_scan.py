"""Secret scans over a ledger of text versions addressed by their content.

Copies and unchanged versions of a text are one blob. The ledger says which
rule versions have scanned which blob, and what they found there. A scan reads
only blobs that a current rule has not seen, and joins the findings back to
every row that holds the blob.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import saved
from revlens.sources.runs import exists


@dataclass(frozen=True)
class SecretRule:
    """A pattern for one kind of secret.

    Matches don't overlap. Those whose ``group`` has under ``min_length``
    characters are dropped after matching. Raise ``version`` with every change,
    so that known blobs are scanned again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", 1, r"[0-9a-f]{24,}"),
)
SPANS = "array<struct<start:int,end:int>>"


def blob(text: Column | str = "text") -> Column:
    """Content address of a text: its SHA-256; NULL and empty text share one."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


def _spans(found: str, gaps: str, values: str, min_length: int) -> Column:
    """Places of matches, in code points, from the matches and the text between them."""
    walked = F.aggregate(
        F.transform(found, lambda m, i: F.struct(
            F.length(F.get(gaps, i)).alias("gap"), F.length(m).alias("size"),
            (F.length(F.get(values, i)) >= min_length).alias("kept"))),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda a, m: F.struct(
            (a["at"] + m["gap"] + m["size"]).alias("at"),
            F.when(m["kept"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + m["gap"]).alias("start"), (a["at"] + m["gap"] + m["size"]).alias("end")))))
            .otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    return F.when(F.size(found) == 0, F.array().cast(SPANS)).otherwise(walked)


def scanned(docs: DataFrame, ledger: DataFrame | None = None,
            rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """New ledger rows: (blob, kind, version, spans) for pairs that ``ledger`` lacks.

    Each distinct text is scanned once, by the rules that have not seen it yet.
    A blob without findings gets rows with no spans, so it isn't read again.
    """
    texts = docs.select(blob().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    current = [f"{r.kind}:{r.version}" for r in rules]
    if ledger is not None:
        seen = (ledger.select("blob", F.concat_ws(":", "kind", "version").alias("rule"))
                .filter(F.col("rule").isin(current)).groupBy("blob").agg(F.collect_set("rule").alias("seen")))
        texts = texts.join(seen, "blob", "left").filter(
            F.coalesce(F.size(F.array_intersect("seen", F.lit(current))), F.lit(0)) < len(current))
    else:
        texts = texts.withColumn("seen", F.array().cast("array<string>"))
    blobs = texts.groupBy("blob").agg(F.first("text").alias("text"), F.first("seen").alias("seen"))
    unseen = [~F.coalesce(F.array_contains("seen", name), F.lit(False)) for name in current]
    matched = blobs.select("blob", "text", "seen", *[
        F.when(new, F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))).alias(f"found_{i}")
        for i, (r, new) in enumerate(zip(rules, unseen, strict=True))])
    placed = matched.select("blob", "seen", *[x for i, r in enumerate(rules) for x in (
        F.col(f"found_{i}"),
        F.when(F.size(f"found_{i}") > 0, F.split("text", r.pattern)).alias(f"gaps_{i}"),
        F.when(F.size(f"found_{i}") > 0, F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group)))
        .alias(f"values_{i}"))])
    rows = F.array(*[F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), new.alias("new"),
        _spans(f"found_{i}", f"gaps_{i}", f"values_{i}", r.min_length).alias("spans"))
        for i, (r, new) in enumerate(zip(rules, unseen, strict=True))])
    return placed.select("blob", F.inline(rows)).filter("new").drop("new")


def scanned_into(docs: DataFrame, path: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scan what the ledger at ``path`` lacks, add it there, and return the whole ledger.

    A path without a ledger starts one. Scanning the same texts again adds
    nothing; a new version of a rule scans them with that rule only. A run that
    failed halfway is finished by the next one.
    """
    spark = docs.sparkSession
    known = spark.read.parquet(path) if exists(spark, path) else None
    scanned(docs, known, rules).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _joined_back(docs: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Every row of ``docs`` as ``doc``, with the ``findings`` of its text."""
    order = F.array_position(F.lit([r.kind for r in rules]), F.col("kind")).cast("int")
    found = (ledger.filter(F.size("spans") > 0)
             .filter(F.concat_ws(":", "kind", "version").isin([f"{r.kind}:{r.version}" for r in rules]))
             .select("blob", "kind", order.alias("rank"), F.inline("spans"))
             .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind")))
                                  .alias("found")))
    rows = docs.select(F.struct("*").alias("doc"), blob().alias("blob")).join(found, "blob", "left")
    return rows.select("doc", F.coalesce(F.transform("found", lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))),
        F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("findings"))


def with_findings(docs: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` with ``findings``: the spans of its text by start, then in the rules' order.

    Every row that holds a blob gets the blob's findings; without any, an empty
    list. A column of this name is replaced.
    """
    return _joined_back(docs.drop("findings"), ledger, rules).select("doc.*", "findings")


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each found secret in ``text`` replaced by ``mark``; overlapping spans count as one."""
    rows = _joined_back(docs, saved(scanned(docs), "secrets"), RULES).select("doc", "doc.text", "findings")
    clean = F.aggregate(
        "findings", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda a, x: F.when(x["end"] <= a["at"], a).otherwise(F.struct(
            F.when(x["start"] < a["at"], a["done"]).otherwise(F.concat(
                a["done"], F.substring("text", a["at"] + 1, x["start"] - a["at"]), F.lit(mark))).alias("done"),
            x["end"].alias("at"))),
        lambda a: F.concat(a["done"], F.substring("text", a["at"] + 1, F.length("text"))))
    text = F.when(F.size("findings") == 0, F.col("text")).otherwise(clean)
    return rows.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds secrets, by kind, starting from an empty ledger."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    ledger = saved(scanned(docs), "secrets")
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(
        ":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")

    return with_findings(docs, ledger).select(
        "doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in RULES],
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
