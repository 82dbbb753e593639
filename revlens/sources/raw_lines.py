"""Raw JSON Lines ingestion: parse crawl lines into review and product rows.

Each source line is parsed by ``from_json`` with every field read as text
and a corrupt-record column, so a malformed or type-mismatched field never
voids the whole row; the text is then cast with the same rules the rating
jobs use. Lines that cannot become a usable row are routed to a quarantine
table with the first failing reason. Everything is a narrow projection: no
shuffle, and files are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens import schemas
from revlens.functions import columns as C
from revlens.session import saved
from revlens.sources import runs

REVIEW_PREFIX = "reviews/"
META_PREFIX = "meta/"
BOM = "\ufeff"
# A JSON number or numeric text: optional sign, digits, fraction, exponent.
NUMBER_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
QUARANTINE_REASONS = ["empty", "not_json", "missing_asin", "bad_rating"]

_CORRUPT = "_corrupt_line"


def read_source_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read every JSON Lines file (gzipped or not) below ``root`` as raw lines.

    ``source_file`` is the file's path relative to ``root``, such as
    ``reviews/office/part-0.json.gz``, which is where the category comes
    from. ``line_id`` is unique within the read; a gzipped file is one task,
    so its lines are numbered in file order.
    """
    base = root.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    raw = spark.read.format("text").option("recursiveFileLookup", "true").load(root)
    relative = F.regexp_extract(F.col("_metadata.file_path"), r"\Q" + base + r"\E/(.*)$", 1)
    return raw.select(F.monotonically_increasing_id().alias("line_id"),
                      relative.alias("source_file"),
                      F.col("value").alias("line"))


def category_of(source_file: Column | str = "source_file") -> Column:
    """The second path segment: ``reviews/<category>/...`` -> ``<category>``."""
    s = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.element_at(F.split(s, "/"), 2)


def _strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^" + BOM, "")


def _trim_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _decoded(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``_j`` (the named fields as text) and ``_object`` (the line is a JSON object)."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields]
                          + [T.StructField(_CORRUPT, T.StringType())])
    body = _strip_bom(F.col("line"))
    trimmed = _trim_space(body)
    parsed = F.from_json(body, schema, {"mode": "PERMISSIVE",
                                        "columnNameOfCorruptRecord": _CORRUPT})
    is_object = (trimmed.startswith("{") & trimmed.endswith("}")
                 & parsed.isNotNull() & parsed[_CORRUPT].isNull())
    return lines.withColumn("_j", parsed).withColumn("_object", F.coalesce(is_object, F.lit(False)))


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double"))


def _review_fields(j: Column) -> list[Column]:
    image = j["image"]
    return [
        _number(j["overall"]).alias("overall"),
        F.when(j["verified"] == "true", F.lit(True))
         .when(j["verified"] == "false", F.lit(False)).alias("verified"),
        j["vote"].alias("vote"),
        C.parse_images(image).alias("image"),
        j["reviewerID"].alias("reviewerID"),
        j["asin"].alias("asin"),
        j["reviewerName"].alias("reviewerName"),
        j["reviewText"].alias("reviewText"),
        j["summary"].alias("summary"),
        j["reviewTime"].alias("reviewTime"),
        C.parse_seconds(j["unixReviewTime"]).alias("unixReviewTime"),
    ]


def _review_field_names() -> list[str]:
    return [f.name for f in schemas.RAW_REVIEW_LINE.fields]


def decode_reviews(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Review rows with the fixed review schema from JSON text, read leniently.

    Every field is read as text and then cast with the parsing rules above,
    so a rating written as text, an image list held in a string or a time
    written as text are kept rather than lost. Lines that are not JSON
    objects give no row.
    """
    extra = ["reviewID", "category", "style", "crawled_at"]
    decoded = _decoded(lines.withColumnRenamed(line_col, "line"),
                       _review_field_names() + extra).where("_object")
    j = F.col("_j")
    by_name = {name: col for name, col in zip(_review_field_names(), _review_fields(j))}
    out = {
        "reviewID": j["reviewID"],
        "category": j["category"],
        "style": F.from_json(j["style"], schemas.STYLE),
        "crawled_at": F.try_to_timestamp(j["crawled_at"]),
    }
    return decoded.select(*[(by_name[f.name] if f.name in by_name else out[f.name].alias(f.name))
                            for f in schemas.REVIEWS.fields])


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Review rows from raw lines of ``reviews/<category>/...`` files.

    One row per line that is a JSON object; empty or non-object lines give
    no row. Repeated lines keep their own ``line_id``.
    """
    reviews = lines.where(F.col("source_file").startswith(REVIEW_PREFIX))
    decoded = _decoded(reviews, _review_field_names()).where("_object")
    return decoded.select("line_id", category_of().alias("category"), *_review_fields(F.col("_j")))


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Product rows from raw lines of ``meta/<category>/...`` files."""
    meta = lines.where(F.col("source_file").startswith(META_PREFIX))
    decoded = _decoded(meta, ["asin", "title", "price", "brand"]).where("_object")
    return decoded.select("line_id", category_of().alias("category"), *_product_fields(F.col("_j")))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become a usable row, with the first failing reason.

    Reasons in order: 'empty' (blank after trimming), 'not_json' (not a JSON
    object after dropping a byte-order mark), 'missing_asin', and for review
    lines 'bad_rating' (overall missing, unreadable or outside 1 to 5).
    """
    return (_decoded(lines, ["asin", "overall"]).withColumn("reason", _reason())
            .where(F.col("reason").isNotNull()).select("line_id", "source_file", "reason", "line"))


def _reason() -> Column:
    """Why a decoded line is no usable row; NULL if it is one."""
    body = _trim_space(_strip_bom(F.col("line")))
    asin = F.col("_j")["asin"]
    rating = _number(F.col("_j")["overall"])
    is_review = F.col("source_file").startswith(REVIEW_PREFIX)
    return (F.when(body == "", F.lit("empty"))
            .when(~F.col("_object"), F.lit("not_json"))
            .when(asin.isNull() | (F.trim(asin) == ""), F.lit("missing_asin"))
            .when(is_review & (rating.isNull() | (rating < 1) | (rating > 5)), F.lit("bad_rating")))


def _product_fields(j: Column) -> list[Column]:
    return [j[name].alias(name) for name in ("asin", "title", "price", "brand")]


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Every line decoded once: (line_id, source_file, category, digest, reason, line, review, product).

    ``review`` and ``product`` hold the fields of a JSON object in a file of that
    kind. ``reason`` is that of ``quarantine_bad_lines``; ``line`` is kept where it
    is set. ``digest`` tells different lines apart.
    """
    j = F.col("_j")
    path, is_object = F.col("source_file"), F.col("_object")
    return _decoded(lines, [*_review_field_names(), "title", "price", "brand"]).withColumn("reason", _reason()).select(
        "line_id", "source_file", category_of().alias("category"), F.unhex(F.sha2("line", 256)).alias("digest"),
        "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        F.when(is_object & path.startswith(REVIEW_PREFIX), F.struct(*_review_fields(j))).alias("review"),
        F.when(is_object & path.startswith(META_PREFIX), F.struct(*_product_fields(j))).alias("product"))


def run_ingest(spark: SparkSession, lines: DataFrame, output_path: str) -> dict[str, str]:
    """Write parsed reviews, parsed products and quarantined lines to their own folders.

    The folders are ``reviews``, ``products`` and ``quarantine`` inside a new
    run folder below ``output_path`` (see ``sources.runs``); the quarantine
    is marked finished last, so a finished quarantine means a finished run.
    Each line is decoded once. Returns the three folder paths.
    """
    decoded = saved(decoded_lines(lines), "decoded-lines")
    run = runs.fresh_run(output_path)
    paths = {name: f"{run}/{name}" for name in ("reviews", "products", "quarantine")}
    for kind, name in (("review", "reviews"), ("product", "products")):
        (decoded.where(F.col(kind).isNotNull()).select("line_id", "category", f"{kind}.*")
         .write.partitionBy("category").parquet(paths[name]))
    (decoded.where(F.col("reason").isNotNull()).select("line_id", "source_file", "reason", "line")
     .write.parquet(paths["quarantine"]))
    return paths


def latest_ingest(spark: SparkSession, output_path: str) -> dict[str, str]:
    """Folders of the newest finished ingest run below ``output_path``."""
    done = [r for r in runs.child_folders(spark, output_path, runs.RUN_PREFIX)
            if runs.committed_children(spark, f"{output_path.rstrip('/')}/{r}", "quarantine")]
    if not done:
        raise FileNotFoundError(f"no finished ingest run below {output_path}")
    run = f"{output_path.rstrip('/')}/{done[-1]}"
    return {name: f"{run}/{name}" for name in ("reviews", "products", "quarantine")}
