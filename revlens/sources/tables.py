"""Readers for the review, product and dimension tables.

Each reader applies a fixed schema, so only the declared columns are read
(column pruning reaches the scan) and a malformed record cannot change a
column's type. Parquet is the default; JSON Lines (gzipped or not) is the
format the crawl delivers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str | list[str], schema: T.StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema, in Parquet or JSON Lines."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        # Unparseable lines become all-NULL rows that the filters drop.
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path)


def read_reviews(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Review records with the fixed review schema.

    JSON Lines are decoded leniently (``raw_lines.decode_reviews``): crawled
    files hold ratings and times as numbers or as text, and image lists as
    arrays or as strings holding an array.
    """
    if fmt == "json":
        from revlens.sources import raw_lines
        return raw_lines.decode_reviews(spark.read.format("text").load(path), "value")
    return read_with_schema(spark, path, schemas.REVIEWS, fmt)


def read_products(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Product metadata records with the fixed product schema."""
    return read_with_schema(spark, path, schemas.PRODUCTS, fmt)


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """The category dimension: name, tie order and file prefixes."""
    return read_with_schema(spark, path, schemas.CATEGORIES)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """The stop word list, one lower-case word per row."""
    return read_with_schema(spark, path, schemas.STOP_WORDS)


def read_category_reviews(spark: SparkSession, paths_by_category: dict[str, str],
                          fmt: str = "json", schema: T.StructType | None = None) -> DataFrame:
    """Read one review source per category into one DataFrame tagged by category.

    The files of one category carry no category column; the category is the
    key of ``paths_by_category``.
    """
    if schema is None and fmt in ("json", "parquet"):
        parts = [read_reviews(spark, path, fmt).withColumn("category", F.lit(category))
                 for category, path in paths_by_category.items()]
        return reduce(lambda a, b: a.unionByName(b), parts)
    schema = schema or T.StructType([f for f in schemas.REVIEWS.fields if f.name != "category"])
    parts = [read_with_schema(spark, path, schema, fmt).withColumn("category", F.lit(category))
             for category, path in paths_by_category.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def tag_category(df: DataFrame, category: str | None) -> DataFrame:
    """Set ``category`` on every row when the files hold one category's records.

    Crawled files carry no category field; it is implied by the file. With
    ``category`` None the rows keep the category they were read with.
    """
    return df if category is None else df.withColumn("category", F.lit(category))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of the known tables from a folder of Parquet files."""
    readers = {
        "reviews": read_reviews,
        "products": read_products,
        "categories": read_categories,
        "stop_words": read_stop_words,
    }
    path = table_path(data_dir, name)
    if name in readers:
        return readers[name](spark, path)
    if name == "source_lines":
        return read_with_schema(spark, path, schemas.SOURCE_LINES)
    return spark.read.parquet(path)
