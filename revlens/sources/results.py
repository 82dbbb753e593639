"""Writers and readers for result extracts (CSV and JSON Lines).

Results are written by the executors in parallel, each write into a fresh
run folder below the output path; readers take the newest finished run, so a
rerun replaces what readers see without deleting earlier files.
CSV uses RFC 4180 quoting, so titles holding commas, double quotes or line
breaks survive a round trip; NULL is written as an empty field and an empty
string as ``""``, so the two stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources import runs

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "encoding": "UTF-8",
    # The writer trims values by default; padded titles and ids must survive.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Stands for a quoted empty field while reading, so that it is not taken for
# NULL (the reader compares values with ``nullValue`` after parsing).
EMPTY_MARK = "\u0000"


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Save ``df`` as CSV with a header as the newest run below ``path``; returns the run."""
    run = runs.fresh_run(path)
    writer = df.write.mode("errorifexists").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(run)
    return run


def read_result_csv(spark: SparkSession, path: str, schema: T.StructType,
                    index_prefix: str = "Unnamed") -> DataFrame:
    """Reload a saved result with a declared schema.

    ``path`` is an output folder (its newest finished run is read) or a
    folder of CSV files. A leading index column (named ``Unnamed: 0`` by
    some writers) is dropped: the header line is read first, and when its
    first name starts with ``index_prefix`` the declared schema is widened by
    that column, which is dropped after reading.
    """
    path = runs.latest_run(spark, path)
    header = (spark.read.options(**CSV_OPTIONS).option("multiLine", "false")
              .text(path).limit(1).collect())
    names: list[str] = []
    if header:
        names = [n.strip().strip('"') for n in header[0][0].split(",")]
    read_schema = schema
    dropped = [n for n in names[:1] if n.startswith(index_prefix)]
    if dropped:
        read_schema = T.StructType([T.StructField(dropped[0], T.StringType())] + schema.fields)
    df = (spark.read.options(**CSV_OPTIONS).option("enforceSchema", "true")
          .option("emptyValue", EMPTY_MARK).schema(read_schema).csv(path))
    # A quoted empty field reads as the marker, then becomes "" again; an
    # unquoted empty field is NULL.
    restored = [F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, T.StringType) else F.col(f.name)
                for f in df.schema.fields if f.name not in dropped]
    return df.select(*restored)


def write_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Save ``df`` as JSON Lines as the newest run below ``path``; returns the run."""
    run = runs.fresh_run(path)
    writer = df.write.mode("errorifexists").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(run)
    return run


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reload JSON Lines (the newest finished run below ``path``) with a declared schema."""
    return spark.read.schema(schema).json(runs.latest_run(spark, path))
