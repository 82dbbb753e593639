"""Incremental review jobs on Structured Streaming.

Every job reads review rows as a stream and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off without
counting a row twice or losing one. Results land in tables under a result
folder:

* aggregates run as stateful streaming aggregations in update mode; each
  micro-batch appends the changed keys to a result table whose readers keep
  the latest value per key (rule ``replace``);
* key phrase weights need per-review scoring before the per-phrase sum, so
  each micro-batch is scored as a batch and its weights are appended as
  deltas that readers sum (rule ``add``);
* the latest-version table appends each micro-batch's latest versions and
  readers keep the latest per review id (rule ``latest``);
* each micro-batch writes its own folder named by the batch id, so a batch
  replayed after a restart replaces its own output and counts nothing twice;
* closed crawl hours are appended once each to a Parquet sink, exactly once
  through the sink log;
* de-duplication keeps a 256-bit digest of every row seen in state and
  appends first copies to a Parquet sink (exactly once through the sink log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens import schemas
from revlens.functions import columns as C
from revlens.operators import filters, quality
from revlens.operators import keyphrases as kp
from revlens.operators.rating_drops import daily_ratings, rating_drops
from revlens.sources import current_table


def review_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Review files arriving in ``path`` as a stream with the fixed review schema."""
    reader = spark.readStream.schema(schemas.REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# Result tables are compacted after every this many micro-batches, so a
# reader merges at most this many batch folders onto the latest snapshot.
COMPACT_EVERY = 50


def _start(df: DataFrame, name: str, checkpoint: str, handler, mode: str = "update",
           available_now: bool = True, result_path: str | None = None) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        handler(batch, batch_id)
        if result_path and batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            result_table(name, result_path).compact(batch.sparkSession)
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(run))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_product_rating(stream: DataFrame, result_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep each product's engagement rating and purchase count current."""
    w = C.engagement_weight("image", "vote")
    agg = (filters.verified_only(stream).groupBy("category", "asin")
           .agg(F.sum(F.col("overall") * w).alias("_num"), F.sum(w).alias("_den"),
                F.count(F.lit(1)).alias("num_purchase")))

    def handler(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("category", "asin",
                            F.try_divide(F.col("_num"), F.col("_den")).alias("weighted_avg"),
                            "num_purchase")
        current_table.replace_rows(batch.sparkSession, result_path, rows,
                                   ["category", "asin"], batch_id)
    return _start(agg, "product_rating", checkpoint, handler, available_now=available_now,
                  result_path=result_path)


def start_customer_category_counts(stream: DataFrame, result_path: str, checkpoint: str,
                                   available_now: bool = True) -> StreamingQuery:
    """Keep each customer's verified review count per category current."""
    agg = (filters.verified_only(stream).groupBy("reviewerID", "category")
           .agg(F.count(F.lit(1)).alias("reviews")))

    def handler(batch: DataFrame, batch_id: int) -> None:
        current_table.replace_rows(batch.sparkSession, result_path, batch,
                                   ["reviewerID", "category"], batch_id)
    return _start(agg, "customer_category_counts", checkpoint, handler,
                  available_now=available_now, result_path=result_path)


def review_day() -> F.Column:
    """UTC calendar date of ``unixReviewTime`` (seconds), independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int"))


def start_daily_activity(stream: DataFrame, result_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Per category and review day: reviews, verified reviews and mean rating.

    There is no watermark: rows arriving years after their day still update
    it. The state holds one small row per (category, day).
    """
    agg = stream.groupBy("category", review_day().alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("verified")).alias("verified"),
        F.sum("overall").alias("_sum"), F.count("overall").alias("_n"))

    def handler(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("category", "day", "reviews", "verified",
                            F.try_divide(F.col("_sum"), F.col("_n")).alias("mean_overall"))
        current_table.replace_rows(batch.sparkSession, result_path, rows, ["category", "day"],
                                   batch_id)
    return _start(agg, "daily_activity", checkpoint, handler, available_now=available_now,
                  result_path=result_path)


def crawl_hours(reviews: DataFrame) -> DataFrame:
    """Arrivals per category and UTC hour of crawling, and how many of them were late."""
    return (reviews.groupBy("category", F.window("crawled_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(quality.is_late()).alias("late_rows"))
            .select("category", F.col("w.start").alias("window_start"), "rows", "late_rows"))


def start_crawl_volume(stream: DataFrame, result_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the hourly arrivals per category current.

    There is no watermark: every arrival counts in its own hour, however far
    out of order. The state holds one small row per category and hour.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        current_table.replace_rows(batch.sparkSession, result_path, batch, ["category", "window_start"], batch_id)
    return _start(crawl_hours(stream), "crawl_volume", checkpoint, handler, available_now=available_now,
                  result_path=result_path)


def start_closed_crawl_hours(stream: DataFrame, sink_path: str, checkpoint: str,
                             delay: str = "6 hours", available_now: bool = True) -> StreamingQuery:
    """Append each hour once, when crawls more than ``delay`` after its end have arrived.

    For readers that need rows that never change. What arrives after its hour
    was closed is counted by ``start_crawl_volume`` only.
    """
    writer = (crawl_hours(stream.withWatermark("crawled_at", delay)).writeStream
              .queryName("closed_crawl_hours").outputMode("append").format("parquet")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_closed_hours(spark: SparkSession, sink_path: str) -> DataFrame:
    """Every hour closed so far."""
    return spark.read.schema("category string, window_start timestamp, rows bigint, late_rows bigint").parquet(sink_path)


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of the whole row, as 32 bytes: equal exactly for identical rows."""
    return F.unhex(F.sha2(C.row_text(df), 256))


DEDUPE_COLUMNS = ["reviewID", "category", "asin", "reviewerID", "overall", "verified", "vote",
                  "reviewText", "unixReviewTime", "crawled_at"]


def start_review_dedupe(stream: DataFrame, sink_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Pass each distinct review row on once; later identical copies are dropped.

    State keeps only the row digest, never the row, so it grows by 32 bytes
    per distinct row.
    """
    keyed = stream.withColumn("_digest", row_digest(stream))
    firsts = keyed.dropDuplicates(["_digest"]).select(*DEDUPE_COLUMNS)
    writer = (firsts.writeStream.queryName("review_dedupe").outputMode("append")
              .format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_rating_drops(stream: DataFrame, result_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the daily ratings of every product current, from which ``read_rating_drops`` reports drops.

    The state holds one small row per product and day, without a watermark:
    ratings count on their own day in whatever order they arrive.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        current_table.replace_rows(batch.sparkSession, result_path, batch, ["category", "asin", "day"], batch_id)
    return _start(daily_ratings(stream), "rating_drops", checkpoint, handler, available_now=available_now,
                  result_path=result_path)


def read_rating_drops(spark: SparkSession, result_path: str, days: int = 90, min_ratings: int = 5,
                      drop: float = 1.0) -> DataFrame:
    """Each product whose ratings have dropped so far, once, for the first day of it."""
    daily = read_result(spark, "rating_drops", result_path, ["category", "asin", "day", "stars", "ratings"])
    return rating_drops(daily, days, min_ratings, drop)


def start_latest_reviews(stream: DataFrame, result_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Maintain the current-version review table by merging each micro-batch."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        current_table.merge_latest(batch.sparkSession, result_path, batch, batch_id)
    return _start(stream, "latest_reviews", checkpoint, handler, mode="append",
                  available_now=available_now,
                  result_path=result_path)


def start_keyword_weights(stream: DataFrame, stop: list[str], result_path: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-category weights of alphabetic phrases of positive reviews current."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        weights = kp.alphabetic_weights(kp.positive_review_keyphrases(batch, stop))
        current_table.add_rows(batch.sparkSession, result_path, weights, ["category", "text"],
                               ["value", "occurrences"], batch_id)
    return _start(stream, "keyword_weights", checkpoint, handler, mode="append",
                  available_now=available_now,
                  result_path=result_path)


# The result table each job maintains: its key and merge rule.
RESULT_TABLES = {
    "product_rating": (["category", "asin"], "replace", []),
    "customer_category_counts": (["reviewerID", "category"], "replace", []),
    "daily_activity": (["category", "day"], "replace", []),
    "crawl_volume": (["category", "window_start"], "replace", []),
    "rating_drops": (["category", "asin", "day"], "replace", []),
    "latest_reviews": (["reviewID"], "latest", []),
    "keyword_weights": (["category", "text"], "add", ["value", "occurrences"]),
}


def result_table(job: str, result_path: str) -> current_table.ResultTable:
    """The result table of streaming job ``job`` at ``result_path``."""
    keys, rule, sums = RESULT_TABLES[job]
    return current_table.ResultTable(result_path, keys, rule, sums)


def read_result(spark: SparkSession, job: str, result_path: str, columns: list[str]) -> DataFrame:
    """The current rows of a streaming job's result table."""
    table = result_table(job, result_path).read(spark)
    if table is None:
        raise FileNotFoundError(f"no result table at {result_path}")
    return table.select(*columns)
