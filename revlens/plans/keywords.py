"""Key phrase jobs: per-review phrase lists, their weights and the word-cloud list.

The extraction job saves each category's lists as JSON Lines; the weight and
word-cloud reports reload those files with a declared schema, as the
dashboard does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens import schemas
from revlens.operators import filters
from revlens.operators import keyphrases as kp
from revlens.session import work_path
from revlens.sources import results, tables


def write_keyphrases(keyphrases: DataFrame, output_path: str) -> None:
    """Save per-review phrase lists as JSON Lines, one folder per category."""
    results.write_json(keyphrases, output_path, partition_by=["category"])


def read_keyphrases(spark: SparkSession, path: str) -> DataFrame:
    """Reload saved phrase lists with their declared schema."""
    df = results.read_json_lines(spark, path, schemas.REVIEW_KEY_PHRASES)
    return df.select(*[f.name for f in schemas.REVIEW_KEY_PHRASES.fields])


def run_positive_review_keyphrases(spark: SparkSession, reviews_path: str,
                                   stop_words_path: str, output_path: str,
                                   fmt: str = "parquet", min_rating: float = 4.0,
                                   category: str | None = None) -> DataFrame:
    """Job entry point: score positive reviews' phrases and save them per category.

    ``category`` tags every row when the files hold one category's records.
    """
    reviews = tables.tag_category(tables.read_reviews(spark, reviews_path, fmt), category)
    stop = kp.stop_word_list(tables.read_stop_words(spark, stop_words_path))
    write_keyphrases(kp.positive_review_keyphrases(reviews, stop, min_rating), output_path)
    return read_keyphrases(spark, output_path)


def keyword_cloud(keyphrases: DataFrame, k: int = 100, scale: float = 10.0) -> DataFrame:
    """The ``k`` heaviest alphabetic phrases per category."""
    return kp.top_keywords(kp.alphabetic_weights(keyphrases, scale), k)


def _stop(spark: SparkSession, data_dir: str) -> list[str]:
    return kp.stop_word_list(tables.load(spark, data_dir, "stop_words"))


def _positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return kp.positive_review_keyphrases(tables.load(spark, data_dir, "reviews"),
                                         _stop(spark, data_dir))


def _saved_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_positive_review_keyphrases(
        spark, tables.table_path(data_dir, "reviews"), tables.table_path(data_dir, "stop_words"),
        work_path(spark, "positive_review_keyphrases"))


def review_keyphrases_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored key phrases of every review with a text."""
    return kp.review_keyphrases(tables.load(spark, data_dir, "reviews"), _stop(spark, data_dir))


def positive_review_keyphrases_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored key phrases of positive reviews, saved per category as JSON Lines and reloaded."""
    return _saved_positive(spark, data_dir)


def keyphrase_json_round_trip_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive reviews' key phrase lists after a JSON Lines round trip."""
    return _saved_positive(spark, data_dir)


def flattened_keyphrases_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key phrase occurrence of positive reviews."""
    return kp.flatten_keyphrases(_positive(spark, data_dir))


def alphabetic_phrases_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key phrase occurrences made only of letters and white space."""
    return filters.alphabetic_phrases(kp.flatten_keyphrases(_positive(spark, data_dir)))


def keyword_weights_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total weight and count of every alphabetic key phrase per category."""
    return kp.alphabetic_weights(_positive(spark, data_dir))


def keyword_cloud_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 heaviest key phrases per category, from the saved lists."""
    return keyword_cloud(_saved_positive(spark, data_dir))


def keyphrase_ratings_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reviews that use a phrase rate, per category and phrase."""
    return kp.phrase_ratings(tables.load(spark, data_dir, "reviews"), _stop(spark, data_dir))
