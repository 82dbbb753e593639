"""Key phrases of review texts, scored by degree / frequency (RAKE).

Scoring follows Rose, Engel, Cramer and Cowley, "Automatic Keyword
Extraction from Individual Documents" (2010):

1. Lower-case the text. A token is a run of letters, digits or underscore,
   or a run of other non-space characters.
2. A phrase is a maximal run of word tokens that are not stop words; stop
   words and punctuation tokens end it.
3. Within one review, ``freq(w)`` counts the occurrences of word ``w`` in
   phrases and ``deg(w)`` sums the lengths of those phrases.
4. A phrase scores the sum of ``deg(w) / freq(w)`` over its words. Every
   occurrence is kept, and the list is ordered by score descending, then
   phrase ascending.

Plan shape. One Arrow function finds and scores the phrases of each review.
Nothing depends on other reviews, so no row is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Set

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators import filters

# Characters that end a phrase: neither in a word nor white space. Python counts
# the separators 1C to 1F as white space, Unicode does not.
BREAKS = re.compile(r"(?:[^\w\s]|[\x1c-\x1f])+")
# Scores are rounded so that equal sums compare equal whatever the order of
# addition.
SCORE_DIGITS = 9
# Upper bound on the stop word list, which every task gets.
MAX_STOP_WORDS = 100_000


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """Lower-cased stop words, read on the driver; refused when over ``MAX_STOP_WORDS``."""
    rows = (stop_words.select(F.lower("word").alias("word")).where(F.col("word").isNotNull())
            .distinct().limit(MAX_STOP_WORDS + 1).collect())
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"more than {MAX_STOP_WORDS} stop words")
    return sorted(r["word"] for r in rows)


def phrases(text: str, stop: Set[str]) -> list[list[str]]:
    """The phrases of a lower-case text in order, each as its words."""
    found = []
    for part in BREAKS.split(text):
        words = []
        for word in part.split():
            if word not in stop:
                words.append(word)
            elif words:
                found.append(words)
                words = []
        if words:
            found.append(words)
    return found


def key_words(text: str, stop: Set[str]) -> list[tuple[float, str]]:
    """(score, phrase) for every phrase of a lower-case text, best first, then by phrase."""
    found = phrases(text, stop)
    frequency, degree = Counter(), Counter()
    for words in found:
        for word in words:
            frequency[word] += 1
            degree[word] += len(words)
    weights = {word: degree[word] / n for word, n in frequency.items()}
    scored = [(round(sum([weights[word] for word in words]), SCORE_DIGITS), " ".join(words)) for words in found]
    return sorted(scored, key=lambda x: (-x[0], x[1]))


def score_phrases(rows: DataFrame, text_col: str, stop: list[str],
                  carry: list[str]) -> DataFrame:
    """``carry`` and ``key_words`` (ARRAY<STRUCT<score, keywords>>) of every row of ``rows``.

    One output row per input row, repeated rows included; a NULL text has no phrases.
    """
    stops = frozenset(stop)

    @F.arrow_udf("array<struct<score:double,keywords:string>>")
    def scored(texts: pa.Array) -> pa.Array:
        lists = [key_words(text or "", stops) for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, lists)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array([score for found in lists for score, _ in found], pa.float64()),
             pa.array([phrase for found in lists for _, phrase in found], pa.string())], ["score", "keywords"]))

    return rows.select(*carry, scored(F.lower(text_col)).alias("key_words"))


def review_keyphrases(reviews: DataFrame, stop: list[str],
                      carry: tuple[str, ...] = ("category", "reviewID", "asin")) -> DataFrame:
    """Key phrases of every review with a text, whatever its rating."""
    return score_phrases(filters.with_text(reviews), "reviewText", stop, list(carry))


def positive_review_keyphrases(reviews: DataFrame, stop: list[str],
                               min_rating: float = 4.0) -> DataFrame:
    """Key phrases of reviews rated ``min_rating`` or more that carry a text."""
    positive = filters.with_text(filters.positive_reviews(reviews, min_rating))
    return score_phrases(positive, "reviewText", stop,
                         ["category", "reviewID", "asin", "overall"])


def flatten_keyphrases(keyphrases: DataFrame) -> DataFrame:
    """One row per phrase occurrence: (category, reviewID, score, text)."""
    return keyphrases.select("category", "reviewID", F.inline("key_words")).select(
        "category", "reviewID", "score", F.col("keywords").alias("text"))


def keyword_weights(phrases: DataFrame, scale: float = 10.0) -> DataFrame:
    """Per (category, phrase): the summed ``scale * score`` and the occurrence count."""
    return phrases.groupBy("category", "text").agg(
        F.sum(F.col("score") * F.lit(scale)).alias("value"),
        F.count(F.lit(1)).alias("occurrences"))


def phrase_ratings(reviews: DataFrame, stop: list[str]) -> DataFrame:
    """Per (category, alphabetic phrase): the reviews that use it and how they rate.

    A phrase counts once per review. ``category_mean`` is the mean rating of all
    reviews with a text and a rating, those without a phrase included.
    """
    rated = filters.with_text(reviews).where(F.col("overall").isNotNull())
    phrases = score_phrases(rated, "reviewText", stop, ["category", "overall"]).select(
        "category", "overall", F.explode(F.array_distinct("key_words.keywords")).alias("text"))
    found = filters.alphabetic_phrases(phrases).groupBy("category", "text").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("overall") >= 4).alias("positive"),
        F.avg("overall").alias("mean_overall"))
    means = rated.groupBy("category").agg(F.avg("overall").alias("category_mean"))
    return found.join(F.broadcast(means), "category").select(
        "category", "text", "reviews", "positive", "mean_overall", "category_mean")


def top_keywords(weights: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` heaviest phrases per category; values compare rounded to 6 places."""
    w = Window.partitionBy("category").orderBy(
        F.round("value", 6).desc(), F.col("text").asc())
    return (weights.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int").alias("rank"), "text", "value"))


def alphabetic_weights(keyphrases: DataFrame, scale: float = 10.0) -> DataFrame:
    """Weights of the alphabetic phrases of saved or fresh key phrase lists."""
    return keyword_weights(filters.alphabetic_phrases(flatten_keyphrases(keyphrases)), scale)
