"""Titles that share most of their words, found by an exact set-similarity join."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import salted_join
from revlens.operators.pairs import pairs_within
from revlens.session import saved

WORD = r"(?:\p{L}\p{M}*|\p{Nd})+"


def folded(text: Column | str) -> Column:
    """``text`` without differences of case and of composed or separate accents."""
    def fold(value: str | None) -> str | None:
        return value and unicodedata.normalize("NFC", unicodedata.normalize("NFD", value).casefold())

    @F.arrow_udf("string")
    def fold_all(texts: pa.Array) -> pa.Array:
        return pa.array([fold(t.as_py()) for t in texts], pa.string())

    return fold_all(text)


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """(category, a_set, b_set, similarity) of all sets that share ``least`` of their words or more.

    ``sets`` has category, a number ``set`` and its different, sorted ``words``.
    A short set is only this similar to sets with one word more or less: any
    other difference is too much for it. Such a pair is found as the larger set
    without that word. Longer sets are compared by ``similar_long_sets``.
    """
    def is_long(size: Column) -> Column:
        # Two words of difference are allowed from this size on.
        return size * (1 - least) >= 2 * least - 1e-9

    size = F.size("words")
    less = (sets.where((size > 1) & ~is_long(size - 1) & (size - 1 >= least * size - 1e-9))
            .select("category", F.col("set").alias("b_set"), F.explode(F.transform(
                "words", lambda word: F.array_remove("words", word))).alias("words")))
    short = less.join(sets.withColumnRenamed("set", "a_set"), ["category", "words"]).select(
        "category", "a_set", "b_set", (size / (size + 1)).alias("similarity"))
    return short.unionByName(similar_long_sets(sets.where(is_long(size)), least))


def similar_long_sets(sets: DataFrame, least: float) -> DataFrame:
    """What ``similar_sets`` returns, for sets of many words.

    Words are ordered from rare to common, and an empty word that all sets have
    comes last. Two sets this similar share two of their first few words, and the
    first two that they share are among these for both, so each pair is compared
    once, under those two.
    """
    words = sets.select("category", "set", F.explode("words").alias("word"))
    counts = words.groupBy("category", "word").agg(F.count(F.lit(1)).alias("rows"))
    counts = saved(counts, "title-words")
    ranked = salted_join(words, counts.withColumnRenamed("rows", "sets"), ["category", "word"], counts)
    ordered = ranked.groupBy("category", "set").agg(F.concat(F.transform(
        F.sort_array(F.collect_list(F.struct("sets", "word"))), lambda x: x["word"]), F.array(F.lit(""))).alias("words"))
    # What is lost by rounding must not shorten the prefix.
    size = F.size("words") - 1
    prefix = F.slice("words", F.lit(1), size - F.ceil(least * size - 1e-9).cast("int") + 2)
    twos = F.flatten(F.transform(prefix, lambda one, i: F.transform(
        F.slice(prefix, i + 2, F.size(prefix)), lambda two: F.array(one, two))))
    keyed = saved(ordered.select("category", "set", "words", F.explode(twos).alias("rarest")), "title-prefixes")
    a, b = F.size("a_words") - 1, F.size("b_words") - 1
    near = (F.least(a, b) >= least * F.greatest(a, b) - 1e-9)
    shared = F.array_intersect("a_words", "b_words")
    met = pairs_within(keyed, ["category", "rarest"], "set", near & (F.slice(shared, 1, 2) == F.col("rarest")))
    both = F.size(shared) - 1
    return met.select("category", "a_set", "b_set", (both / (a + b - both)).alias("similarity")).where(
        F.col("similarity") >= least)


def same_product_titles(products: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of different titles of a category whose words are the same for the most part.

    Words are runs of letters and digits of any script, as a set. Their
    similarity is the number of words in both titles divided by that in either.
    ``products`` counts the asins listed under one of the two. Titles without
    words are in no pair.
    """
    listed = saved(products.where(F.col("title").isNotNull()).select("category", "title", "asin").distinct(), "listings")
    titles = listed.groupBy("category", "title").agg(F.count("asin").alias("asins"))
    titles = saved(titles.withColumn("words", F.array_sort(F.array_distinct(
        F.regexp_extract_all(folded("title"), F.lit(WORD), F.lit(0))))).where(F.size("words") > 0), "titles")
    sets = saved(titles.select("category", "words").distinct().withColumn("set", F.monotonically_increasing_id()),
                 "word-sets")
    titled = saved(titles.join(sets, ["category", "words"]).select("category", "title", "set"), "titled-sets")
    equal = pairs_within(titled, ["category", "set"], "title").select(
        "category", "a_title", "b_title", F.lit(1.0).alias("similarity"))
    near = similar_sets(sets, min_similarity)
    for side in ("a", "b"):
        near = near.join(titled.select("category", F.col("set").alias(f"{side}_set"),
                                       F.col("title").alias(f"{side}_title")), ["category", f"{side}_set"])
    pairs = equal.unionByName(near.select(
        "category", F.least("a_title", "b_title").alias("a_title"), F.greatest("a_title", "b_title").alias("b_title"),
        "similarity"))
    twice = (pairs_within(listed.where(F.col("asin").isNotNull()), ["category", "asin"], "title")
             .groupBy("category", "a_title", "b_title").agg(F.count(F.lit(1)).alias("both")))
    for side in ("a", "b"):
        pairs = pairs.join(titles.select("category", F.col("title").alias(f"{side}_title"),
                                         F.col("asins").alias(f"{side}_asins")), ["category", f"{side}_title"])
    return pairs.join(twice, ["category", "a_title", "b_title"], "left").select(
        "category", F.col("a_title").alias("title"), F.col("b_title").alias("other_title"), "similarity",
        (F.col("a_asins") + F.col("b_asins") - F.coalesce("both", F.lit(0))).alias("products"))
