"""Key phrase extraction against hand-worked cases and a brute-force scorer."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from rake_brute import key_words as brute_key_words
from revlens import schemas
from revlens.operators import filters
from revlens.operators import keyphrases as kp
from revlens.plans import keywords
from revlens.sources import tables

SMALL_STOP = ["the", "is", "and", "it"]


def small_reviews(spark):
    # Review texts made up for the test.
    rows = [
        ("r1", "office", "A", 5.0, "The gel pen is smooth and the gel ink is dark."),
        ("r2", "office", "A", 4.0, "Gel pen, 10 pack. Pen!"),
        ("r3", "office", "B", 4.0, "Smooth. Smooth."),
        ("r4", "office", "B", 5.0, "It is the."),
        ("r5", "office", "B", 3.0, "Average pen"),
        ("r6", "office", "C", 5.0, None),
        ("r3", "office", "B", 4.0, "Smooth. Smooth."),
        ("r7", "movies", "D", 5.0, ""),
        ("r8", "movies", "D", 5.0, "Café crème, naïve 東京 tower!! ok_ok"),
    ]
    schema = "reviewID string, category string, asin string, overall double, reviewText string"
    return spark.createDataFrame(rows, schema)


def test_hand_worked_scores(spark):
    out = {r["reviewID"]: [(e["score"], e["keywords"]) for e in r["key_words"]]
           for r in kp.positive_review_keyphrases(small_reviews(spark), SMALL_STOP).collect()}
    assert out["r1"] == [(4.0, "gel ink"), (4.0, "gel pen"), (1.0, "dark"), (1.0, "smooth")]
    assert out["r2"] == [(4.0, "10 pack"), (3.5, "gel pen"), (1.5, "pen")]
    assert out["r3"] == [(1.0, "smooth"), (1.0, "smooth")]
    assert out["r4"] == []
    assert out["r7"] == []
    assert "r5" not in out and "r6" not in out


def test_repeated_rows_stay_repeated(spark):
    rows = kp.positive_review_keyphrases(small_reviews(spark), SMALL_STOP).collect()
    assert Counter(r["reviewID"] for r in rows)["r3"] == 2
    assert len(rows) == 7


def test_keyword_weights_small(spark):
    weights = {(r["text"]): (r["value"], r["occurrences"]) for r in
               kp.alphabetic_weights(kp.positive_review_keyphrases(small_reviews(spark), SMALL_STOP))
               .where("category = 'office'").collect()}
    assert weights["gel pen"] == (75.0, 2)
    assert weights["gel ink"] == (40.0, 1)
    assert weights["smooth"] == (50.0, 5)
    assert weights["pen"] == (15.0, 1)
    assert weights["dark"] == (10.0, 1)
    assert "10 pack" not in weights


def test_non_ascii_letters_are_words_but_not_alphabetic(spark):
    row = [r for r in kp.positive_review_keyphrases(small_reviews(spark), SMALL_STOP).collect()
           if r["reviewID"] == "r8"][0]
    phrases = sorted(e["keywords"] for e in row["key_words"])
    assert phrases == sorted(["café crème", "naïve 東京 tower", "ok_ok"])
    flat = filters.alphabetic_phrases(kp.flatten_keyphrases(
        kp.positive_review_keyphrases(small_reviews(spark), SMALL_STOP)))
    texts = {r["text"] for r in flat.where("reviewID = 'r8'").collect()}
    assert texts == set()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    reviews = tables.load(spark, data_dir, "reviews")
    stop = kp.stop_word_list(tables.load(spark, data_dir, "stop_words"))
    got = Counter(
        (r["reviewID"], r["asin"], tuple((e["score"], e["keywords"]) for e in r["key_words"]))
        for r in kp.review_keyphrases(reviews, stop).collect())
    want = Counter(
        (r["reviewID"], r["asin"], tuple(brute_key_words(r["reviewText"], set(stop))))
        for r in reviews.where("reviewText IS NOT NULL").select("reviewID", "asin", "reviewText").collect())
    assert got == want


def test_weights_match_brute_force(spark, sf001):
    reviews = tables.load(spark, sf001, "reviews")
    stop = kp.stop_word_list(tables.load(spark, sf001, "stop_words"))
    got = {(r["category"], r["text"]): (round(r["value"], 6), r["occurrences"])
           for r in kp.alphabetic_weights(kp.positive_review_keyphrases(reviews, stop)).collect()}
    acc: dict = defaultdict(lambda: [0.0, 0])
    rows = reviews.where("overall >= 4 AND reviewText IS NOT NULL").select(
        "category", "reviewText").collect()
    import re
    for r in rows:
        for score, phrase in brute_key_words(r["reviewText"], set(stop)):
            if re.fullmatch(r"[a-z\s]+", phrase):
                acc[(r["category"], phrase)][0] += 10 * score
                acc[(r["category"], phrase)][1] += 1
    want = {k: (round(v[0], 6), v[1]) for k, v in acc.items()}
    assert got == want


def test_json_round_trip(spark, sf0001, scratch):
    original = kp.positive_review_keyphrases(tables.load(spark, sf0001, "reviews"), kp.stop_word_list(
        tables.load(spark, sf0001, "stop_words")))
    out = os.path.join(scratch, "kp")
    keywords.write_keyphrases(original, out)
    back = keywords.read_keyphrases(spark, out)

    def norm(df):
        return Counter(
            (r["category"], r["reviewID"], r["asin"], r["overall"],
             tuple((e["score"], e["keywords"]) for e in r["key_words"])) for r in df.collect())
    assert norm(back) == norm(original)
    assert back.schema == schemas.REVIEW_KEY_PHRASES
