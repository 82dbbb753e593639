"""The command-line jobs on small JSON Lines inputs."""

from __future__ import annotations

import gzip
import json
import os

from revlens import schemas
from revlens.__main__ import main
from revlens.plans import preferences
from revlens.sources import raw_lines, results


def write_lines(path: str, rows: list) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as f:
        for r in rows:
            f.write((r if isinstance(r, str) else json.dumps(r)) + "\n")


def test_customer_preferences_from_one_source_per_category(spark, scratch):
    # Review lines made up for the test, one source per category.
    office = os.path.join(scratch, "reviews", "office", "a.json.gz")
    movies = os.path.join(scratch, "reviews", "movies", "a.json.gz")
    write_lines(office, [{"reviewerID": "U1", "verified": True, "asin": "A"},
                         {"reviewerID": "U1", "verified": True, "asin": "B"},
                         {"reviewerID": "U2", "verified": False, "asin": "A"}, "{broken"])
    write_lines(movies, [{"reviewerID": "U1", "verified": True, "asin": "M"},
                         {"reviewerID": "U2", "verified": True, "asin": "M"}])
    out = os.path.join(scratch, "prefs")
    code = main(["--master", "local[2]", "customer-preferences",
                 "--review", f"office={os.path.dirname(office)}",
                 "--review", f"movies={os.path.dirname(movies)}", "--out", out])
    assert code == 0
    got = {r["reviewerID"]: (r["office_count"], r["movies_count"], r["most_often"]) for r in
           preferences.read_preferences(spark, out, ["office", "movies"]).collect()}
    assert got == {"U1": (2, 1, "office"), "U2": (0, 1, "movies")}


def test_ingest_writes_three_folders(spark, scratch):
    # Crawl lines made up for the test, with a blank and a truncated line.
    src = os.path.join(scratch, "lines", "reviews", "office", "x.json.gz")
    write_lines(src, [{"overall": 5.0, "asin": "A"}, "", '{"overall": 4.0, "asin": '])
    out = os.path.join(scratch, "ingested")
    assert main(["--master", "local[2]", "ingest", "--lines", os.path.join(scratch, "lines"),
                 "--out", out]) == 0
    folders = raw_lines.latest_ingest(spark, out)
    quarantine = spark.read.schema(schemas.QUARANTINE).parquet(folders["quarantine"])
    assert sorted(r["reason"] for r in quarantine.collect()) == ["empty", "not_json"]
    parsed = spark.read.parquet(folders["reviews"]).collect()
    assert [(r["category"], r["asin"], r["overall"]) for r in parsed] == [("office", "A", 5.0)]


def test_text_weighted_appraisal_reads_images_as_json_text(spark, scratch):
    # Reviews and listings made up for the test; images come both as arrays
    # and as strings holding an array.
    reviews = os.path.join(scratch, "tw", "reviews", "a.json.gz")
    products = os.path.join(scratch, "tw", "meta", "a.json.gz")
    write_lines(reviews, [
        {"category": "office", "asin": "A", "reviewerID": "U1", "overall": 5.0, "verified": True,
         "reviewText": "great pen", "image": ["x", "y"]},
        {"category": "office", "asin": "A", "reviewerID": "U2", "overall": 1.0, "verified": True,
         "reviewText": "bad", "image": "[\"z\"]"},
    ])
    write_lines(products, [{"category": "office", "asin": "A", "title": "Pen"}])
    out = os.path.join(scratch, "tw", "out")
    assert main(["--master", "local[2]", "text-weighted-appraisal", "--reviews",
                 os.path.dirname(reviews), "--products", os.path.dirname(products),
                 "--out", out]) == 0
    rows = results.read_result_csv(spark, out, schemas.APPRAISAL_LISTS).collect()
    best = [r for r in rows if r["list"] == "best_rated"][0]
    # Weights: 2 words + 2 images = 4 and 1 word + 1 image = 2, so (5*4 + 1*2) / 6.
    assert best["product_name"] == "Pen" and abs(best["final_weighted_avg"] - 22 / 6) < 1e-12
    assert best["num_purchases"] == 2


def test_appraisal_of_one_category_files(spark, scratch):
    # Crawled lines made up for the test: no category field in the records.
    reviews = os.path.join(scratch, "one", "reviews", "a.json.gz")
    products = os.path.join(scratch, "one", "meta", "a.json.gz")
    write_lines(reviews, [{"asin": "A", "overall": 4.0, "verified": True, "vote": "2"}] * 3)
    write_lines(products, [{"asin": "A", "title": "Desk lamp"}])
    out = os.path.join(scratch, "one", "out")
    assert main(["--master", "local[2]", "engagement-appraisal", "--reviews",
                 os.path.dirname(reviews), "--products", os.path.dirname(products),
                 "--more-than", "2", "--category", "home_garden", "--out", out]) == 0
    rows = results.read_result_csv(spark, out, schemas.APPRAISAL_LISTS).collect()
    assert {(r["category"], r["list"], r["product_name"], r["num_purchases"]) for r in rows} == {
        ("home_garden", "most_purchased", "Desk lamp", 3), ("home_garden", "best_rated", "Desk lamp", 3)}


def test_keyphrase_and_regression_commands(spark, sf0001, scratch):
    from revlens.plans import keywords
    out = os.path.join(scratch, "kp")
    assert main(["--master", "local[2]", "positive-review-keyphrases", "--format", "parquet",
                 "--reviews", os.path.join(sf0001, "reviews.parquet"),
                 "--stop-words", os.path.join(sf0001, "stop_words.parquet"), "--out", out]) == 0
    saved = keywords.read_keyphrases(spark, out)
    positive = spark.read.parquet(os.path.join(sf0001, "reviews.parquet")).where(
        "overall >= 4 AND reviewText IS NOT NULL").count()
    assert saved.count() == positive
    out = os.path.join(scratch, "reg")
    assert main(["--master", "local[2]", "purchase-regression", "--format", "parquet",
                 "--reviews", os.path.join(sf0001, "reviews.parquet"),
                 "--products", os.path.join(sf0001, "products.parquet"), "--out", out]) == 0
    rows = results.read_result_csv(spark, out, schemas.REGRESSION_OUTPUT).collect()
    kinds = {r["type"] for r in rows}
    assert kinds <= {"actual", "prediction"}
    assert sum(r["type"] == "actual" for r in rows) == sum(r["type"] == "prediction" for r in rows)
