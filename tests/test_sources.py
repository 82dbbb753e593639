"""Round trips and table maintenance: CSV, canonical table, latest versions, raw lines."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators.latest import latest_versions
from revlens.sources import current_table, file_load, raw_lines, results, tables


def test_csv_round_trip_keeps_awkward_titles(spark, scratch):
    # Titles made up for the test.
    rows = [("office", "best_rated", 1, 'Pen, "Gel" 0.7mm', 12, 4.5),
            ("office", "best_rated", 2, "Two\nlines", 3, None),
            ("office", "best_rated", 3, "", 2, 1.0),
            ("office", "best_rated", 4, None, 1, 2.0),
            ("home_garden", "most_purchased", 1, "  padded  ", 9, 3.25),
            ("movies", "most_purchased", 1, "Café & Co \U0001F600", 7, 5.0)]
    df = spark.createDataFrame(rows, schemas.APPRAISAL_LISTS)
    path = os.path.join(scratch, "lists")
    results.write_csv(df, path)
    results.write_csv(df, path)  # a rerun replaces the earlier output
    back = results.read_result_csv(spark, path, schemas.APPRAISAL_LISTS)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_csv_index_column_is_dropped(spark, scratch):
    path = os.path.join(scratch, "indexed")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write(",category,list,rank,product_name,num_purchases,final_weighted_avg\n")
        f.write('0,office,best_rated,1,"A, b",3,4.0\n')
    with open(os.path.join(path, "part-0.csv")) as f:
        text = f.read().replace(",category", "Unnamed: 0,category", 1)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write(text)
    back = results.read_result_csv(spark, path, schemas.APPRAISAL_LISTS)
    assert back.columns == [f.name for f in schemas.APPRAISAL_LISTS.fields]
    assert back.collect()[0]["product_name"] == "A, b"


def review_rows(spark):
    # Reviews made up for the test.
    t = dt.datetime(2020, 1, 1, 12, 0, 0)
    rows = [
        ("r1", "office", "A", "U1", 5.0, True, "3", ["x"], "good pen", 1577836800, t),
        ("r1", "office", "A", "U1", 5.0, True, "3", ["x"], "good pen", 1577836800, t),
        ("r2", "movies", "B", None, None, None, None, None, None, 1577836800, t),
        ("r3", "movies", "B", "U2", 4.0, False, "1,234", [], "", 1577836800, t),
    ]
    schema = ("reviewID string, category string, asin string, reviewerID string, overall double, "
              "verified boolean, vote string, image array<string>, reviewText string, "
              "unixReviewTime bigint, crawled_at timestamp")
    return spark.createDataFrame(rows, schema)


def versions(spark):
    # Re-crawled review versions made up for the test.
    base = dt.datetime(2021, 5, 1)
    rows = [("v1", "office", "A", "U1", 4.0, True, "1", base),
            ("v1", "office", "A", "U1", 4.0, True, "5", base + dt.timedelta(days=3)),
            ("v1", "office", "A", "U1", 4.0, True, "9", base + dt.timedelta(days=1)),
            ("v2", "movies", "B", "U2", 2.0, False, None, base),
            ("v2", "movies", "B", "U2", 2.0, False, "2", base),
            (None, "movies", "C", "U3", 1.0, True, None, base)]
    schema = ("reviewID string, category string, asin string, reviewerID string, overall double, "
              "verified boolean, vote string, crawled_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_latest_versions(spark):
    got = {r["reviewID"]: (r["vote"], r["versions"]) for r in latest_versions(versions(spark)).collect()}
    assert got == {"v1": ("5", 3), "v2": ("2", 2)}


def test_merge_in_batches_equals_one_pass_and_replay_is_a_no_op(spark, scratch):
    df = versions(spark)
    one = os.path.join(scratch, "one")
    current_table.merge_latest(spark, one, df, 0)
    split = os.path.join(scratch, "split")
    ordered = df.withColumn("_d", F.dayofmonth("crawled_at"))
    current_table.merge_latest(spark, split, ordered.where("_d <= 1").drop("_d"), 0)
    current_table.merge_latest(spark, split, ordered.where("_d > 1").drop("_d"), 1)
    current_table.merge_latest(spark, split, ordered.where("_d > 1").drop("_d"), 1)

    def rows(path):
        table = current_table.ResultTable(path, ["reviewID"], "latest").read(spark)
        return Counter(map(tuple, table.select(*versions(spark).columns, "versions").collect()))
    assert rows(one) == rows(split)
    assert sum(r[-1] for r in rows(split)) == 5


def test_add_rows_replays_and_compaction(spark, scratch):
    path = os.path.join(scratch, "sums")
    table = current_table.ResultTable(path, ["k"], "add", ["v", "n"])
    deltas = spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 1), ("a", 0.5, 1)],
                                   "k string, v double, n long")
    table.merge(spark, deltas, 0)
    table.merge(spark, deltas, 1)
    table.merge(spark, deltas, 1)
    want = {"a": (3.0, 4), "b": (4.0, 2)}
    assert {r["k"]: (r["v"], r["n"]) for r in table.read(spark).collect()} == want
    table.compact(spark)
    table.merge(spark, deltas.where("k = 'b'"), 2)
    want["b"] = (6.0, 3)
    assert {r["k"]: (r["v"], r["n"]) for r in table.read(spark).collect()} == want


def test_replace_rows_keeps_latest_batch(spark, scratch):
    path = os.path.join(scratch, "replace")
    table = current_table.ResultTable(path, ["k"], "replace")
    table.merge(spark, spark.createDataFrame([("a", 1), (None, 2)], "k string, v long"), 0)
    table.merge(spark, spark.createDataFrame([("a", 5)], "k string, v long"), 1)
    table.compact(spark)
    table.merge(spark, spark.createDataFrame([(None, 7)], "k string, v long"), 2)
    assert {r["k"]: r["v"] for r in table.read(spark).collect()} == {"a": 5, None: 7}


def test_raw_lines(spark):
    # Made-up crawl lines covering the damage the parser must survive.
    lines = [
        (1, "reviews/office/f.json.gz", '{"overall": 5.0, "asin": "A", "verified": true, "vote": 3}'),
        (2, "reviews/office/f.json.gz", '\ufeff{"overall": "4.0", "asin": "B", "image": "[\\"u\\"]"}'),
        (3, "reviews/office/f.json.gz", "   "),
        (4, "reviews/office/f.json.gz", '{"overall": 5.0, "asin": '),
        (5, "reviews/movies/g.json.gz", "<html><body>503</body></html>"),
        (6, "reviews/movies/g.json.gz", '{"overall": 9, "asin": "C", "unixReviewTime": "1300000000"}'),
        (7, "reviews/movies/g.json.gz", '{"overall": 3}'),
        (8, "meta/office/m.json.gz", '{"asin": "A", "title": "Pen", "price": "$1", "also_buy": []}'),
        (9, "meta/office/m.json.gz", '{"title": "No id"}'),
    ]
    df = spark.createDataFrame(lines, schemas.SOURCE_LINES)
    parsed = {r["line_id"]: r for r in raw_lines.parse_review_lines(df).collect()}
    assert sorted(parsed) == [1, 2, 6, 7]
    assert parsed[1]["vote"] == "3" and parsed[1]["verified"] is True
    assert parsed[2]["overall"] == 4.0 and parsed[2]["image"] == ["u"]
    assert parsed[6]["unixReviewTime"] == 1300000000 and parsed[6]["category"] == "movies"
    products = raw_lines.parse_product_lines(df).collect()
    assert sorted(r["line_id"] for r in products) == [8, 9]
    reasons = {r["line_id"]: r["reason"] for r in raw_lines.quarantine_bad_lines(df).collect()}
    assert reasons == {3: "empty", 4: "not_json", 5: "not_json", 6: "bad_rating",
                       7: "missing_asin", 9: "missing_asin"}


def test_gzipped_json_lines_read_with_fixed_schema(spark, scratch):
    import gzip
    folder = os.path.join(scratch, "gz")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "office.json.gz"), "wt") as f:
        f.write('{"asin": "A", "overall": 5.0, "verified": true, "image": ["a", "b"]}\n')
        f.write('not json\n')
    df = tables.read_category_reviews(spark, {"office": folder})
    rows = [r for r in df.collect() if r["asin"]]
    assert len(rows) == 1 and rows[0]["category"] == "office" and rows[0]["image"] == ["a", "b"]
    lines = raw_lines.read_source_lines(spark, scratch).collect()
    assert len(lines) == 2 and {r["source_file"] for r in lines} == {"gz/office.json.gz"}


def test_json_reviews_keep_values_written_as_text(spark, scratch):
    # Crawled review lines made up for the test, with values typed as text.
    folder = os.path.join(scratch, "lenient")
    os.makedirs(folder)
    with open(os.path.join(folder, "r.json"), "w") as f:
        f.write('{"asin": "A", "overall": "4.0", "verified": true, "image": "[\\"u\\", \\"v\\"]", '
                '"unixReviewTime": "1300000000", "style": {"color": "red"}, '
                '"crawled_at": "2021-05-01T10:00:00Z", "category": "office"}\n')
        f.write('{"asin": "B", "overall": 3, "verified": false, "image": ["w"], "vote": 12}\n')
        f.write('not json\n')
    rows = {r["asin"]: r for r in tables.read_reviews(spark, folder, "json").collect()}
    assert sorted(rows) == ["A", "B"]
    a, b = rows["A"], rows["B"]
    assert (a["overall"], a["image"], a["unixReviewTime"], a["category"]) == (4.0, ["u", "v"], 1300000000, "office")
    assert a["style"]["color"] == "red" and a["crawled_at"] is not None
    assert (b["overall"], b["image"], b["vote"], b["verified"]) == (3.0, ["w"], "12", False)


def test_files_are_loaded_once(spark, scratch):
    # Raw lines made up for the test, some of them broken.
    good, other = '{"asin": "A", "overall": 4.0, "vote": "2"}', '{"asin": "B", "overall": "5", "reviewerID": "U"}'
    lines = [("reviews/office/1", good), ("reviews/office/1", good), ("reviews/office/1", ""), ("reviews/office/1", ""),
             ("reviews/movies/2", good), ("reviews/movies/2", '{"asin": "A"'), ("meta/office/3", '{"asin": "A", "title": "T"}'),
             ("meta/movies/4", "<html>"), ("logs/office/5", good)]
    schema = "line_id bigint, source_file string, line string"

    def load(rows):
        report = file_load.load_files(spark, spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema), scratch)
        reviews, products = (file_load.loaded(spark, scratch, t).collect() for t in ("reviews", "products"))
        bad = spark.read.parquet(f"{scratch}/quarantine").collect()
        return ({tuple(r) for r in report.collect()}, sorted((r.category, r.asin, r.line_id) for r in reviews),
                [(r.category, r.title) for r in products], sorted((r.source_file, r.reason, r.copies) for r in bad))

    first = load(lines)
    assert first == (
        {("reviews/office/1", "office", 4, 1, 1, 2), ("reviews/movies/2", "movies", 2, 1, 0, 1),
         ("meta/office/3", "office", 1, 1, 0, 0), ("meta/movies/4", "movies", 1, 0, 0, 1)},
        [("movies", "A", 4), ("office", "A", 0)], [("office", "T")],
        [("meta/movies/4", "not_json", 1), ("reviews/movies/2", "not_json", 1), ("reviews/office/1", "empty", 2)])
    assert load(lines) == first
    grown = load([*lines, ("reviews/office/1", other)])
    assert grown[1] == [("movies", "A", 4), ("office", "A", 0), ("office", "B", 9)] and grown[2:] == first[2:]
