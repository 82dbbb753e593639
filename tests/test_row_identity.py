"""Row identity, long runs of stop words and raw times, on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from revlens.functions import columns as C
from revlens.operators.keyphrases import phrases
from revlens.plans import reports


def keys(df):
    return [r[0] for r in df.select(F.sha2(C.row_text(df), 256)).collect()]


def test_different_rows_have_different_text(spark):
    at = datetime(2020, 1, 1, 12)
    rows = [(None, ("M", None), at), ([], ("M", None), at), ([], (None, "M"), at), ([], (None, "M"), at + timedelta(microseconds=1)),
            ([], None, at), ([], (None, None), at)]
    df = spark.createDataFrame(rows, "image array<string>, style struct<size:string,color:string>, crawled_at timestamp")
    assert len(set(keys(df))) == len(rows)
    zone = spark.conf.get("spark.sql.session.timeZone")
    before = keys(df)
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert keys(df) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_long_runs_of_stop_words_and_marks():
    assert phrases("red box " + "the " * 100_000 + "blue pen", {"the"}) == [["red", "box"], ["blue", "pen"]]
    assert phrases("good " + ". " * 100_000 + "bad", {"the"}) == [["good"], ["bad"]]


def test_seconds_are_read_from_any_number(spark):
    df = spark.createDataFrame([("4102444800",), ("1.4e9",), (" 12 ",), ("x",), (None,)], "t string")
    assert [r[0] for r in df.select(C.parse_seconds("t")).collect()] == [4102444800, 1400000000, 12, None, None]


def test_sample_ignores_how_files_are_split(spark, sf001):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows = sorted(map(str, reports.stratified_review_sample_at(spark, sf001).collect()))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        assert sorted(map(str, reports.stratified_review_sample_at(spark, sf001).collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
