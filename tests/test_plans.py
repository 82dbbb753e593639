"""Plan shape: the main jobs stay in the JVM, without Cartesian products."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.operators import topk
from revlens.plans import appraisal, keywords, preferences
from revlens.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    appraisal.engagement_titles, appraisal.text_weighted_titles,
])
def test_appraisal_plans_are_native(spark, sf001, job):
    df = job(tables.load(spark, sf001, "reviews"), tables.load(spark, sf001, "products"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_preference_plan_is_native(spark, sf001):
    text = plan_text(preferences.customer_category_matrix_at(spark, sf001))
    assert "EvalPython" not in text and "CartesianProduct" not in text


def test_keyphrases_are_scored_in_one_pass_without_a_shuffle(spark, sf001):
    text = plan_text(keywords.review_keyphrases_at(spark, sf001))
    assert "Exchange" not in text and "BatchEvalPython" not in text
    assert text.count("ArrowEvalPython") == 1
    weights = plan_text(keywords.keyword_weights_at(spark, sf001))
    assert "CartesianProduct" not in weights and "BatchEvalPython" not in weights


def test_top_k_limits_before_the_shuffle(spark, sf001):
    df = appraisal.top_rated_titles_at(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_rank_all_matches_window_rank(spark):
    rows = [(f"c{i % 3}", i % 17, f"A{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "category string, n long, asin string").repartition(7)
    order = [F.col("n").desc(), F.col("asin").asc_nulls_last()]
    got = {(r["category"], r["asin"]): r["rank"] for r in
           topk.rank_all(df, ["category"], order).collect()}
    from pyspark.sql import Window
    w = Window.partitionBy("category").orderBy(*order)
    want = {(r["category"], r["asin"]): r["rank"] for r in
            df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_rank_all_with_null_group(spark):
    rows = [(None, 5, "A"), (None, 9, "B"), ("c", 1, "C"), ("c", 1, "D"), (None, 7, None)]
    df = spark.createDataFrame(rows, "category string, n long, asin string")
    got = {(r["category"], r["asin"]): r["rank"] for r in topk.rank_all(
        df, ["category"], [F.col("n").desc(), F.col("asin").asc_nulls_last()]).collect()}
    assert got == {(None, "B"): 1, (None, None): 2, (None, "A"): 3, ("c", "C"): 1, ("c", "D"): 2}


def test_left_salted_join_keeps_unmatched_hot_rows(spark):
    from revlens.operators.joins import salted_join
    big = spark.createDataFrame([("k", "HOT", i) for i in range(300)] + [("k", "COLD", 0)],
                                "category string, brand string, i long")
    counts = big.groupBy("category", "brand").agg(F.count(F.lit(1)).alias("rows"))
    small = spark.createDataFrame([("k", "COLD", 1.5)], "category string, brand string, m double")
    out = salted_join(big, small, ["category", "brand"], counts, how="left",
                      hot_share=0.5, rows_per_salt=50)
    got = out.groupBy("brand").agg(F.count(F.lit(1)).alias("n"), F.max("m").alias("m")).collect()
    assert {(r["brand"], r["n"], r["m"]) for r in got} == {("HOT", 300, None), ("COLD", 1, 1.5)}
