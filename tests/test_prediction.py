"""Purchase models: hand-worked figures, MLlib agreement and a planted signal."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import prediction as pred
from revlens.plans import prediction as plans


def test_r2_hand_worked(spark):
    rows = [("office", "a", 5.0, -1.5), ("office", "b", 7.0, 6.0),
            ("office", "c", 12.0, 11.0), ("office", "d", 30.0, 14.0)]
    df = spark.createDataFrame(rows, "category string, asin string, num_purchase double, prediction double")
    r = pred.r2_by_group(df).collect()[0]
    assert r["rows"] == 4
    assert r["r2"] == pytest.approx(1 - 300.25 / 389, abs=1e-9)


def test_r2_null_when_labels_constant(spark):
    df = spark.createDataFrame([("x", "a", 3.0, 1.0), ("x", "b", 3.0, 2.0)],
                               "category string, asin string, num_purchase double, prediction double")
    assert pred.r2_by_group(df).collect()[0]["r2"] is None


def test_histogram_hand_worked(spark):
    rows = [("actual", 5.0), ("actual", 7.0), ("actual", 12.0), ("actual", 30.0),
            ("prediction", -1.5), ("prediction", 6.0), ("prediction", 11.0), ("prediction", 14.0)]
    df = spark.createDataFrame(rows, "type string, num_purchase double")
    got = {(r["type"], r["bin"]): r["percent"] for r in
           pred.purchase_histogram(df, 10, group=("type",)).collect()}
    assert got == {("actual", 0): 50.0, ("actual", 10): 25.0, ("actual", 30): 25.0,
                   ("prediction", -10): 25.0, ("prediction", 0): 25.0, ("prediction", 10): 50.0}


def planted(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    price = rng.uniform(1, 50, n)
    rating = rng.uniform(1, 5, n)
    brand = rng.uniform(0, 30, n)
    y = 2.0 * brand + 3.0 * rating - 0.1 * price + rng.normal(0, 0.5, n)
    rows = [("c1" if i % 2 else "c2", f"A{i:05d}", float(price[i]), float(rating[i]),
             float(brand[i]), float(y[i])) for i in range(n)]
    return spark.createDataFrame(
        rows, "category string, asin string, price_num double, weighted_avg double, "
              "same_brand_purchase double, num_purchase double")


def test_closed_form_matches_mllib(spark):
    from pyspark.ml import Pipeline
    df = planted(spark)
    coef = {r["category"]: r for r in pred.ridge_fit(df, 0.5).collect()}
    for cat in ("c1", "c2"):
        model = Pipeline(stages=[pred.assembler(), pred.fit_linear(0.5)]).fit(
            df.where(F.col("category") == cat)).stages[-1]
        got = [coef[cat]["w_price_num"], coef[cat]["w_weighted_avg"],
               coef[cat]["w_same_brand_purchase"]]
        assert got == pytest.approx(list(model.coefficients), rel=1e-8, abs=1e-10)
        assert coef[cat]["intercept"] == pytest.approx(model.intercept, rel=1e-8, abs=1e-9)


@pytest.mark.parametrize("make", [pred.fit_boosted_trees, pred.fit_random_forest])
def test_tree_models_learn_planted_signal(spark, make):
    df = pred.train_validation_split(planted(spark, n=600))
    scored = pred.predict_per_group(spark, df, make, ["c1", "c2"])
    quality = {r["category"]: r["r2"] for r in pred.r2_by_group(scored).collect()}
    assert set(quality) == {"c1", "c2"}
    assert all(v > 0.6 for v in quality.values())


def test_split_is_a_function_of_asin(spark):
    df = spark.createDataFrame([(f"P{i}",) for i in range(4000)], "asin string")
    a = {r["asin"]: r["side"] for r in pred.train_validation_split(df).collect()}
    b = {r["asin"]: r["side"] for r in pred.train_validation_split(df.repartition(7)).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.72 <= share <= 0.78


def test_constant_features_and_labels_keep_their_rows(spark):
    rows = [("a", p, 5.0, 2.0, 3.0 * p) for p in (1.0, 2.0, 3.0, 4.0)] + [("b", p, 4.0, p, 7.0) for p in (1.0, 2.0)]
    df = spark.createDataFrame(rows, ["category", *pred.FEATURES, pred.LABEL])
    assert pred.ridge_fit(df).count() == 0
    fits = {r["category"]: r for r in pred.ridge_fit(df, varying_only=False).collect()}
    assert fits["b"]["intercept"] == 7.0 and fits["a"][f"w_{pred.FEATURES[1]}"] == 0.0
    other = df.withColumn("category", F.lit("new")).unionByName(df)
    scored = pred.ridge_predict(other, pred.ridge_fit(df, varying_only=False), how="left")
    assert scored.count() == 12 and scored.where("prediction is null").count() == 6


def test_folded_brands_share_their_mean(spark):
    # Listings made up for the test: "acme" is written in two ways, and purchases follow the folded brand.
    rows = []
    for i in range(40):
        brand, bought = (("Acme", " acme ")[i // 2 % 2], 90) if i % 2 else (f"b{i}", 10 + i)
        rows.append(("office", f"a{i}", f"t{i}", f"${i % 7 + 1}.50", brand, float(i % 5 + 1), bought + i % 3))
    joined = spark.createDataFrame(rows, "category string, asin string, title string, price string, brand string, "
                                         "weighted_avg double, num_purchase bigint")
    got = {r.brand_form: r for r in plans.brand_normalised_model(joined).collect()}
    assert {k: (r.rows, r.brands) for k, r in got.items()} == {"as_written": (40, 22), "folded": (40, 21)}
    assert all(0.9 < r.r2 <= 1 and r.validation_r2 is not None for r in got.values())


def test_groups_with_few_training_rows_keep_their_validation_rows(spark):
    rows = [("one", pred.TRAIN, 4.0), ("one", pred.VALIDATION, 9.0), ("none", pred.VALIDATION, 5.0)]
    sided = spark.createDataFrame(rows, f"category string, side string, {pred.LABEL} double")
    scored = pred.predict_per_group(spark, sided, pred.fit_random_forest, ["one", "none"])
    assert {r.category: r.prediction for r in scored.collect()} == {"one": 4.0, "none": None}


def test_tree_models_keep_every_category(spark):
    # Model rows made up for the test, of categories that no other table lists.
    rows = [(c, f"{c}{i}", float(i), 3.0 + i % 3, float(i % 5), float(i * 2)) for c in ("new", "rare") for i in range(40)]
    table = spark.createDataFrame(rows, "category string, asin string, price_num double, weighted_avg double, "
                                        "same_brand_purchase double, num_purchase double")
    got = plans.tree_validation(spark, table, pred.fit_random_forest)
    held_out = table.where(pred.split_side("asin") == pred.VALIDATION)
    assert sorted(r.asin for r in got.collect()) == sorted(r.asin for r in held_out.collect())
