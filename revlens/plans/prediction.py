"""Purchase prediction jobs: feature rows, split, ridge fits, tree models and reports.

``run_purchase_regression`` is the job entry point: it reads reviews and
products, fits one ridge model per category on the training side, writes the
actual and predicted purchase counts of the validation side as CSV, and
returns them with each category's validation R2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import prediction as pred
from revlens.operators.forecast import next_year_purchases
from revlens.session import materialize, work_path
from revlens.sources import results, tables

COEFFICIENT_NAMES = {"w_price_num": "w_price", "w_weighted_avg": "w_rating",
                     "w_same_brand_purchase": "w_brand"}


def model_rows(reviews: DataFrame, products: DataFrame,
               image_weight: int = 1, vote_weight: int = 1) -> DataFrame:
    """Feature rows with the (leaky) brand mean, ready for a split.

    Checkpointed: the fit, the scoring and the quality report all read them.
    """
    return materialize(pred.purchase_feature_rows(
        pred.product_feature_join(reviews, products, image_weight, vote_weight)))


def ridge_validation(rows: DataFrame, reg_param: float = 0.5) -> DataFrame:
    """Fit on the training side per category and score the validation side.

    Returns ``category, asin, num_purchase, prediction, r2``.
    """
    sided = pred.train_validation_split(rows)
    coef = pred.ridge_fit(sided.where(F.col("side") == pred.TRAIN), reg_param, varying_only=False)
    scored = pred.ridge_predict(sided.where(F.col("side") == pred.VALIDATION), coef, how="left")
    quality = pred.r2_by_group(scored).select("category", "r2")
    return scored.join(F.broadcast(quality), "category", "left").select(
        "category", "asin", pred.LABEL, "prediction", "r2")


def purchase_regression(rows: DataFrame, reg_param: float = 0.5) -> DataFrame:
    """Validation rows as an 'actual' and a 'prediction' row each, with the category R2."""
    scored = ridge_validation(rows, reg_param)
    stacked = pred.actual_vs_predicted(scored)
    r2 = scored.select("category", "r2").distinct()
    return stacked.join(F.broadcast(r2), "category", "left").select(
        "category", "asin", "type", "num_purchase", "r2")


def run_purchase_regression(spark: SparkSession, reviews_path: str, products_path: str,
                            output_path: str, fmt: str = "parquet",
                            reg_param: float = 0.5, category: str | None = None,
                            image_weight: int = 1, vote_weight: int = 1) -> DataFrame:
    """Job entry point: fit per category, save actual and predicted rows as CSV.

    The CSV holds ``category, asin, type, num_purchase, r2``; the R2 column
    reports each category's validation score. ``category`` tags every row
    when the files hold one category's records.
    """
    reviews = tables.tag_category(tables.read_reviews(spark, reviews_path, fmt), category)
    products = tables.tag_category(tables.read_products(spark, products_path, fmt), category)
    out = purchase_regression(model_rows(reviews, products, image_weight, vote_weight), reg_param)
    results.write_csv(out, output_path)
    return results.read_result_csv(spark, output_path, schemas.REGRESSION_OUTPUT)


def ridge_coefficients(rows: DataFrame, reg_param: float = 0.5) -> DataFrame:
    """Ridge fit per category on all model rows, with readable coefficient names."""
    coef = pred.ridge_fit(rows, reg_param)
    return coef.select("category", "rows",
                       *[F.col(k).alias(v) for k, v in COEFFICIENT_NAMES.items()], "intercept")


def ridge_in_sample(rows: DataFrame, reg_param: float = 0.5) -> DataFrame:
    """All model rows scored by the ridge fit on all rows."""
    return pred.ridge_predict(rows, pred.ridge_fit(rows, reg_param))


def tree_validation(spark: SparkSession, rows: DataFrame, make_regressor) -> DataFrame:
    """Validation predictions of an MLlib model fitted for every category of the rows, with R2."""
    sided = materialize(pred.train_validation_split(rows))
    categories = sorted(r[0] for r in sided.select("category").distinct().collect())
    scored = pred.predict_per_group(spark, sided, make_regressor, categories)
    if scored is None:
        empty = "category string, asin string, num_purchase double, prediction double, r2 double"
        return spark.createDataFrame([], empty)
    quality = pred.r2_by_group(scored).select("category", "r2")
    return scored.join(F.broadcast(quality), "category", "left").select(
        "category", "asin", pred.LABEL, "prediction", "r2")


def model_comparison(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Validation R2 per category of the ridge, boosted-tree and forest regressors."""
    parts = {
        "ridge": ridge_validation(rows),
        "boosted_trees": tree_validation(spark, rows, pred.fit_boosted_trees),
        "random_forest": tree_validation(spark, rows, pred.fit_random_forest),
    }
    out = None
    for name, scored in parts.items():
        q = pred.r2_by_group(scored).select("category", F.lit(name).alias("model"), "rows", "r2")
        out = q if out is None else out.unionByName(q)
    return out


def brand_normalised_model(feature_join: DataFrame, reg_param: float = 0.5) -> DataFrame:
    """Fit quality per category with brands as written, and with case and outer spaces folded.

    Both fits use the same rows and the same split; only the brand means differ.
    """
    listings = materialize(feature_join)
    written = materialize(pred.purchase_feature_rows(listings))
    fold = F.lower(F.trim("brand"))
    folded = materialize(pred.with_brand_mean(
        written.drop("same_brand_purchase").withColumn("brand", fold), listings.withColumn("brand", fold)))
    parts = []
    for form, rows in (("as_written", written), ("folded", folded)):
        counts = rows.groupBy("category").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("brand").alias("brands"))
        fit = pred.r2_by_group(ridge_in_sample(rows, reg_param)).select("category", "r2")
        held_out = ridge_validation(rows, reg_param).groupBy("category").agg(F.max("r2").alias("validation_r2"))
        parts.append(counts.join(fit, "category", "left").join(held_out, "category", "left").select(
            "category", F.lit(form).alias("brand_form"), "rows", "brands", "r2", "validation_r2"))
    return parts[0].unionByName(parts[1])


# Jobs over a folder holding one Parquet file per table.

def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(tables.load(spark, data_dir, "reviews"), tables.load(spark, data_dir, "products"))


def product_feature_join_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ratings joined to dollar-priced, branded product rows."""
    return pred.product_feature_join(tables.load(spark, data_dir, "reviews"),
                                     tables.load(spark, data_dir, "products"))


def brand_mean_purchases_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean purchase count per brand over the joined rows."""
    return pred.brand_mean_purchases(product_feature_join_at(spark, data_dir))


def purchase_feature_rows_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows: price, rating, brand mean and label."""
    return _rows(spark, data_dir)


def hashed_train_validation_split_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows tagged train or validation by product id."""
    return pred.train_validation_split(_rows(spark, data_dir)).select(
        "category", "asin", "title", "price_num", "num_purchase", "side")


def purchase_histogram_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of model rows per purchase-count bin of width 10."""
    return pred.purchase_histogram(_rows(spark, data_dir))


def purchase_ridge_coefficients_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients per category over all model rows."""
    return ridge_coefficients(_rows(spark, data_dir))


def purchase_ridge_fit_quality_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample R2 and RMSE of the ridge fit per category."""
    return pred.r2_by_group(ridge_in_sample(_rows(spark, data_dir)))


def validation_r2_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 of the ridge fit against actual purchases per category."""
    return pred.r2_by_group(ridge_in_sample(_rows(spark, data_dir))).select("category", "rows", "r2")


def purchase_regression_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted purchases of validation products, saved as CSV and reloaded."""
    return run_purchase_regression(
        spark, tables.table_path(data_dir, "reviews"), tables.table_path(data_dir, "products"),
        work_path(spark, "purchase_regression"))


def actual_vs_predicted_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation products' actual and predicted purchases as one tagged series."""
    return pred.actual_vs_predicted(ridge_validation(_rows(spark, data_dir)))


def purchase_regression_without_leak_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation scores with brand means from training rows only."""
    return ridge_validation_leak_free(_rows(spark, data_dir))


def ridge_validation_leak_free(rows: DataFrame, reg_param: float = 0.5) -> DataFrame:
    """As ``ridge_validation``, with brand means taken from training rows only."""
    sided = pred.leak_free_features(rows)
    coef = pred.ridge_fit(sided.where(F.col("side") == pred.TRAIN), reg_param, varying_only=False)
    scored = pred.ridge_predict(sided.where(F.col("side") == pred.VALIDATION), coef, how="left")
    quality = pred.r2_by_group(scored).select("category", "r2")
    return scored.join(F.broadcast(quality), "category", "left").select(
        "category", "asin", pred.LABEL, "prediction", "r2")


def purchase_boosted_trees_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of gradient-boosted trees per category."""
    return tree_validation(spark, _rows(spark, data_dir), pred.fit_boosted_trees)


def purchase_random_forest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation predictions of a random forest per category."""
    return tree_validation(spark, _rows(spark, data_dir), pred.fit_random_forest)


def purchase_model_comparison_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation R2 of the three regressors per category."""
    return model_comparison(spark, _rows(spark, data_dir))


def brand_normalised_purchase_model_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """What brands written in several ways cost the purchase model."""
    return brand_normalised_model(product_feature_join_at(spark, data_dir))


def next_year_purchase_forecast_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast purchases of the coming year, and last year's forecast beside what was bought."""
    return next_year_purchases(tables.load(spark, data_dir, "reviews"))
