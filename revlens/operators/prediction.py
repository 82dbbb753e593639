"""Purchase prediction: feature rows, a hashed split, ridge regression and tree models.

Features per product row: parsed price, engagement rating and the mean
purchase count of the product's brand; the label is the purchase count.

The ridge regression is solved in closed form from per-category moments.
MLlib's ``LinearRegression`` with ``standardization`` minimises least squares
on standardized features and label; its solution is

    (Cov(x) + (lambda / s_y) * diag(Var(x))) w = Cov(x, y)
    intercept = mean(y) - mean(x) . w

with population moments. One aggregate yields the moments of every
category, Cramer's rule solves the 3 x 3 system in column expressions, and
scoring is a join with one row per category, so all categories are fitted in
one distributed pass. The tree models use MLlib, fitted once per category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import columns as C
from revlens.operators import filters, ratings
from revlens.operators.joins import salted_join
from revlens.session import materialize

FEATURES = ["price_num", "weighted_avg", "same_brand_purchase"]
LABEL = "num_purchase"
TRAIN, VALIDATION = "train", "validation"


def attach_attributes(rated: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join of product ratings with every product row; duplicates fan out."""
    attrs = products.select("category", "asin", "title", "price", "brand")
    return rated.join(attrs, ratings.PRODUCT_KEYS, "inner")


def product_feature_join(reviews: DataFrame, products: DataFrame,
                         image_weight: int = 1, vote_weight: int = 1) -> DataFrame:
    """Engagement ratings joined to dollar-priced, branded product rows (repeats kept)."""
    rated = ratings.product_engagement_rating(reviews, image_weight, vote_weight)
    clean_products = filters.branded(filters.dollar_priced(products))
    joined = attach_attributes(rated, clean_products)
    return joined.select(
        "category", "asin", "title", "price", "brand",
        F.coalesce(F.col("weighted_avg"), F.lit(0.0)).alias("weighted_avg"), "num_purchase")


def brand_mean_purchases(feature_join: DataFrame) -> DataFrame:
    """Mean purchase count and row count per (category, brand); repeated listings count."""
    return feature_join.groupBy("category", "brand").agg(
        F.avg("num_purchase").alias("mean_purchase"), F.count(F.lit(1)).alias("rows"))


def with_brand_mean(rows: DataFrame, stats_rows: DataFrame | None = None,
                    hot_share: float = 0.0001) -> DataFrame:
    """Add ``same_brand_purchase``: the mean label of the row's (category, brand).

    The means come from ``stats_rows`` (default: ``rows`` itself, so a row's
    own label counts). They are aggregated first and joined back with
    ``salted_join``, since one brand may hold a large share of the rows.
    """
    stats = brand_mean_purchases(rows if stats_rows is None else stats_rows)
    counts = rows.groupBy("category", "brand").agg(F.count(F.lit(1)).alias("rows"))
    means = stats.select("category", "brand", F.col("mean_purchase").alias("same_brand_purchase"))
    return salted_join(rows, means, ["category", "brand"], counts, how="left",
                       hot_share=hot_share)


def purchase_feature_rows(feature_join: DataFrame) -> DataFrame:
    """Model rows: brand mean (own label included), then distinct rows with a parsed price.

    The joined rows (one per product listing) are checkpointed first, since
    the brand statistics, the skew check and the join all read them.
    """
    with_mean = with_brand_mean(materialize(feature_join)).distinct()
    return (with_mean.withColumn("price_num", C.parse_price("price"))
            .where(F.col("price_num").isNotNull())
            .select("category", "asin", "title", "brand", "price", "price_num", "weighted_avg",
                    "same_brand_purchase", F.col(LABEL).cast("double").alias(LABEL)))


def split_side(asin: Column | str = "asin", train_share_hex: str = "c") -> Column:
    """'train' or 'validation', a fixed function of the product id.

    The first hex digit of ``md5(asin)`` is below ``train_share_hex`` for
    12 of 16 values (75%) by default; reruns and repartitioning agree, and
    one asin never lands on both sides.
    """
    a = F.col(asin) if isinstance(asin, str) else asin
    return F.when(F.substring(F.md5(a), 1, 1) < F.lit(train_share_hex), F.lit(TRAIN)) \
        .otherwise(F.lit(VALIDATION))


def train_validation_split(rows: DataFrame) -> DataFrame:
    """Tag every row with its ``side``."""
    return rows.withColumn("side", split_side("asin"))


def purchase_histogram(rows: DataFrame, bin_width: int = 10,
                       group: tuple[str, ...] = ("category",)) -> DataFrame:
    """Percent of rows per ``num_purchase`` bin within each group; only non-empty bins."""
    binned = rows.withColumn("bin", (F.floor(F.col(LABEL) / bin_width) * bin_width).cast("bigint"))
    counts = binned.groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("rows"))
    totals = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_total"))
    return (counts.join(totals, list(group))
            .withColumn("percent", F.col("rows") * 100.0 / F.col("_total")).drop("_total"))


def _det3(a: list[list[Column]]) -> Column:
    return (a[0][0] * (a[1][1] * a[2][2] - a[1][2] * a[2][1])
            - a[0][1] * (a[1][0] * a[2][2] - a[1][2] * a[2][0])
            + a[0][2] * (a[1][0] * a[2][1] - a[1][1] * a[2][0]))


def ridge_fit(rows: DataFrame, reg_param: float = 0.5, group: str = "category",
              features: list[str] = FEATURES, label: str = LABEL, varying_only: bool = True) -> DataFrame:
    """Closed-form ridge coefficients per group (three features).

    With ``varying_only``, groups need at least 4 rows, a varying label and
    varying features; others are absent. Otherwise every group with a row gets
    a fit: a constant feature has the weight 0, and a constant label its own
    value as intercept. Returns ``group, rows, w_<feature>..., intercept``.
    """
    if len(features) != 3:
        raise ValueError("the closed form is written for three features")
    x = [F.col(f) for f in features]
    y = F.col(label)
    valid = rows.where(F.col(label).isNotNull())
    for f in features:
        valid = valid.where(F.col(f).isNotNull() & ~F.isnan(f))
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg(y).alias("my"),
            F.var_pop(y).alias("vy")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(x)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in range(3) for j in range(i, 3)]
    aggs += [F.covar_pop(x[i], y).alias(f"cy{i}") for i in range(3)]
    moments = valid.groupBy(group).agg(*aggs)
    lam = F.coalesce(F.try_divide(F.lit(reg_param), F.sqrt(F.col("vy"))), F.lit(0.0))

    def cov(i: int, j: int) -> Column:
        return F.col(f"c{min(i, j)}{max(i, j)}")

    # A constant feature has zeros for covariances; 1 on its diagonal gives it the weight 0.
    a = [[F.when(cov(i, i) > 0, cov(i, i) * (1 + lam)).otherwise(F.lit(1.0)) if i == j else cov(i, j)
          for j in range(3)] for i in range(3)]
    b = [F.col(f"cy{i}") for i in range(3)]
    det = _det3(a)
    weights = []
    for k in range(3):
        ak = [[b[i] if j == k else a[i][j] for j in range(3)] for i in range(3)]
        weights.append(F.when(F.col("vy") > 0, F.try_divide(_det3(ak), det)).otherwise(F.lit(0.0)))
    names = [f"w_{f}" for f in features]
    if varying_only:
        moments = moments.where(
            (F.col("rows") >= 4) & (F.col("vy") > 0)
            & (cov(0, 0) > 0) & (cov(1, 1) > 0) & (cov(2, 2) > 0))
    fitted = moments.select(group, "rows", "my", "m0", "m1", "m2",
                           *[w.alias(n) for w, n in zip(weights, names)])
    intercept = F.col("my") - sum((F.col(f"m{i}") * F.col(names[i]) for i in range(3)), F.lit(0.0))
    return fitted.select(group, "rows", *names, intercept.alias("intercept"))


def ridge_predict(rows: DataFrame, coefficients: DataFrame, group: str = "category",
                  features: list[str] = FEATURES, out: str = "prediction", how: str = "inner") -> DataFrame:
    """Score rows with their group's coefficients (unclipped).

    Rows of groups without a fit drop, or stay without a prediction if ``how``
    is "left". Coefficients have one row for each group, so they are broadcast.
    """
    coef = coefficients.drop("rows")
    pred = F.col("intercept") + sum((F.col(f) * F.col(f"w_{f}") for f in features), F.lit(0.0))
    return (rows.join(F.broadcast(coef), group, how).withColumn(out, pred)
            .drop("intercept", *[f"w_{f}" for f in features]))


def r2_by_group(scored: DataFrame, actual: str = LABEL, predicted: str = "prediction",
                group: str = "category") -> DataFrame:
    """``1 - SSE/SST`` per group over rows with both values; NULL when SST is 0."""
    valid = scored.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    a, p = F.col(actual), F.col(predicted)
    stats = valid.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((a - p) * (a - p)).alias("sse"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("sst"))
    return stats.select(group, "rows", (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
                        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"))


def actual_vs_predicted(scored: DataFrame, actual: str = LABEL,
                        predicted: str = "prediction") -> DataFrame:
    """Two tagged rows per scored row: the label ('actual') and the model ('prediction')."""
    return scored.select(
        "category", "asin",
        F.explode(F.array(
            F.struct(F.col(actual).cast("double").alias("num_purchase"), F.lit("actual").alias("type")),
            F.struct(F.col(predicted).cast("double").alias("num_purchase"),
                     F.lit("prediction").alias("type")))).alias("_s")
    ).select("category", "asin", "_s.num_purchase", "_s.type")


def leak_free_features(model_rows: DataFrame) -> DataFrame:
    """Split rows whose brand mean comes from training rows only.

    Every row, training or validation, gets the mean label of the training
    rows of its (category, brand); a brand without training rows gets the
    category's training mean.
    """
    sided = materialize(train_validation_split(model_rows.drop("same_brand_purchase")))
    train = sided.where(F.col("side") == TRAIN)
    brand = brand_mean_purchases(train).select(
        "category", "brand", F.col("mean_purchase").alias("_brand_mean"))
    category = train.groupBy("category").agg(F.avg(LABEL).alias("_category_mean"))
    counts = sided.groupBy("category", "brand").agg(F.count(F.lit(1)).alias("rows"))
    joined = salted_join(sided, brand, ["category", "brand"], counts, how="left")
    return (joined.join(F.broadcast(category), "category", "left")
            .withColumn("same_brand_purchase",
                        F.coalesce(F.col("_brand_mean"), F.col("_category_mean")))
            .drop("_brand_mean", "_category_mean"))


# MLlib models.

def assembler(features: list[str] = FEATURES):
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip")


def fit_linear(reg_param: float = 0.5):
    """Ridge regression as MLlib fits it: normal equations, standardized."""
    from pyspark.ml.regression import LinearRegression
    return LinearRegression(featuresCol="features", labelCol=LABEL, regParam=reg_param,
                            solver="normal", standardization=True)


def fit_boosted_trees(seed: int = 7):
    """Gradient-boosted trees with MLlib's defaults: 20 rounds, depth 5, step 0.1."""
    from pyspark.ml.regression import GBTRegressor
    return GBTRegressor(featuresCol="features", labelCol=LABEL, maxIter=20, maxDepth=5,
                        stepSize=0.1, seed=seed)


def fit_random_forest(seed: int = 7):
    """Random forest of 8 trees, depth 8, 256 bins."""
    from pyspark.ml.regression import RandomForestRegressor
    return RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=8, maxDepth=8,
                                 maxBins=256, seed=seed)


def predict_purchases(train: DataFrame, validation: DataFrame, regressor,
                      features: list[str] = FEATURES) -> DataFrame:
    """Fit assembler + regressor on ``train`` and score ``validation`` (unclipped)."""
    from pyspark.ml import Pipeline
    cached = train.persist()
    try:
        model = Pipeline(stages=[assembler(features), regressor]).fit(cached)
    finally:
        cached.unpersist()
    return model.transform(validation).drop("features")


def predict_per_group(spark: SparkSession, sided: DataFrame, make_regressor,
                      groups: list[str], group: str = "category",
                      parallelism: int = 4) -> DataFrame | None:
    """Fit one MLlib model per group on its training rows and score its validation rows.

    Each fit is a distributed job; up to ``parallelism`` groups are fitted
    at once from a thread pool, as MLlib's own cross-validation does, so many
    small groups do not leave the cluster idle. Groups with fewer than two
    training rows get the mean of those, or NULL without any, as prediction.
    """
    from concurrent.futures import ThreadPoolExecutor

    def fit_one(g: str) -> DataFrame:
        rows = sided.where(F.col(group) == F.lit(g))
        train = rows.where(F.col("side") == TRAIN)
        validation = rows.where(F.col("side") == VALIDATION)
        if train.limit(2).count() < 2:
            return validation.crossJoin(train.agg(F.avg(LABEL).alias("prediction")))
        return predict_purchases(train, validation, make_regressor())

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(fit_one, groups))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
