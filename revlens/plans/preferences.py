"""Customer preference job and the category share reports built on its output.

The job reads one review source per category, counts verified reviews per
customer and category, labels each customer's preferred category and saves
the table as CSV. The share reports reload that CSV with a declared schema,
as a dashboard process would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import backtest, filters, ratings
from revlens.operators import preferences as prefs
from revlens.operators.also_bought import also_bought, purchases
from revlens.operators.joins import salted_join
from revlens.operators.recommendations import best_unseen
from revlens.operators.similar_customers import similar_customer_recommendations
from revlens.session import saved, work_path
from revlens.sources import results, tables


def run_customer_preferences(spark: SparkSession, review_paths: dict[str, str],
                             output_path: str, fmt: str = "json",
                             categories: list[str] | None = None) -> DataFrame:
    """Job entry point: one review path per category in, preference CSV out.

    ``categories`` gives the tie-breaking order; it defaults to the order of
    ``review_paths``. Returns the saved table, reloaded.
    """
    order = categories or list(review_paths)
    reviews = tables.read_category_reviews(spark, review_paths, fmt)
    table = prefs.customer_category_preference(reviews, order)
    results.write_csv(table, output_path)
    return read_preferences(spark, output_path, order)


def read_preferences(spark: SparkSession, path: str, categories: list[str]) -> DataFrame:
    """Reload a saved preference table with its declared schema, dropping index columns."""
    return results.read_result_csv(spark, path, schemas.preference_schema(categories))


def customer_recommendations(reviews: DataFrame, categories: list[str], k: int = 10,
                             more_than: int = 100, only: DataFrame | None = None) -> DataFrame:
    """Per customer, the ``k`` best popular products of their preferred category, new to them.

    ``only`` is a table of the customers to recommend to; by default all of them.
    """
    customers = (prefs.customer_category_preference(reviews, categories)
                 .where(F.col("reviewerID").isNotNull())
                 .select("reviewerID", F.col("most_often").alias("category")))
    if only is not None:
        customers = customers.join(only, "reviewerID", "left_semi")
    popular = filters.popular_products(ratings.product_engagement_rating(reviews), more_than)
    return best_unseen(reviews, customers, popular, k)


def recommendation_backtest(reviews: DataFrame, categories: list[str], k: int = 10, days: int = 365,
                            more_than: int = 100) -> DataFrame:
    """Per way to recommend, how often its ``k`` products foretold a purchase of the last ``days`` days.

    Recommendations see earlier reviews only. They go to customers who had
    bought before and have since bought a product new to them. Compared are the
    best popular products of the preferred category, the also-bought lists of
    all that a customer owned, and the products purchased most.
    """
    cut = backtest.cut_time(reviews, days)
    past = reviews.where(F.col("unixReviewTime") < cut)
    history = saved(backtest.customer_history(reviews, cut), "customer-history")
    customers = saved(backtest.returning_customers(history), "returning-customers")
    own = saved(salted_join(history, customers.select("reviewerID"), ["reviewerID"], customers), "returning-history")
    key = ["reviewerID", "category", "asin"]
    known, owned = own.where("known").select(key), own.where("owned").select(key)
    offers = {
        "preferred_category": customer_recommendations(past, categories, k, more_than, customers),
        "also_bought": backtest.new_also_bought(owned, known, history.where("owned").select(key), k),
        "most_purchased": backtest.new_most_purchased(past, customers, known, k),
    }
    return backtest.hit_rates(offers, customers, own.where("bought_since").select(key))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    reviews = tables.load(spark, data_dir, "reviews")
    order = prefs.category_order(tables.load(spark, data_dir, "categories"))
    return reviews, order


def _saved_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preference job over the folder's review table and reload its CSV."""
    reviews, order = _inputs(spark, data_dir)
    path = work_path(spark, "customer_category_preference")
    results.write_csv(prefs.customer_category_preference(reviews, order), path)
    return read_preferences(spark, path, order)


def customer_category_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified reviews per customer and category."""
    return prefs.customer_category_counts(tables.load(spark, data_dir, "reviews"))


def customer_category_matrix_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with a count per category."""
    reviews, order = _inputs(spark, data_dir)
    return prefs.customer_category_matrix(reviews, order)


def customer_category_preference_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer preference table, saved as CSV and reloaded."""
    return _saved_preferences(spark, data_dir)


def preferred_category_labels_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's largest count and preferred category."""
    reviews, order = _inputs(spark, data_dir)
    return prefs.preferred_category_labels(prefs.customer_category_matrix(reviews, order), order)


def first_customers_extract_at(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first n customers of the saved preference table."""
    return prefs.first_customers(_saved_preferences(spark, data_dir), n)


def category_share_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each preferred category's share of the summed largest counts."""
    return prefs.category_share(_saved_preferences(spark, data_dir))


def category_share_first_customers_at(spark: SparkSession, data_dir: str,
                                      n: int = 1000) -> DataFrame:
    """Category shares over the first n customers."""
    return prefs.category_share(prefs.first_customers(_saved_preferences(spark, data_dir), n))


def customer_recommendations_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten popular products that are new to each customer, from their preferred category."""
    return customer_recommendations(*_inputs(spark, data_dir))


def also_bought_products_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the ten products most often bought by the same customers."""
    return also_bought(purchases(tables.load(spark, data_dir, "reviews")))


def similar_customer_recommendations_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each customer, learned from customers of similar taste."""
    return similar_customer_recommendations(tables.load(spark, data_dir, "reviews"))


def recommendation_backtest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well three ways to recommend would have foretold the last year's purchases."""
    return recommendation_backtest(*_inputs(spark, data_dir))
