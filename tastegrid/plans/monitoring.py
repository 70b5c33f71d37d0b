"""Monitor the performance of the shop's saved model on current ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.errors import mae, when_scored
from tastegrid.operators import evaluation, list_metrics
from tastegrid.operators.cleaning import (
    filter_complete_ratings,
    filter_likes,
    distinct_rated_pairs,
)
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.recommend import DEFAULT_TOP_K, top_items
from tastegrid.sources.models import load_saved_model
from tastegrid.sources.tables import SHOP_RATINGS, load, with_product_id

ERROR_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
RANKING_CUTOFFS = (3, 10)


def saved_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's coverage, RMSE and MAE, plus the RMSE of a mean-rating baseline on the same rows."""
    ratings = filter_complete_ratings(load(spark, data_dir, SHOP_RATINGS))
    predictions = load_saved_model(spark, data_dir).predict(ratings, keep_unknown=True)
    return predictions.agg(
        *evaluation.coverage_and_error(),
        mae(F.col("prediction")).alias("mae"),
        F.stddev_pop(when_scored(F.col("rating"))).alias("baseline_rmse"),
    )


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and error by user activity and product popularity, bucketed in powers of 4."""
    model = load_saved_model(spark, data_dir)
    ratings = filter_complete_ratings(load(spark, data_dir, SHOP_RATINGS))
    return evaluation.error_by_activity(model, ratings).withColumnRenamed(
        "item_band", "product_band"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the residuals (rating - prediction), within 0.1% rank error, to expose the tails."""
    predictions = load_saved_model(spark, data_dir).predict(
        filter_complete_ratings(load(spark, data_dir, SHOP_RATINGS))
    )
    percentiles = F.percentile_approx(
        F.expr("rating - prediction"), [pct / 100 for pct in ERROR_PERCENTILES], 1000
    )
    summary = predictions.agg(
        F.count("*").alias("n_scored"), percentiles.alias("values")
    )
    per_percentile = summary.select(
        "*", F.posexplode(F.lit(list(ERROR_PERCENTILES))).alias("place", "pct")
    )
    return per_percentile.select(
        "pct", "n_scored", F.get("values", "place").alias("error_value")
    )


def saved_model_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-3 and top-10 ranking metrics against the products liked by users in the model."""
    model = load_saved_model(spark, data_dir)
    ratings = load(spark, data_dir, SHOP_RATINGS)
    likes = join_dimensions(
        filter_likes(ratings), {"user_id": model.users.select("user_id")}, "left_semi"
    ).distinct()
    return list_metrics.ranking_metrics(
        top_items(model, max(RANKING_CUTOFFS)), likes, RANKING_CUTOFFS
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Count recommendations and distinct raters per product, including products that are never recommended."""
    model = load_saved_model(spark, data_dir)
    ratings = load(spark, data_dir, SHOP_RATINGS)
    recs = top_items(model, k, seen=ratings)
    return with_product_id(
        list_metrics.compute_item_exposure(
            recs, model.items, distinct_rated_pairs(ratings)
        )
    )
