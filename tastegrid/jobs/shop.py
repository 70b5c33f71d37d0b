"""Shop job that trains on ratings with integer ids and exports recommendations with product names."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tastegrid.jobs.recipes import SAMPLED, Recipe, draw_split, train_and_measure
from tastegrid.jobs.reporting import JobResult, Stopwatch, finish
from tastegrid.operators.cleaning import is_complete
from tastegrid.operators.recommend import (
    DEFAULT_TOP_K,
    filter_positive_scores,
    top_items,
    with_product_names,
)
from tastegrid.sources import csv_files, tables
from tastegrid.sources.workspace import materialize, scratch_path, scratch_scope

PREVIEW_ROWS = 20


def export_named_recommendations(
    spark: SparkSession,
    ratings: str,
    products: str,
    output: str,
    recipe: Recipe = SAMPLED,
    list_length: int = DEFAULT_TOP_K,
    single_file: bool = True,
    csv_options: Mapping[str, str] | None = None,
) -> JobResult:
    """Train and evaluate a model, then export each user's top products with their names.

    Both inputs are Parquet or CSV with a header. Results may include products the user has already rated, but
    exclude predictions at or below zero. Writes CSV with a header to `<output>/recommendations`, overwriting
    any previous output, and returns the rows with the model's `rmse`.
    """
    stopwatch = Stopwatch()
    result_path = scratch_path(spark)
    with scratch_scope(spark):
        raw_df = tables.read(
            spark,
            ratings,
            tables.SHOP_RATINGS,
            csv_options,
            lazily=True,
            with_place=True,
        )
        catalog = tables.read(spark, products, tables.PRODUCTS, csv_options)
        model, metrics = train_and_measure(
            draw_split(raw_df, recipe, n_with_nulls=~is_complete()), recipe
        )
        recs = with_product_names(
            filter_positive_scores(top_items(model, list_length)), catalog
        )
        columns = [
            "user_id",
            "item_id as product_id",
            "score as predicted_rating",
            "product_name",
        ]
        result_df = materialize(recs.selectExpr(*columns), result_path)
    csv_files.write_headed(
        result_df, output, "recommendations", single_file=single_file
    )
    preview = result_df.orderBy(
        F.desc("user_id"), F.desc("predicted_rating"), "product_id"
    ).take(PREVIEW_ROWS)
    report = {
        **metrics,
        "seconds": stopwatch.seconds,
        "preview": [row.asDict() for row in preview],
    }
    return finish(
        "named recommendations",
        result_df.withColumn("rmse", F.lit(metrics["rmse"]).cast("double")),
        report,
    )
