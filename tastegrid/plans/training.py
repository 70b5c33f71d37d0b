"""Train a matrix factorization model and generate factors, predictions or recommendations from it."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators import als
from tastegrid.operators.als import AlsSettings
from tastegrid.operators.baselines import fit_biased_factors
from tastegrid.operators.cleaning import (
    has_both_ids,
    mean_rating_per_pair,
    parse_usable_ratings,
)
from tastegrid.operators.evaluation import holdout_predictions
from tastegrid.operators.recommend import DEFAULT_TOP_K, top_items
from tastegrid.operators.sides import PAIR, union_sides
from tastegrid.operators.splitting import is_train, split_by_pair
from tastegrid.sources.models import ModelRegistry
from tastegrid.sources.tables import (
    HISTORY,
    SHOP_RATINGS,
    load,
    with_asin,
    with_product_id,
)
from tastegrid.sources.workspace import materialize, output_folder


def _split_pair_means(spark: SparkSession, data_dir: str) -> DataFrame:
    pair_means = mean_rating_per_pair(
        parse_usable_ratings(load(spark, data_dir, HISTORY))
    ).select(*PAIR, "rating")
    return materialize(split_by_pair(pair_means))


def als_factors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: AlsSettings = als.DEFAULT_ALS_SETTINGS,
) -> DataFrame:
    """Fit ALS on the full history and save the result as the current model in the `<output>/models` registry.

    Returns the factor vectors read back from the registry, keyed by the original ids.
    """
    model = als.fit(parse_usable_ratings(load(spark, data_dir, HISTORY)), settings)
    registry = ModelRegistry(
        spark, f"{output_folder(spark, output, 'als_factors')}/models"
    )
    return union_sides(
        registry.replace_current(model, {"settings": asdict(settings)}).factors
    )


def als_holdout_predictions(
    spark: SparkSession, data_dir: str, settings: AlsSettings = als.DEFAULT_ALS_SETTINGS
) -> DataFrame:
    """Return actual and predicted ratings for held-out history pairs, excluding cold-start users and items."""
    split = _split_pair_means(spark, data_dir)
    predictions = holdout_predictions(
        als.fit(split.filter(is_train()), settings), split
    )
    return with_asin(
        predictions.select(
            *PAIR, F.col("side").alias("evaluated_on"), "rating", "prediction"
        )
    )


def biased_mf_predictions(
    spark: SparkSession, data_dir: str, settings: AlsSettings = als.DEFAULT_ALS_SETTINGS
) -> DataFrame:
    """Predict all held-out history pairs, including cold-start ones, from the mean, user/item biases and factors."""
    split = _split_pair_means(spark, data_dir)
    model = fit_biased_factors(split.filter(is_train()), settings)
    return with_asin(model.predict(split.filter(~is_train()).drop("side")))


def implicit_als_recommendations(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend shop products, treating every rating as implicit feedback; `is_hit` marks held-out interactions.

    As in the other ALS fits, the regularization of 0.1 is scaled by each user's or item's number of training pairs.
    """
    interactions = (
        load(spark, data_dir, SHOP_RATINGS)
        .filter(has_both_ids())
        .groupBy(*PAIR)
        .agg(F.count("*").alias("rating"))
    )
    split = materialize(split_by_pair(interactions))
    train = split.filter(is_train())
    held_out = split.filter(~is_train()).select(*PAIR, F.lit(True).alias("is_hit"))
    recs = top_items(als.fit(train, AlsSettings(implicit=True)), k, seen=train)
    labeled_recs = recs.join(held_out, PAIR, "left").fillna(False)
    return with_product_id(
        labeled_recs.select("user_id", "pos", "item_id", "score", "is_hit")
    )
