"""Update strategies for the shop's saved model, from cheap incremental updates to full retraining."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.errors import rmse
from tastegrid.jobs.resumable import continue_training
from tastegrid.operators import als
from tastegrid.operators.als import AlsSettings
from tastegrid.operators.cleaning import filter_complete_ratings
from tastegrid.operators.least_squares import fold_in, refresh_users, compute_user_drift
from tastegrid.operators.model import FactorModel
from tastegrid.operators.ranking import TIE_DECIMALS
from tastegrid.operators.recommend import diff_recommendations, top_items
from tastegrid.operators.sides import PAIR, map_sides_concurrently, union_sides
from tastegrid.operators.splitting import is_train, split_by_pair
from tastegrid.sources.models import ModelRegistry, load_saved_model, infer_rank
from tastegrid.sources.tables import SHOP_RATINGS, USER_FACTORS, load, with_product_id
from tastegrid.sources.versioned import SEED_VERSION, KeyedTable
from tastegrid.sources.workspace import materialize, output_folder, summary_table

REGULARIZATION = als.DEFAULT_ALS_SETTINGS.regularization
PROMOTION_SCHEMA = "n_train bigint, n_compared bigint, saved_rmse double, new_rmse double, promoted boolean"
RECOMMENDATIONS_SCHEMA = "user_id bigint, item_id bigint, pos int"


def user_taste_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between each user's saved vector and one refit on current ratings, to prioritize refreshes."""
    model = load_saved_model(spark, data_dir)
    ratings = filter_complete_ratings(load(spark, data_dir, SHOP_RATINGS))
    return compute_user_drift(model, ratings, REGULARIZATION)


def fold_in_new_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute factors for new users and products from ratings that pair them with ids already in the model.

    The extended model is saved as current in `<output>/models`, with existing factors unchanged.
    """
    model = load_saved_model(spark, data_dir)
    ratings = filter_complete_ratings(load(spark, data_dir, SHOP_RATINGS))
    new_factors = map_sides_concurrently(
        spark, lambda side: materialize(fold_in(model, ratings, side, REGULARIZATION))
    )
    all_factors = (
        df.unionByName(new_factors[side].drop("n_ratings"))
        for side, df in model.factors.items()
    )
    registry = ModelRegistry(
        spark, f"{output_folder(spark, output, 'fold_in_new_ids')}/models"
    )
    registry.replace_current(FactorModel(*all_factors, model.rank))
    return union_sides(new_factors, "entity_id", item_kind="product")


def recommendation_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit user factors on current ratings and return only the recommendations that changed.

    `<output>/lists` is seeded with the saved model's recommendations, then upserted to match the new ones.
    """
    model = load_saved_model(spark, data_dir)
    ratings = filter_complete_ratings(load(spark, data_dir, SHOP_RATINGS))
    table_path = f"{output_folder(spark, output, 'recommendation_changes')}/lists"
    table = KeyedTable(
        spark, table_path, RECOMMENDATIONS_SCHEMA, PAIR, deleted_when="pos is null"
    )
    old_recs = materialize(top_items(model, decimals=TIE_DECIMALS))
    new_recs = materialize(
        top_items(refresh_users(model, ratings, REGULARIZATION), decimals=TIE_DECIMALS)
    )
    table.upsert(old_recs, SEED_VERSION)
    table.upsert(
        diff_recommendations(table.read(), new_recs).withColumnRenamed("new_pos", "pos")
    )
    return with_product_id(diff_recommendations(old_recs, new_recs))


def als_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None, iterations: int = 10
) -> DataFrame:
    """Retrain from the saved user factors instead of random ones; an interrupted run resumes from `output`."""
    user_factors = load(spark, data_dir, USER_FACTORS)
    ratings = filter_complete_ratings(load(spark, data_dir, SHOP_RATINGS))
    settings = AlsSettings(rank=infer_rank(user_factors), iterations=iterations)
    model = continue_training(
        ratings, user_factors, output_folder(spark, output, "als_warm_start"), settings
    )
    return union_sides(model.factors, "entity_id", item_kind="product")


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: AlsSettings = als.DEFAULT_ALS_SETTINGS,
) -> DataFrame:
    """Train a new model and compare it with the saved one on the held-out ratings that both can predict.

    Both are published with their RMSE to the `<output>/models` registry, and the better one is promoted to current.
    """
    split = materialize(
        split_by_pair(filter_complete_ratings(load(spark, data_dir, SHOP_RATINGS)))
    )
    with als.TrainingSet(split.filter(is_train()), settings.rank) as training_set:
        saved_model = load_saved_model(spark, data_dir)
        new_model = training_set.fit(settings)
    saved_predictions = saved_model.predict(
        split.filter(~is_train())
    ).withColumnRenamed("prediction", "saved_prediction")
    predictions = new_model.predict(materialize(saved_predictions))
    metrics = predictions.agg(
        F.count("*"), rmse(F.col("saved_prediction")), rmse(F.col("prediction"))
    )
    n_compared, saved_rmse, new_rmse = metrics.first()
    promoted = n_compared > 0 and new_rmse < saved_rmse

    registry = ModelRegistry(
        spark, f"{output_folder(spark, output, 'retrain_and_promote')}/models"
    )
    saved_version = registry.publish(
        saved_model, {"n_compared": n_compared, "rmse": saved_rmse}
    )
    new_version = registry.publish(
        new_model,
        {"n_compared": n_compared, "rmse": new_rmse, "settings": asdict(settings)},
    )
    registry.promote(new_version if promoted else saved_version)
    comparison = {
        "n_compared": n_compared,
        "saved_rmse": saved_rmse,
        "new_rmse": new_rmse,
        "promoted": promoted,
    }
    return summary_table(
        spark, [{"n_train": training_set.n_cells, **comparison}], PROMOTION_SCHEMA
    )
