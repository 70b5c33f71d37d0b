"""Modeling experiments on hyperparameters, training set size, convergence and retraining frequency."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.hashing import md5_uniform
from tastegrid.jobs.recipes import RANK_20
from tastegrid.jobs.reporting import Stopwatch
from tastegrid.operators import als
from tastegrid.operators.als import AlsSettings, TrainingSet
from tastegrid.operators.baselines import mean_rating
from tastegrid.operators.cleaning import filter_complete_ratings, parse_usable_ratings
from tastegrid.operators.convergence import trace_fit
from tastegrid.operators.evaluation import (
    error_against_mean,
    train_and_test_errors,
    holdout_error,
)
from tastegrid.operators.model import FactorModel
from tastegrid.operators.sides import PAIR
from tastegrid.operators.splitting import (
    assign_folds,
    take_lowest_hash_rows,
    is_train,
    split_by_pair,
)
from tastegrid.session import map_concurrently
from tastegrid.sources.models import ModelRegistry
from tastegrid.sources.tables import FEED, HISTORY, SHOP_RATINGS, load
from tastegrid.sources.workspace import (
    materialize,
    materialize_with_count,
    output_folder,
    summary_table,
)

logger = logging.getLogger(__name__)

PARAM_GRID = tuple(
    AlsSettings(rank, iterations, regularization)
    for rank, iterations in ((10, 10), (20, 15), (30, 20))
    for regularization in (0.05, 0.1)
)
SUBSET_SIZES = (1000, 3000, 1_000_000)
TRACE_SETTINGS = AlsSettings(iterations=20)

GRID_SCHEMA = (
    "setting_no int, factor_rank int, iterations int, regularization double, "
    "n_train bigint, n_scored bigint, train_rmse double, test_rmse double, is_best boolean"
)
FOLDS_SCHEMA = "fold int, n_train bigint, n_test bigint, n_scored bigint, baseline_rmse double, rmse double"
SIZES_SCHEMA = (
    "data_size string, n_rows bigint, evaluated_on string, n_scored bigint, rmse double"
)
TRACE_SCHEMA = "iteration int, n_train bigint, n_scored bigint, objective double, train_rmse double, test_rmse double"


def als_grid_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[AlsSettings] = PARAM_GRID,
) -> DataFrame:
    """Run a grid search on one split of the shop ratings and save the best model as current in `<output>/models`.

    Trials run concurrently, so each logged duration includes time spent waiting on other trials.
    """
    split = materialize(
        split_by_pair(filter_complete_ratings(load(spark, data_dir, SHOP_RATINGS)))
    )

    def run_trial(settings: AlsSettings) -> tuple[FactorModel, dict]:
        stopwatch = Stopwatch()
        model = training_set.fit(settings)
        metrics = {**train_and_test_errors(model, split), "seconds": stopwatch.seconds}
        logger.info("%s: %s", settings, metrics)
        return model, metrics

    with TrainingSet(
        split.filter(is_train()), max(settings.rank for settings in grid)
    ) as training_set:
        models, metrics = zip(*map_concurrently(spark, run_trial, grid))
    scored_indices = [
        idx for idx in range(len(grid)) if metrics[idx]["test_rmse"] is not None
    ]
    best_idx = min(
        scored_indices, key=lambda idx: metrics[idx]["test_rmse"], default=None
    )
    if best_idx is not None:
        registry = ModelRegistry(
            spark, f"{output_folder(spark, output, 'als_grid_search')}/models"
        )
        registry.replace_current(
            models[best_idx], {"settings": asdict(grid[best_idx]), **metrics[best_idx]}
        )
    rows = (
        {
            "setting_no": idx + 1,
            "factor_rank": settings.rank,
            "is_best": idx == best_idx,
        }
        | asdict(settings)
        | metrics[idx]
        for idx, settings in enumerate(grid)
    )
    return summary_table(spark, rows, GRID_SCHEMA)


def als_cross_validation(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    settings: AlsSettings = als.DEFAULT_ALS_SETTINGS,
) -> DataFrame:
    """Compute model and mean-baseline RMSE per fold of the shop ratings to show the variation across splits."""
    ratings = materialize(
        assign_folds(
            filter_complete_ratings(load(spark, data_dir, SHOP_RATINGS)), n_folds
        )
    )

    def evaluate_fold(fold: int) -> dict:
        train = ratings.filter(F.col("fold") != fold)
        test = ratings.filter(F.col("fold") == fold)
        training_set = all_folds.without(fold)
        predictions = training_set.fit(settings).predict(test, keep_unknown=True)
        metrics = predictions.agg(
            F.count("*").alias("n_test"), *error_against_mean(mean_rating(train))
        ).first()
        return {"fold": fold, "n_train": training_set.n_cells, **metrics.asDict()}

    with TrainingSet(ratings, settings.rank, has_folds=True) as all_folds:
        return summary_table(
            spark,
            map_concurrently(spark, evaluate_fold, range(n_folds), threads=5),
            FOLDS_SCHEMA,
        )


def als_data_size_sweep(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = SUBSET_SIZES,
    settings: AlsSettings = RANK_20.settings,
) -> DataFrame:
    """Split, fit and evaluate separately on nested subsets of the history and on `all` of it, logging each duration.

    Subsets are filled user by user, ordered by user id hash. Sizes with the same row count reuse a cached run.
    """
    history, n_usable = materialize_with_count(
        parse_usable_ratings(load(spark, data_dir, HISTORY))
    )
    user_hash = F.expr(md5_uniform("user_id"))
    sort_keys = [F.md5("user_id"), "item_id", "rating"]

    @cache
    def evaluate_subset(n_rows: int) -> dict:
        stopwatch = Stopwatch()
        subset = (
            history
            if n_rows == n_usable
            else take_lowest_hash_rows(history, n_rows, user_hash, sort_keys)
        )
        split = materialize(split_by_pair(subset))
        metrics = holdout_error(als.fit(split.filter(is_train()), settings), split)
        return {"n_rows": n_rows, **asdict(metrics), "seconds": stopwatch.seconds}

    row_counts = {**{str(size): min(size, n_usable) for size in sizes}, "all": n_usable}
    rows = [
        {"data_size": label, **evaluate_subset(n_rows)}
        for label, n_rows in row_counts.items()
    ]
    logger.info(
        "seconds per data size: %s", {row["data_size"]: row["seconds"] for row in rows}
    )
    return summary_table(spark, rows, SIZES_SCHEMA)


def als_convergence_trace(
    spark: SparkSession, data_dir: str, settings: AlsSettings = TRACE_SETTINGS
) -> DataFrame:
    """Report loss and train/test RMSE per iteration of one fit on the shop ratings, to tune the iteration count."""
    split = materialize(
        split_by_pair(filter_complete_ratings(load(spark, data_dir, SHOP_RATINGS)))
    )
    return summary_table(spark, map(asdict, trace_fit(split, settings)), TRACE_SCHEMA)


def model_error_by_day(
    spark: SparkSession, data_dir: str, settings: AlsSettings = als.DEFAULT_ALS_SETTINGS
) -> DataFrame:
    """Fit on the history and report daily coverage and error on the feed to show how fast the model goes stale."""
    history = parse_usable_ratings(load(spark, data_dir, HISTORY))
    feed = parse_usable_ratings(load(spark, data_dir, FEED))
    events = materialize(
        feed.selectExpr(
            "event_id", *PAIR, "rating", "date(received_at) as received_day"
        ).distinct()
    )
    by_day = (
        als.fit(history, settings)
        .predict(events, keep_unknown=True)
        .groupBy("received_day")
    )
    return by_day.agg(
        F.count("*").alias("n_events"), *error_against_mean(mean_rating(history))
    )
