"""Evaluation metrics for rating predictions: error and coverage."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.errors import rmse, when_scored
from tastegrid.functions.hashing import pair_bucket
from tastegrid.operators.joins import join_dimensions, truly_sized
from tastegrid.operators.model import FactorModel
from tastegrid.operators.sides import PAIR, Side, map_sides_concurrently
from tastegrid.operators.splitting import is_train, train_bucket_threshold
from tastegrid.sources.workspace import materialize, materialize_with_count


class Predictor(Protocol):
    """Interface for models that predict ratings for user-item pairs."""

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that can be scored, with a `prediction` column."""


class HoldoutFallback(Enum):
    """Condition under which evaluation falls back from the test set to the training set."""

    NO_PREDICTIONS = "no-predictions"
    EMPTY_TEST = "empty-test"


@dataclass(frozen=True)
class HoldoutError:
    """An RMSE, the set it was evaluated on and the number of scored rows."""

    evaluated_on: str
    n_scored: int
    rmse: float | None


def coverage_and_error() -> list[Column]:
    """Return the `n_rated`, `n_scored` and `rmse` aggregates for rows with a nullable `prediction`."""
    return [
        F.count("*").alias("n_rated"),
        F.count("prediction").alias("n_scored"),
        rmse(F.col("prediction")).alias("rmse"),
    ]


def error_against_mean(training_mean: float | None) -> list[Column]:
    """Return aggregates over the scored rows: `n_scored`, the training mean's `baseline_rmse` and the model's `rmse`."""
    return [
        F.count("prediction").alias("n_scored"),
        rmse(when_scored(F.lit(training_mean).cast("double"))).alias("baseline_rmse"),
        rmse(F.col("prediction")).alias("rmse"),
    ]


def rating_error(predictor: Predictor, ratings: DataFrame) -> tuple[int, float | None]:
    """Return the number of scored ratings and their RMSE."""
    return tuple(
        predictor.predict(ratings).agg(F.count("*"), rmse(F.col("prediction"))).first()
    )


def holdout_error(
    predictor: Predictor,
    split: DataFrame,
    fallback: HoldoutFallback = HoldoutFallback.NO_PREDICTIONS,
) -> HoldoutError:
    """Compute the RMSE on the test set, or on the training set if the `fallback` condition is met."""
    test = split.filter(~is_train())
    test_error = HoldoutError("test", *rating_error(predictor, test))
    if test_error.n_scored or (
        fallback is HoldoutFallback.EMPTY_TEST and not test.isEmpty()
    ):
        return test_error
    return HoldoutError("train", *rating_error(predictor, split.filter(is_train())))


def holdout_predictions(predictor: Predictor, split: DataFrame) -> DataFrame:
    """Return predictions for the test set, falling back to the training set if no test row can be scored."""
    predictions, n_predictions = materialize_with_count(
        predictor.predict(split.filter(~is_train()))
    )
    return predictions if n_predictions else predictor.predict(split.filter(is_train()))


def train_and_test_errors(predictor: Predictor, split: DataFrame) -> dict:
    """Compute the scored row count and RMSE of the training and test sets in a single pass."""
    prediction = F.col("prediction")
    metrics = predictor.predict(split).agg(
        F.count_if(is_train()).alias("n_train"),
        F.count_if(~is_train()).alias("n_scored"),
        rmse(F.when(is_train(), prediction)).alias("train_rmse"),
        rmse(F.when(~is_train(), prediction)).alias("test_rmse"),
    )
    return metrics.first().asDict()


def error_by_activity(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute coverage and RMSE per `user_band` and `item_band` (the id's rating count rounded down to a power of 4)."""

    def build_dimension(side: Side) -> DataFrame:
        band = F.expr(
            f"shiftleft(1L, (length(bin(count(*))) - 1) & -2) as {side.kind}_band"
        )
        return materialize(
            ratings.groupBy(side.id)
            .agg(band)
            .join(model.vectors(side), side.id, "left")
        )

    dimensions = map_sides_concurrently(ratings.sparkSession, build_dimension)
    enriched = join_dimensions(
        ratings, {side.id: table for side, table in dimensions.items()}
    )
    predictions = enriched.withColumn("prediction", model.prediction())
    return predictions.groupBy("user_band", "item_band").agg(*coverage_and_error())


def cold_start_counts(ratings: DataFrame, train_percents: Sequence[int]) -> DataFrame:
    """Count the test rows whose user or item is unseen in training, for each training percentage of a split by pair.

    An id is in the training set if and only if its minimum bucket is, so one join covers all percentages.
    """
    bucketed = materialize(ratings.select(*PAIR, pair_bucket().alias("bucket")))
    min_buckets = map_sides_concurrently(
        ratings.sparkSession,
        lambda side: truly_sized(
            bucketed.groupBy(side.id).agg(F.min("bucket").alias(f"{side.kind}_lowest"))
        ),
    )
    in_any_test_set = F.col("bucket") >= train_bucket_threshold(
        min(train_percents) / 100
    )
    test_rows = join_dimensions(
        bucketed.filter(in_any_test_set),
        {side.id: table for side, table in min_buckets.items()},
    )
    all_rows = test_rows.unionByName(
        bucketed.filter(~in_any_test_set), allowMissingColumns=True
    )

    def build_counts(percent: int) -> Column:
        threshold = train_bucket_threshold(percent / 100)
        is_test, is_cold_user, is_cold_item = (
            F.col(name) >= threshold
            for name in ("bucket", "user_lowest", "item_lowest")
        )
        return F.struct(
            F.lit(percent).alias("train_percent"),
            F.count_if(~is_test).alias("n_train"),
            F.count_if(is_test).alias("n_test"),
            F.count_if(is_test & ~is_cold_user & ~is_cold_item).alias("n_warm"),
            F.count_if(is_cold_user & ~is_cold_item).alias("n_cold_user"),
            F.count_if(~is_cold_user & is_cold_item).alias("n_cold_item"),
            F.count_if(is_cold_user & is_cold_item).alias("n_cold_both"),
        )

    counts_by_percent = all_rows.agg(
        F.array(*map(build_counts, train_percents)).alias("shares")
    ).select(F.inline("shares"))
    has_warm = F.col("n_warm") > 0
    return counts_by_percent.withColumns(
        {
            "evaluated_on": F.when(has_warm, "test").otherwise("train"),
            "n_evaluated": F.when(has_warm, F.col("n_warm")).otherwise(
                F.col("n_train")
            ),
        }
    )
