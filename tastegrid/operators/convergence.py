"""Track convergence by recording a fit's loss and errors after every iteration, without an extra pass over the data.

Solving for a user already requires the item vectors of all their ratings. Held-out ratings are therefore included
with the training ratings at zero weight, and the sweep that solves for a user also measures their errors.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark import Accumulator, AccumulatorParam
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.als import AlsSettings, init_user_factors
from tastegrid.operators.indexing import distinct_ids
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.least_squares import ExplicitRatingsRule, normal_equations
from tastegrid.operators.sides import PAIR, USER, map_sides_concurrently
from tastegrid.operators.splitting import is_train
from tastegrid.operators.sweeps import (
    ITERATIONS_PER_CHECKPOINT,
    BlockedRatings,
    UpdateRule,
)
from tastegrid.sources.workspace import materialize, materialize_with_metrics


@dataclass(frozen=True)
class IterationMetrics:
    """Model metrics after an iteration. `n_scored` counts test rows whose user and item both appear in training."""

    iteration: int
    n_train: int
    n_scored: int
    objective: float
    train_rmse: float | None
    test_rmse: float | None


def trace_fit(split_df: DataFrame, settings: AlsSettings) -> list[IterationMetrics]:
    """Fit ALS on the training rows of a materialized split of explicit ratings and return per-iteration metrics."""
    spark = split_df.sparkSession
    train_ids = map_sides_concurrently(
        spark, lambda side: materialize(distinct_ids(split_df.filter(is_train()), side))
    )
    warm_df = join_dimensions(
        split_df, {side.id: ids for side, ids in train_ids.items()}, "left_semi"
    )
    in_train = is_train().cast("double")
    in_test = (~is_train()).cast("double")
    rating = F.col("rating")
    value_columns = {
        "n_ratings": in_train,
        "total": in_train * rating,
        "n_tests": in_test,
        "test_total": in_test * rating,
    }
    cells, totals = materialize_with_metrics(
        warm_df.withColumns(value_columns).select(*PAIR, *value_columns),
        n_train=F.expr("count_if(n_ratings > 0)"),
        n_scored=F.expr("count_if(n_tests > 0)"),
        train_squares=F.expr("coalesce(sum(total * total), 0)"),
        test_squares=F.expr("coalesce(sum(test_total * test_total), 0)"),
    )

    iterations = range(1, settings.iterations + 1)
    accumulators = {
        iteration: spark.sparkContext.accumulator({}, _LatestByBlockAccumulator())
        for iteration in iterations
    }
    solver = ExplicitRatingsRule(settings.rank, settings.regularization)
    user_factors = init_user_factors(train_ids[USER], settings)
    pending_rules = []
    with BlockedRatings(cells, rank=settings.rank) as matrix:
        for iteration in iterations:
            pending_rules += [
                solver,
                _SolveAndMeasure(settings.rank, solver, accumulators[iteration]),
            ]
            if (
                iteration % ITERATIONS_PER_CHECKPOINT == 0
                or iteration == settings.iterations
            ):
                user_factors, pending_rules = (
                    materialize(matrix.sweep(user_factors, *pending_rules)),
                    [],
                )

    def build_metrics(iteration: int) -> IterationMetrics:
        rating_squares = np.array(
            [totals["train_squares"], totals["test_squares"], 0.0]
        )
        train_sse, test_sse, penalty = sum(
            accumulators[iteration].value.values(), rating_squares
        ).tolist()
        rmses = _root_mean(train_sse, totals["n_train"]), _root_mean(
            test_sse, totals["n_scored"]
        )
        return IterationMetrics(
            iteration,
            totals["n_train"],
            totals["n_scored"],
            train_sse + penalty,
            *rmses
        )

    return [build_metrics(iteration) for iteration in iterations]


def _root_mean(sum_of_squares: float, count: int) -> float | None:
    return math.sqrt(max(sum_of_squares, 0.0) / count) if count else None


class _LatestByBlockAccumulator(AccumulatorParam):
    """Keeps the latest metrics per block, so that a re-executed task is not double-counted."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, metrics: dict, updates: dict) -> dict:
        metrics.update(updates)
        return metrics


@dataclass(frozen=True)
class _SolveAndMeasure(UpdateRule):
    """Applies the same update as `solve` and adds three sums per block to the `report` accumulator.

    The sums are the squared training error and squared test error, each minus its squared ratings, and the L2 penalty.
    """

    solve: ExplicitRatingsRule
    report: Accumulator

    def sums(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        train = normal_equations(vectors, cells["n_ratings"], cells["total"])
        test = normal_equations(vectors, cells["n_tests"], cells["test_total"])
        n_ratings = cells["n_ratings"].sum(axis=1, keepdims=True)
        return np.hstack(
            [n_ratings, train.reshape(len(cells), -1), test.reshape(len(cells), -1)]
        )

    def finish(self, sums: np.ndarray) -> np.ndarray:
        ridge = self.solve.regularization * sums[:, 0]
        train, test = (
            half.reshape(-1, self.rank, self.rank + 1)
            for half in np.hsplit(sums[:, 1:], 2)
        )
        factors = self.solve.finish(
            train + ridge[:, None, None] * np.eye(self.rank, self.rank + 1)
        )
        # For normal equations [A | b], the sum of (rating - x.v)^2 - rating^2 is x'Ax - 2 x.b.
        augmented = np.pad(factors, ((0, 0), (0, 1)), constant_values=-2)
        errors = [
            (factors[:, None, :] @ system @ augmented[:, :, None]).ravel()
            for system in (train, test)
        ]
        penalty = ridge * np.square(factors).sum(
            axis=1
        ) + self.solve.regularization * train.trace(axis1=1, axis2=2)
        return np.column_stack([factors, *errors, penalty])

    def conclude(self, block_no: int, results: np.ndarray) -> np.ndarray:
        self.report.add({block_no: results[:, self.rank :].sum(axis=0)})
        return results[:, : self.rank]
