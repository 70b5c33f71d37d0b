"""Mean and bias predictors, used as baselines for a factor model or combined with one fitted to their residuals."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators import als
from tastegrid.operators.joins import join_dimensions, truly_sized
from tastegrid.operators.model import FactorModel
from tastegrid.operators.sides import PAIR, SIDES, Side
from tastegrid.operators.sweeps import (
    BlockedRatings,
    UpdateRule,
    aggregate_rating_cells,
)
from tastegrid.sources.workspace import materialize


def mean_rating(ratings: DataFrame) -> float | None:
    """Return the global mean rating, or None if there are no ratings."""
    return ratings.agg(F.avg("rating")).first()[0]


@dataclass(frozen=True)
class MeanPredictor:
    """Predicts the mean training rating per user or item, or the global mean if `side` is None."""

    train: DataFrame
    side: Side | None = None

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the training mean as `prediction`, dropping pairs that have none."""
        if self.side is None:
            mean = F.lit(mean_rating(self.train)).cast("double")
            return pairs.withColumn("prediction", mean).filter(mean.isNotNull())
        means = self.train.groupBy(self.side.id).agg(
            F.avg("rating").alias("prediction")
        )
        return join_dimensions(pairs, {self.side.id: truly_sized(means)})


@dataclass(frozen=True)
class BiasModel:
    """A global mean plus a `bias` per user and per item, with an optional factor model for the residuals."""

    global_mean: float | None
    biases: dict[Side, DataFrame]
    residual: FactorModel | None = None

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `is_cold`, `global_mean`, both biases and `prediction`. Unknown ids contribute 0; no rows are dropped."""
        terms = join_dimensions(
            pairs, {side.id: self._parameters(side) for side in SIDES}, "left"
        ).withColumns(
            {
                "is_cold": F.expr("user_bias is null or item_bias is null"),
                "global_mean": F.lit(self.global_mean).cast("double"),
                "interaction": (
                    self.residual.prediction() if self.residual else F.lit(0.0)
                ),
            }
        )
        return terms.fillna(0, ["user_bias", "item_bias", "interaction"]).selectExpr(
            *pairs.columns,
            "is_cold",
            "global_mean",
            "user_bias",
            "item_bias",
            "global_mean + user_bias + item_bias + interaction as prediction",
        )

    def _parameters(self, side: Side) -> DataFrame:
        biases = self.biases[side].selectExpr(side.id, f"bias as {side.kind}_bias")
        return (
            materialize(biases.join(self.residual.vectors(side), side.id))
            if self.residual
            else biases
        )


@dataclass(frozen=True)
class _RegularizedBias(UpdateRule):
    """Update rule that computes each bias, as a one-element vector, from the other side's biases."""

    global_mean: float
    regularization: float
    prior_weight: float

    def sums(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        residuals = cells["total"] - cells["n_ratings"] * (
            self.global_mean + vectors[:, :, 0]
        )
        return np.column_stack([residuals.sum(axis=1), cells["n_ratings"].sum(axis=1)])

    def finish(self, sums: np.ndarray) -> np.ndarray:
        residual, n_ratings = np.hsplit(sums, 2)
        return residual / ((1 + self.regularization) * n_ratings + self.prior_weight)


def fit_biases(
    ratings: DataFrame,
    iterations: int = 10,
    regularization: float = 0.1,
    prior_weight: float = 0.0,
) -> BiasModel:
    """Fit item and user biases to materialized ratings by alternating updates, starting from zero.

    Each bias is the sum of the residuals of its n ratings, divided by (1 + regularization) * n + prior_weight.
    """
    global_mean = mean_rating(ratings)
    rule = _RegularizedBias(1, global_mean, regularization, prior_weight)
    # One user row is enough to identify the starting side; users without a vector also default to zero.
    initial_biases = ratings.limit(1).selectExpr("user_id", "array(0D) as features")
    with BlockedRatings(aggregate_rating_cells(ratings), rank=rule.rank) as matrix:
        fitted = matrix.alternate(initial_biases, rule, iterations)
    biases = {
        side: df.selectExpr(side.id, "n_ratings", "features[0] as bias")
        for side, df in fitted.items()
    }
    return BiasModel(global_mean, biases)


def fit_biased_factors(ratings: DataFrame, settings: als.AlsSettings) -> BiasModel:
    """Fit biases to materialized ratings, shrunk toward zero for rare ids, then fit ALS factors to the residuals."""
    bias_model = fit_biases(ratings, iterations=3, regularization=0.0, prior_weight=1.5)
    residuals = bias_model.predict(ratings).selectExpr(
        *PAIR, "rating - prediction as rating"
    )
    return replace(bias_model, residual=als.fit(materialize(residuals), settings))
