"""Matrix factorization by alternating least squares (ALS), using the ratings' original string or 64-bit ids.

Training runs as `sweeps` from an initialization that depends only on the ids and the seed, so the result is independent
of input size and partitioning. MLlib minimizes the same loss, but keeps all ratings for an id in one task.
"""

from copy import copy
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.hashing import SEED
from tastegrid.functions.vectors import random_vector
from tastegrid.operators.least_squares import (
    ExplicitRatingsRule,
    ImplicitFeedbackRule,
    OutOfFoldRule,
    gram_matrix,
)
from tastegrid.operators.model import DEFAULT_RANK, FactorModel
from tastegrid.operators.sides import ITEM, SIDES, USER, Side
from tastegrid.operators.sweeps import (
    BlockedRatings,
    UpdateRule,
    aggregate_rating_cells,
)
from tastegrid.sources.workspace import RollingCheckpointer


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Regularization is scaled by each id's rating count.

    With `implicit`, a rating is a positive interaction strength rather than a value to predict.
    """

    rank: int = DEFAULT_RANK
    iterations: int = 10
    regularization: float = 0.1
    seed: int = SEED
    implicit: bool = False

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError(
                f"rank, iterations and regularization must be positive: {self}"
            )


DEFAULT_ALS_SETTINGS = AlsSettings()


def fit(
    ratings: DataFrame, settings: AlsSettings = DEFAULT_ALS_SETTINGS
) -> FactorModel:
    """Fit an ALS model. The ratings must have no nulls and should be materialized, as they are read several times."""
    with TrainingSet(ratings, settings.rank) as training_set:
        return training_set.fit(settings)


def init_user_factors(users: DataFrame, settings: AlsSettings) -> DataFrame:
    """Initialize each user's factor vector deterministically from the id and the seed. `users` must be distinct."""
    return users.select(
        "user_id",
        random_vector("user_id", settings.rank, settings.seed).alias("features"),
    )


class TrainingSet(BlockedRatings):
    """Context manager that partitions non-null ratings into blocks once, for reuse across fits up to `rank`.

    With `has_folds`, the blocks retain each rating's `fold`, so `without` can reuse them for cross-validation.
    """

    def __init__(
        self, ratings: DataFrame, rank: int | None = None, has_folds: bool = False
    ):
        labels = ["fold"] if has_folds else []
        super().__init__(
            aggregate_rating_cells(ratings, labels),
            precision=np.float32,
            rank=rank,
            labels=labels,
        )
        self._held_out: int | None = None

    def without(self, fold: int) -> "TrainingSet":
        """Return a view that holds out `fold` without reshuffling. Only valid inside this set's `with` block."""
        if not self._labels or self._held_out is not None:
            raise ValueError("only a whole training set with folds can leave one out")
        subset = copy(self)
        subset.cells = self.cells.filter(F.col("fold") != fold)
        subset.n_cells, subset._held_out = subset.cells.count(), fold
        return subset

    def sweep(self, vectors: DataFrame, *rules: UpdateRule) -> DataFrame:
        """Run a sweep, giving any held-out fold zero weight and dropping ids that appear only in that fold."""
        if self._held_out is None:
            return super().sweep(vectors, *rules)
        updated = super().sweep(
            vectors, *(OutOfFoldRule(rule.rank, rule, self._held_out) for rule in rules)
        )
        features, rank = F.col("features"), rules[-1].rank
        with_counts = updated.withColumns(
            {
                "n_ratings": features[rank].cast("bigint"),
                "features": F.slice(features, 1, rank),
            }
        )
        return with_counts.filter("n_ratings > 0")

    def fit(self, settings: AlsSettings) -> FactorModel:
        """Fit and materialize a model with single-precision factors, solving for the user factors last."""
        initial_factors = init_user_factors(self.ids(USER), settings)
        if not self.n_cells:
            factors = {
                side: self.cells.selectExpr(
                    side.id, "0L as n_ratings", "null as features"
                )
                for side in SIDES
            }
        elif settings.implicit:
            factors = self._fit_implicit(initial_factors, settings)
        else:
            rule = ExplicitRatingsRule(settings.rank, settings.regularization)
            factors = self.alternate(
                initial_factors, rule, settings.iterations, pause_at=ITEM
            )
        columns = ["n_ratings", "cast(features as array<float>) as features"]
        return FactorModel(
            *(factors[side].selectExpr(side.id, *columns) for side in SIDES),
            settings.rank,
        )

    def _fit_implicit(
        self, start: DataFrame, settings: AlsSettings
    ) -> dict[Side, DataFrame]:
        if self._held_out is not None:
            # Every user vector contributes to the Gram matrix, so exclude users with no training ratings.
            start = init_user_factors(self.cells.select(USER.id).distinct(), settings)
        factors = {USER: start}
        checkpointer = RollingCheckpointer(keep=2)
        for side in (ITEM, USER) * settings.iterations:
            fixed_factors = factors[side.other]
            rule = ImplicitFeedbackRule(
                settings.rank,
                settings.regularization,
                gram_matrix(fixed_factors, settings.rank),
            )
            factors[side] = checkpointer.store(self.sweep(fixed_factors, rule))
        return factors
