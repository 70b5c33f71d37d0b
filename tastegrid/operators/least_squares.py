"""Solve for one side of a factor model by least squares while holding the other side fixed.

A full ALS fit repeats this step. On its own, it folds in new ids and refreshes the vectors of existing ones.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrays import to_matrix
from tastegrid.functions.vectors import dot, norm, squared_distance
from tastegrid.operators.joins import join_dimensions, semi_join
from tastegrid.operators.model import FactorModel
from tastegrid.operators.sides import USER, Side
from tastegrid.operators.sweeps import (
    BlockedRatings,
    UpdateRule,
    aggregate_rating_cells,
)
from tastegrid.sources.workspace import materialize


def normal_equations(
    vectors: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build each id's augmented matrix: the sum of weight * v v', with the sum of target * v as the last column."""
    augmented = np.concatenate(
        [vectors * weights[:, :, None], targets[:, :, None]], axis=2
    )
    return vectors.transpose(0, 2, 1) @ augmented


@dataclass(frozen=True)
class _RegularizedRule(UpdateRule):
    """Base rule for normal equations with an L2 penalty of `regularization` per rating."""

    regularization: float

    def finish(self, sums: np.ndarray) -> np.ndarray:
        system = sums.reshape(-1, self.rank, self.rank + 1)
        return np.linalg.solve(system[:, :, :-1], system[:, :, -1:])[:, :, 0]

    def pack(self, sums: np.ndarray) -> np.ndarray:
        row, column = np.triu_indices(self.rank, m=self.rank + 1)
        return sums.take(row * (self.rank + 1) + column, axis=1)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        packed_indices = np.zeros((self.rank + 1, self.rank + 1), int)
        packed_indices[np.triu_indices(self.rank, m=self.rank + 1)] = np.arange(
            packed.shape[1]
        )
        return packed.take(
            np.maximum(packed_indices, packed_indices.T)[:-1].ravel(), axis=1
        )

    def _penalized(self, system: np.ndarray, cells: np.ndarray) -> np.ndarray:
        diagonal = np.arange(system.shape[1])
        system[:, diagonal, diagonal] += self.regularization * cells["n_ratings"].sum(
            axis=1, keepdims=True
        )
        return system


@dataclass(frozen=True)
class ExplicitRatingsRule(_RegularizedRule):
    """Solves for the x that minimizes the sum of (rating - x.v)^2 plus regularization * n * |x|^2 over n ratings."""

    def sums(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the flattened, regularized normal equations."""
        system = normal_equations(vectors, cells["n_ratings"], cells["total"])
        return self._penalized(system, cells).reshape(len(cells), -1)

    def whole(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Solve from all cells at once, using the smaller dual system when there are fewer cells than `rank`."""
        if cells.shape[1] >= self.rank:
            return super().whole(vectors, cells)
        system = (vectors * cells["n_ratings"][:, :, None]) @ vectors.transpose(0, 2, 1)
        coefficients = np.linalg.solve(
            self._penalized(system, cells), cells["total"][:, :, None]
        )
        return (coefficients.transpose(0, 2, 1) @ vectors)[:, 0]


@dataclass(frozen=True)
class ImplicitFeedbackRule(_RegularizedRule):
    """Update rule for implicit feedback (Hu, Koren and Volinsky, 2008).

    Rated cells have preference 1 with confidence 1 + rating; all others have preference 0 with confidence 1.
    """

    gram_of_others: np.ndarray

    def sums(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the rated cells' contribution to the normal equations, excluding the shared Gram matrix."""
        system = normal_equations(
            vectors, cells["total"], cells["n_ratings"] + cells["total"]
        )
        return self._penalized(system, cells).reshape(len(cells), -1)

    def finish(self, sums: np.ndarray) -> np.ndarray:
        """Add the shared Gram matrix and solve."""
        return super().finish(
            sums + np.pad(self.gram_of_others, ((0, 0), (0, 1))).ravel()
        )


@dataclass(frozen=True)
class OutOfFoldRule(UpdateRule):
    """Wraps the `solve` rule, giving zero weight to the cells in the held-out `fold`.

    Each result is a vector followed by its number of training ratings. Ids with no training ratings get zeros.
    """

    solve: UpdateRule
    fold: int

    def sums(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the wrapped rule's sums with the training rating count appended."""
        cells = self._weighted(cells)
        return np.column_stack(
            [self.solve.sums(vectors, cells), cells["n_ratings"].sum(axis=1)]
        )

    def finish(self, sums: np.ndarray) -> np.ndarray:
        """Solve for the ids that have ratings outside the held-out fold."""
        return self._where_rated(sums[:, -1], self.solve.finish, sums[:, :-1])

    def whole(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Solve like `finish`, but from all cells at once."""
        cells = self._weighted(cells)
        return self._where_rated(
            cells["n_ratings"].sum(axis=1), self.solve.whole, vectors, cells
        )

    def pack(self, sums: np.ndarray) -> np.ndarray:
        """Pack the sums, leaving the trailing rating count unchanged."""
        return np.column_stack([self.solve.pack(sums[:, :-1]), sums[:, -1]])

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Unpack the sums, leaving the trailing rating count unchanged."""
        return np.column_stack([self.solve.unpack(packed[:, :-1]), packed[:, -1]])

    def _weighted(self, cells: np.ndarray) -> np.ndarray:
        weighted = np.zeros(cells.shape, cells.dtype)
        train_mask = cells["fold"] != self.fold
        for name in ("n_ratings", "total"):
            weighted[name] = np.where(train_mask, cells[name], 0)
        return weighted

    def _where_rated(
        self, n_ratings: np.ndarray, solve: Callable, *per_id_arrays: np.ndarray
    ) -> np.ndarray:
        solutions = np.zeros((len(n_ratings), self.rank))
        is_rated = n_ratings > 0
        if is_rated.any():
            solutions[is_rated] = solve(*(array[is_rated] for array in per_id_arrays))
        return np.column_stack([solutions, n_ratings])


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the rank x rank Gram matrix, the sum of v v' over all `features`."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch["features"], rank) for batch in batches)
        gram = sum((matrix.T @ matrix for matrix in matrices), np.zeros((rank, rank)))
        yield pa.record_batch({"cell": np.arange(rank * rank), "value": gram.ravel()})

    partial_sums = vectors.select("features").mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return np.asarray(totals["value"]).reshape(rank, rank)


def solve_side(
    ratings: DataFrame,
    side: Side,
    fixed_factors: DataFrame,
    rank: int,
    regularization: float,
) -> DataFrame:
    """Solve for the `features` of each id of `side`, using its `n_ratings` ratings that match `fixed_factors`."""
    # Drop unused vectors first: a sweep shuffles every input vector, into as many blocks as the ratings require.
    required_factors = materialize(
        semi_join(
            fixed_factors.select(side.other.id, "features"), ratings, side.other.id
        )
    )
    matched_ratings = join_dimensions(
        ratings, {side.other.id: required_factors.select(side.other.id)}, "left_semi"
    )
    matrix = BlockedRatings(
        materialize(aggregate_rating_cells(matched_ratings)), solving=[side], rank=rank
    )
    return matrix.sweep(required_factors, ExplicitRatingsRule(rank, regularization))


def fold_in(
    model: FactorModel, ratings: DataFrame, side: Side, regularization: float
) -> DataFrame:
    """Compute vectors for the ids of `side` that are new to the model, from ratings whose other id is known."""
    new_id_ratings = materialize(
        join_dimensions(
            ratings, {side.id: model.factors[side].select(side.id)}, "left_anti"
        )
    )
    return solve_side(
        new_id_ratings, side, model.factors[side.other], model.rank, regularization
    )


def compute_user_drift(
    model: FactorModel, ratings: DataFrame, regularization: float
) -> DataFrame:
    """Compute the `distance` and cosine `similarity` between the current and refit vectors of known users with ratings."""
    joined = solve_side(ratings, USER, model.items, model.rank, regularization).join(
        model.vectors(USER), "user_id"
    )
    norm_product = norm("features", model.rank) * norm("user_vector", model.rank)
    return joined.select(
        "user_id",
        "n_ratings",
        F.sqrt(squared_distance("features", "user_vector", model.rank)).alias(
            "distance"
        ),
        F.try_divide(dot("features", "user_vector", model.rank), norm_product).alias(
            "similarity"
        ),
    )


def refresh_users(
    model: FactorModel, ratings: DataFrame, regularization: float
) -> FactorModel:
    """Return the model with its user vectors refit on `ratings`. Users without ratings keep their vectors."""
    refit_users = solve_side(ratings, USER, model.items, model.rank, regularization)
    joined = model.users.join(
        refit_users.selectExpr("user_id", "features as solved"), "user_id", "left"
    )
    users = joined.selectExpr(
        "user_id", "coalesce(solved, cast(features as array<double>)) as features"
    )
    return FactorModel(materialize(users), model.items, model.rank)
