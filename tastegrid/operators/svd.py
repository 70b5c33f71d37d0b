"""Truncated SVD of the rating matrix, treating unrated cells as zeros.

Uses block Lanczos with full reorthogonalization and thick restarts (Wu and Simon, 2000). A block ("bundle") of item
vectors is multiplied by the matrix and its transpose, then orthogonalized against the earlier blocks to form the next.
The singular vectors are approximated by Ritz vectors, which are linear combinations of all blocks so far. Blocks stay
distributed; only their small Gram matrices are collected, and user vectors are aggregated in the tasks that compute
them. MLlib's `RowMatrix` would hold a row per item in one process.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrays import to_matrix, to_vectors
from tastegrid.functions.hashing import SEED
from tastegrid.functions.vectors import random_vector
from tastegrid.operators.least_squares import gram_matrix
from tastegrid.operators.model import FactorModel
from tastegrid.operators.sides import ITEM, SIDES
from tastegrid.operators.sizing import compute_bound_partition_count
from tastegrid.operators.sweeps import (
    BlockedRatings,
    UpdateRule,
    aggregate_rating_cells,
)
from tastegrid.sources.workspace import (
    RollingCheckpointer,
    materialize,
    materialize_with_metrics,
)

# Restart after this many multiplications, keeping only a few leading Ritz vectors per requested singular value.
MULTIPLICATIONS_PER_RESTART = 8
_RESTART_VECTORS_PER_VALUE = 3
# Squared singular values below this fraction of the largest are treated as rounding noise.
_NOISE_FLOOR = 1e-13


@dataclass(frozen=True)
class Decomposition:
    """Singular `values` in descending order, their unit `vectors` by user and item, and the squared Frobenius norm."""

    values: list[float]
    vectors: FactorModel
    total_energy: float


@dataclass(frozen=True)
class _MultiplySweep(UpdateRule):
    """An update rule that multiplies the matrix by the other side's vectors and scales the result by `scale`."""

    precision: DTypeLike
    scale: np.ndarray | float = 1.0

    @property
    def sum_precision(self) -> DTypeLike:
        return self.precision

    def sums(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return np.einsum("ic,icr->ir", cells["total"], vectors)

    def finish(self, sums: np.ndarray) -> np.ndarray:
        return sums * self.scale


@dataclass(frozen=True)
class _Estimates:
    """Ritz pairs: squared singular values in descending order, with unit-vector coefficients as columns of `mixes`."""

    squares: np.ndarray
    mixes: np.ndarray

    def with_bundle(self, gram: np.ndarray, width: int) -> "_Estimates":
        """Update the estimates with a new block, given the Gram matrix of [earlier blocks, new block, its product]."""
        n_old = len(self.mixes)
        n_total = len(gram) - width
        overlaps = gram[:n_total, :n_total]
        old_basis = np.pad(self.mixes, ((0, width), (0, 0)))
        new_basis = np.eye(n_total, width, -n_old) - old_basis @ (
            old_basis.T @ overlaps[:, n_old:]
        )
        # A block's vectors have norm close to 1, or 0 once the Krylov subspace is exhausted.
        eigvals, eigvecs = np.linalg.eigh(new_basis.T @ overlaps @ new_basis)
        new_basis = (
            new_basis @ eigvecs[:, eigvals > 0.01] / np.sqrt(eigvals[eigvals > 0.01])
        )

        # The products of earlier blocks are not retained, so rebuild their projection from the Ritz pairs.
        old_overlaps = overlaps @ old_basis
        projected = old_overlaps * self.squares @ old_overlaps.T
        projected[:, n_old:] = gram[:n_total, n_total:]
        projected[n_old:, :n_old] = gram[n_total:, :n_old]
        basis = np.hstack([old_basis, new_basis])
        eigvals, eigvecs = np.linalg.eigh(
            basis.T @ (projected + projected.T) @ basis / 2
        )
        return _Estimates(eigvals[::-1], basis @ eigvecs[:, ::-1])

    def remainder(self, gram: np.ndarray) -> np.ndarray:
        """Return coefficients over [blocks, last product] for the product's component orthogonal to the blocks."""
        n_total = len(self.mixes)
        return np.vstack(
            [
                -self.mixes @ (self.mixes.T @ gram[:n_total, n_total:]),
                np.eye(len(gram) - n_total),
            ]
        )

    def unit_remainder(
        self, gram: np.ndarray, floor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `remainder`, orthonormalized where squared norms exceed `floor`, and a mask of those columns."""
        residual = self.remainder(gram)
        eigvals, eigvecs = np.linalg.eigh(residual.T @ gram @ residual)
        return residual @ eigvecs / np.sqrt(np.maximum(eigvals, floor)), eigvals > floor

    def have_converged(
        self, gram: np.ndarray, rank: int, tolerance: float, eps: float
    ) -> bool:
        """Check whether the residuals of the leading Ritz vectors, derived from `remainder`, are within tolerance."""
        residual = self.remainder(gram)
        coeffs = self.mixes[-rank:, :rank]
        squared_norms = np.diag(coeffs.T @ residual.T @ gram @ residual @ coeffs)
        rounding_error = _NOISE_FLOOR * np.diag(gram)[-rank:] @ coeffs**2
        max_residual = (
            tolerance * np.maximum(self.squares[:rank], 0) + eps * self.squares[0]
        )
        return bool(np.all(squared_norms + rounding_error <= max_residual**2))


def decompose(
    pairs: DataFrame, rank: int, tolerance: float = 2e-3, seed: int = SEED
) -> Decomposition:
    """Compute up to `rank` leading positive singular triplets from materialized, distinct pairs with a `rating`.

    Iteration stops when every triplet's relative residual is within `tolerance`; the relative error of the singular
    values is then about `tolerance` squared. Vectors are shuffled in single precision, falling back to double
    precision if the values span so wide a range that rounding would exceed that error.
    """
    by_item = pairs.groupBy("item_id").agg(F.expr("sum(rating * rating) as energy"))
    item_energies, metrics = materialize_with_metrics(
        by_item, total_energy=F.sum("energy")
    )
    if not metrics["total_energy"]:
        empty = (
            pairs.selectExpr(
                side.id, "cast(array() as array<double>) as features"
            ).distinct()
            for side in SIDES
        )
        return Decomposition([], FactorModel(*empty, 0), 0.0)

    # Scale the matrix to unit Frobenius norm so that its products cannot overflow.
    initial = _random_initial_vectors(item_energies, rank, seed)
    norm = np.sqrt(metrics["total_energy"])
    for precision in (np.float32, np.float64):
        with BlockedRatings(
            aggregate_rating_cells(pairs), precision=precision, rank=rank, summing=ITEM
        ) as matrix:
            eigvals, items = _leading_vectors(
                matrix, initial, _MultiplySweep(rank, precision, 1 / norm), tolerance
            )
            if precision is np.float32 and not _can_use_single_precision(
                eigvals, rank, tolerance
            ):
                continue
            values = norm * np.sqrt(eigvals)
            users = materialize(
                matrix.sweep(
                    items, _MultiplySweep(len(values), precision, 1 / values)
                ).drop("n_ratings")
            )
            break
    return Decomposition(
        values.tolist(), FactorModel(users, items, len(values)), metrics["total_energy"]
    )


def _can_use_single_precision(eigvals: np.ndarray, rank: int, tolerance: float) -> bool:
    """Check that all `rank` values were found and their float32 rounding error is within `tolerance` squared.

    Rounding shifts an eigenvalue by at most eps / 2 times the largest; the square root halves the relative error.
    """
    return (
        len(eigvals) == rank
        and np.finfo(np.float32).eps / 4 * eigvals[0] <= tolerance**2 * eigvals[-1]
    )


def _leading_vectors(
    matrix: BlockedRatings, initial: DataFrame, rule: _MultiplySweep, tolerance: float
) -> tuple[np.ndarray, DataFrame]:
    """Return the largest positive squared singular values, at most one per initial vector, and their item vectors."""
    rank = rule.rank
    eps = np.finfo(rule.precision).eps
    n_partitions = compute_bound_partition_count(initial)
    checkpointer, estimates = RollingCheckpointer(
        keep=2 * MULTIPLICATIONS_PER_RESTART + 4
    ), _Estimates(np.empty(0), np.empty((0, 0)))
    with ExitStack() as cleanup:

        def partition_and_cache(df: DataFrame) -> DataFrame:
            """Co-partition a block by item and cache it, so that it is shuffled only for its first join."""
            df = df.select("item_id", matrix.as_mailed.alias("features")).repartition(
                n_partitions, "item_id"
            )
            df = df.sortWithinPartitions("item_id").persist()
            cleanup.callback(df.unpersist)
            return df

        def orthonormalize(product: DataFrame, gram: np.ndarray) -> DataFrame | None:
            """Orthonormalize a product against the existing blocks, or return None if it lies in their span.

            Components with very small norms are rescaled and reorthogonalized.
            """
            coeffs, above_floor = estimates.unit_remainder(
                gram, _NOISE_FLOOR * np.diag(gram)[-rank:].max()
            )
            candidate = checkpointer.store(
                _multiply_bundle(_concat_bundles([*blocks, product]), coeffs)
            )
            product.unpersist()
            if above_floor.all():
                return candidate
            joined = _concat_bundles([*blocks, partition_and_cache(candidate)])
            coeffs, above_floor = estimates.unit_remainder(
                gram_matrix(joined, len(gram)), _NOISE_FLOOR
            )
            return (
                checkpointer.store(_multiply_bundle(joined, coeffs * above_floor))
                if above_floor.any()
                else None
            )

        blocks, initial = [], partition_and_cache(initial)
        next_block = orthonormalize(initial, gram_matrix(initial, rank))
        while next_block is not None:
            if len(blocks) == MULTIPLICATIONS_PER_RESTART:
                ritz_values = estimates.squares[: _RESTART_VECTORS_PER_VALUE * rank]
                ritz_vectors = checkpointer.store(
                    _multiply_bundle(
                        _concat_bundles(blocks), estimates.mixes[:, : len(ritz_values)]
                    )
                )
                cleanup.close()
                blocks, estimates = [partition_and_cache(ritz_vectors)], _Estimates(
                    ritz_values, np.eye(len(ritz_values))
                )
            blocks.append(partition_and_cache(next_block))
            product = partition_and_cache(matrix.sweep(next_block, rule, rule))
            gram = gram_matrix(
                _concat_bundles([*blocks, product]), len(estimates.mixes) + 2 * rank
            )
            estimates = estimates.with_bundle(gram, rank)
            next_block = (
                None
                if estimates.have_converged(gram, rank, tolerance, eps)
                else orthonormalize(product, gram)
            )

        eigvals = estimates.squares[
            estimates.squares > _NOISE_FLOOR * estimates.squares[0]
        ][:rank]
        basis = _concat_bundles(blocks).withColumn(
            "features", F.col("features").cast("array<double>")
        )
        return eigvals, materialize(
            _multiply_bundle(basis, estimates.mixes[:, : len(eigvals)])
        )


def _random_initial_vectors(
    item_energies: DataFrame, width: int, seed: int
) -> DataFrame:
    """Generate random initial vectors weighted toward the items with the highest `energy`.

    Those items dominate the leading singular vectors, so the weighting saves several sweeps.
    """
    energy_cutoff = (
        item_energies.filter("energy > 0")
        .orderBy(F.desc("energy"))
        .take(width)[-1]
        .energy
    )
    weight = F.greatest(
        F.least(F.col("energy") / energy_cutoff, F.lit(1.0)), F.lit(0.05)
    )
    features = F.transform(
        random_vector("item_id", width, seed, signed=True), lambda value: value * weight
    )
    return item_energies.select("item_id", features.alias("features"))


def _concat_bundles(blocks: list[DataFrame]) -> DataFrame:
    """Join blocks that cover the same items and concatenate their `features`."""
    names = [f"bundle_{i}" for i in range(len(blocks))]
    joined, *others = (
        block.toDF("item_id", name) for block, name in zip(blocks, names)
    )
    for other in others:
        joined = joined.join(other.hint("merge"), "item_id")
    return joined.select("item_id", F.concat(*names).alias("features"))


def _multiply_bundle(block: DataFrame, coeffs: np.ndarray) -> DataFrame:
    """Right-multiply a distributed block of vectors by a small local matrix."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_vectors(to_matrix(batch["features"], len(coeffs)) @ coeffs)
            yield batch.set_column(1, "features", features.cast(batch["features"].type))

    return block.mapInArrow(multiply, block.schema)
