"""A sweep's shuffle size must scale with the number of tasks, not the number of blocks."""

import numpy as np
import pytest

from tastegrid.functions import arrays
from tastegrid.operators import als, sweeps
from tastegrid.operators.als import AlsSettings


def fit_and_measure_shuffle(
    monkeypatch, ratings_df, rank: int = 10
) -> tuple[np.ndarray, int]:
    """Run one ALS iteration and return the user factors, ordered by ID, and the shuffled payload size in bytes."""
    payload_sizes = []
    original_step = sweeps.BlockedRatings._step

    def step_spy(blocked_ratings, messages_df, *rules):
        if "parcel" in messages_df.columns:
            payload_sizes.append(
                messages_df.selectExpr("sum(length(parcel))").first()[0]
            )
        return original_step(blocked_ratings, messages_df, *rules)

    with monkeypatch.context() as patch:
        patch.setattr(sweeps.BlockedRatings, "_step", step_spy)
        users_df = als.fit(ratings_df, AlsSettings(rank, iterations=1)).users
    return np.array(
        [row.features for row in users_df.orderBy("user_id").collect()]
    ), sum(payload_sizes)


def test_shuffle_size_does_not_scale_with_block_count(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    id_exprs = (
        f"id % {40 * n_cores} as user_id",
        f"pmod(xxhash64(id), {40 * n_cores}) as item_id",
    )
    ratings_df = spark.range(4000 * n_cores).selectExpr(
        *id_exprs, "1 + id % 401 / 100 as rating"
    )
    baseline_factors, baseline_bytes = fit_and_measure_shuffle(monkeypatch, ratings_df)
    monkeypatch.setattr(sweeps, "CELLS_PER_BLOCK", 500)
    small_block_factors, small_block_bytes = fit_and_measure_shuffle(
        monkeypatch, ratings_df
    )
    np.testing.assert_allclose(small_block_factors, baseline_factors, atol=1e-6)
    assert small_block_bytes < 1.3 * baseline_bytes


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_matrix_compression_reduces_size_and_is_lossless(dtype):
    matrix = np.random.default_rng(0).normal(size=(20_000, 10)).astype(dtype)
    indices = np.array([0, 7, 19_999])
    matrix[7, :3] = np.nan, np.inf, -0.0
    compressed = arrays.compress_matrix(matrix)
    assert len(compressed) < 0.95 * matrix.nbytes
    assert (
        arrays.decompress_matrix_rows(
            compressed, matrix.shape, dtype, indices
        ).tobytes()
        == matrix[indices].tobytes()
    )
