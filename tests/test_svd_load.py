"""SVD shuffle size must scale with the item count, and numeric precision must adapt to the singular values."""

import numpy as np
import pytest

from tastegrid.operators import svd
from tastegrid.operators.sweeps import BlockedRatings


def matrix_to_ratings_df(spark, matrix: np.ndarray):
    ratings = [
        (int(user), int(item), float(matrix[user, item]))
        for user, item in np.argwhere(matrix)
    ]
    return spark.createDataFrame(
        ratings, "user_id bigint, item_id bigint, rating double"
    )


def test_matrix_products_do_not_shuffle_a_vector_per_user(spark, monkeypatch):
    payload_sizes = []
    original_step = BlockedRatings._step

    def step_spy(blocked_ratings, messages_df, *rules):
        if "parcel" in messages_df.columns:
            payload_sizes.append(
                messages_df.selectExpr("sum(length(parcel))").first()[0]
            )
        return original_step(blocked_ratings, messages_df, *rules)

    monkeypatch.setattr(BlockedRatings, "_step", step_spy)
    n_users = 500 * spark.sparkContext.defaultParallelism
    matrix = np.random.default_rng(0).integers(0, 6, (n_users, 6)).astype(float)
    result = svd.decompose(matrix_to_ratings_df(spark, matrix), 2)
    np.testing.assert_allclose(
        result.values, np.linalg.svd(matrix, compute_uv=False)[:2], rtol=1e-5
    )
    assert max(payload_sizes) < n_users


@pytest.mark.parametrize(
    "values", [[3e4, 2, 1], [3e30, 2e30, 1e30]], ids=["far_apart", "huge"]
)
def test_singular_values_requiring_double_precision_are_accurate(spark, values):
    left, right = np.linalg.qr(np.random.default_rng(0).normal(size=(2, 12, 3)))[0]
    result = svd.decompose(matrix_to_ratings_df(spark, left * values @ right.T), 3)
    np.testing.assert_allclose(result.values, values, rtol=1e-5)
