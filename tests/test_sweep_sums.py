"""A small catalog with many users is solved from partial sums, whose size is independent of the user count."""

import numpy as np

from tastegrid.operators.least_squares import ExplicitRatingsRule, normal_equations
from tests.test_sweep_mail import fit_and_measure_shuffle


def test_small_catalog_shuffle_size_does_not_scale_with_user_count(spark, monkeypatch):
    def measure_shuffle_bytes(n_ratings: int) -> int:
        columns = (
            "id div 4 as user_id",
            "pmod(xxhash64(id), 20) as item_id",
            "1 + id % 5 as rating",
        )
        return fit_and_measure_shuffle(
            monkeypatch, spark.range(n_ratings).selectExpr(*columns)
        )[1]

    assert measure_shuffle_bytes(240_000) < 1.1 * measure_shuffle_bytes(120_000)


def test_normal_equations_round_trip_in_packed_triangular_form():
    rng = np.random.default_rng(0)
    rule = ExplicitRatingsRule(4, 0.1)
    partial_sums = normal_equations(
        rng.normal(size=(3, 6, 4)), *rng.random((2, 3, 6))
    ).reshape(3, -1)
    assert rule.pack(partial_sums).shape == (3, 14)
    np.testing.assert_allclose(
        rule.unpack(rule.pack(partial_sums)), partial_sums, atol=1e-12
    )
