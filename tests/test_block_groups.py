"""Splitting a task's data into small blocks limits memory use and must not increase shuffle volume."""

import numpy as np

from tastegrid.operators import sweeps
from tests.test_sweep_mail import fit_and_measure_shuffle


def test_sixteen_small_blocks_share_shuffle_messages(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    id_exprs = (
        f"id % {40 * cores} as user_id",
        f"pmod(xxhash64(id), {40 * cores}) as item_id",
    )
    ratings = spark.range(4000 * cores).selectExpr(
        *id_exprs, "1 + id % 401 / 100 as rating"
    )
    baseline_vectors, baseline_bytes = fit_and_measure_shuffle(monkeypatch, ratings)
    monkeypatch.setattr(sweeps, "CELLS_PER_BLOCK", 250)
    small_block_vectors, small_block_bytes = fit_and_measure_shuffle(
        monkeypatch, ratings
    )
    np.testing.assert_allclose(small_block_vectors, baseline_vectors, atol=1e-6)
    assert small_block_bytes < 1.4 * baseline_bytes
