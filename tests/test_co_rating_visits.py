"""Basket replication grows with the task count, so each replica must be small and shuffled only once."""

import random

from tastegrid.operators import baskets
from tastegrid.operators.neighbors import co_rated_neighbors
from tests.helpers import assert_same_rows
from tests.test_co_ratings import PAIRS_SCHEMA, brute_force_neighbors
from tests.test_packing import track_packed_shuffle_bytes


def test_baskets_use_packed_shuffle_and_only_heavy_users_are_joined(spark, monkeypatch):
    shuffle_bytes = track_packed_shuffle_bytes(monkeypatch)
    joined_basket_sizes = []
    original_join = baskets.beside_baskets

    def spy_join(anchors, *args):
        joined_basket_sizes.extend(
            row.n_items
            for row in anchors.select("user_id", "n_items").distinct().collect()
        )
        return original_join(anchors, *args)

    monkeypatch.setattr(baskets, "beside_baskets", spy_join)
    monkeypatch.setattr(baskets, "ITEMS_PER_BASKET", 30)
    rng = random.Random(3)
    pairs = {
        (user, item)
        for user in range(3000)
        for item in rng.sample(range(200), 30 if user else 31)
    }
    actual = co_rated_neighbors(spark.createDataFrame(sorted(pairs), PAIRS_SCHEMA), 3)
    assert_same_rows(actual, brute_force_neighbors(pairs, 3))
    assert joined_basket_sizes == [31]
    assert (
        len(shuffle_bytes) == 1
        and shuffle_bytes[0] < 2 * len(pairs) * spark.sparkContext.defaultParallelism
    )
