"""Counting co-ratings must shuffle only a few bytes per replicated basket item."""

import random

from tastegrid.operators import co_ratings
from tastegrid.operators.neighbors import co_rated_neighbors
from tests.helpers import assert_same_rows
from tests.test_co_ratings import PAIRS_SCHEMA, brute_force_neighbors


def test_basket_item_is_shuffled_as_four_bytes(spark, monkeypatch):
    shuffled_items = []
    original_by_piece = co_ratings.by_piece

    def spy_by_piece(df, *args):
        shuffled_items.append(df.toArrow()["basket"].combine_chunks().flatten())
        return original_by_piece(df, *args)

    monkeypatch.setattr(co_ratings, "by_piece", spy_by_piece)
    rng = random.Random(8)
    pairs = {
        (user, int(300 ** rng.random()))
        for user in range(400)
        for _ in range(rng.randint(1, 20))
    }
    actual = co_rated_neighbors(spark.createDataFrame(sorted(pairs), PAIRS_SCHEMA), 3)
    assert_same_rows(actual, brute_force_neighbors(pairs, 3))
    assert shuffled_items[0].nbytes < 5 * len(shuffled_items[0])
