"""Skew handling for heavy users and popular items must not change co-rating results."""

import random

import pytest

from tastegrid.operators import co_ratings
from tastegrid.operators.neighbors import co_rated_neighbors
from tastegrid.plans import equivalent_sql
from tests.helpers import assert_matches_sql, assert_same_rows, group_by_key
from tests.samples import write_folder

PAIRS_SCHEMA = "user_id bigint, item_id bigint"


def check_against_sql(spark, folder, query, pairs: list[tuple]) -> None:
    history = [(str(user), str(item), None) for user, item in pairs]
    ratings = [(*pair, 1 + hash(pair) % 5) for pair in pairs]
    data_dir = write_folder(folder, cleaned_ratings=history, ratings=ratings)
    assert_matches_sql(query(spark, data_dir), equivalent_sql(query.__name__), data_dir)


def brute_force_neighbors(pairs: set[tuple], k: int) -> list[tuple]:
    raters = {
        item: set(users)
        for item, users in group_by_key(pair[::-1] for pair in pairs).items()
    }
    rows = []
    for item, item_users in raters.items():
        candidates = [
            (
                other,
                len(item_users & users),
                len(item_users & users) / len(item_users | users),
            )
            for other, users in raters.items()
        ]
        top_k = sorted(
            (row for row in candidates if row[1] and row[0] != item),
            key=lambda row: (-row[2], row[0]),
        )[:k]
        rows += [(item, pos, *row) for pos, row in enumerate(top_k, start=1)]
    return rows


@pytest.mark.parametrize("hub_share, fewest_hubs", [(0, 0), (0.25, 70), (1, 80)])
def test_neighbors_match_brute_force_for_any_hub_count(
    spark, monkeypatch, hub_share, fewest_hubs
):
    monkeypatch.setattr(co_ratings, "HUB_SHARE", hub_share)
    rng = random.Random(5)
    pairs = {
        (user, item)
        for user in range(70)
        for item in range(user % 3 * 80, user % 3 * 80 + 200)
    }
    pairs |= {
        (user, item) for user in range(70, 80) for item in rng.sample(range(500), 160)
    }
    pairs |= {
        (user, item)
        for user in range(100, 400)
        for item in rng.sample(range(600), rng.randint(1, 6))
    }
    pairs_df = spark.createDataFrame(sorted(pairs), PAIRS_SCHEMA)
    assert co_ratings.CoRatings(pairs_df)._hubs(3)[0].count() >= fewest_hubs
    assert_same_rows(co_rated_neighbors(pairs_df, 3), brute_force_neighbors(pairs, 3))


def test_pruning_popular_candidates_does_not_drop_neighbors(spark, monkeypatch):
    monkeypatch.setattr(co_ratings, "PARTNERS_PER_TASK", 100)
    rng = random.Random(6)
    pairs = {
        (user, int(2000 ** rng.random()))
        for user in range(200)
        for _ in range(rng.randint(1, 15))
    }
    actual = co_rated_neighbors(spark.createDataFrame(sorted(pairs), PAIRS_SCHEMA), 3)
    assert_same_rows(actual, brute_force_neighbors(pairs, 3))


def test_users_who_rated_all_items_avoid_quadratic_cost(spark):
    """Naive pairwise counting would enumerate 180 billion item pairs for these two users."""
    pairs = spark.range(600_000).selectExpr("id % 2 as user_id", "id div 2 as item_id")
    neighbor_counts = (
        co_rated_neighbors(pairs, 1)
        .groupBy("other_id", "n_shared", "similarity")
        .count()
    )
    assert_same_rows(neighbor_counts, [(0, 2, 1.0, 299_999), (1, 2, 1.0, 1)])
