"""Compare deterministic or seeded computations with NumPy reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from tastegrid.operators import als
from tastegrid.operators.als import AlsSettings
from tastegrid.operators.least_squares import fold_in, solve_side
from tastegrid.operators.model import FactorModel
from tastegrid.operators.sides import ITEM, PAIR, USER
from tastegrid.plans import upkeep
from tastegrid.plans.studies import als_convergence_trace
from tastegrid.sources.models import ModelRegistry
from tastegrid.sources.versioned import KeyedTable
from tests.helpers import (
    assert_same_rows,
    assert_same_vectors,
    brute_force_top_k,
    complete_shop_ratings,
    factors_by_kind,
    collect_factors,
    swap_user_item,
    model_error,
    solve_ridge,
    split_pairs,
    vectors,
    warm_rows,
)


@pytest.fixture
def shop(awkward_dir):
    """Return the complete ratings, the saved user factors and the saved product factors."""
    users = vectors(awkward_dir, "user_factors")
    products = vectors(awkward_dir, "product_factors")
    return complete_shop_ratings(awkward_dir), users, products


def test_fold_in_adds_new_ids_and_preserves_saved_factors(
    spark, awkward_dir, shop, tmp_path, at_any_size
):
    ratings, users, products = shop
    new_user_ratings = [
        row for row in ratings if row[0] not in users and row[1] in products
    ]
    new_product_ratings = swap_user_item(
        [row for row in ratings if row[0] in users and row[1] not in products]
    )

    result_df = upkeep.fold_in_new_ids(spark, awkward_dir, str(tmp_path))
    new_users, new_products = factors_by_kind(result_df)
    assert_same_vectors(new_users, solve_ridge(new_user_ratings, products))
    assert_same_vectors(new_products, solve_ridge(new_product_ratings, users))
    assert_same_rows(
        result_df.select("entity_id", "n_ratings"),
        Counter(row[0] for row in new_user_ratings + new_product_ratings).items(),
    )
    stored_users, stored_products = collect_factors(
        ModelRegistry(spark, f"{tmp_path}/models").load()
    )
    assert_same_vectors(stored_users, users | new_users, tolerance=0)
    assert_same_vectors(stored_products, products | new_products, tolerance=0)


def test_solve_side_matches_ids_of_different_integer_types(spark):
    ratings_df = spark.createDataFrame(
        [(1, item, 4) for item in range(20)], "user_id int, item_id int, rating int"
    )
    items_df = spark.range(20).selectExpr("id as item_id", "array(2D) as features")
    assert_same_rows(
        solve_side(ratings_df, USER, items_df, rank=1, regularization=1.0),
        [(1, 20, [1.6])],
    )


def test_drift_compares_saved_and_refitted_factors(spark, awkward_dir, shop):
    ratings, users, products = shop
    known_ratings = [row for row in ratings if row[0] in users and row[1] in products]
    rating_counts = Counter(user for user, _, _ in known_ratings)
    expected = []
    for user, refitted in solve_ridge(known_ratings, products).items():
        norm_product = math.hypot(*refitted) * math.hypot(*users[user])
        similarity = (
            float(refitted @ users[user]) / norm_product if norm_product else None
        )
        expected.append(
            (user, rating_counts[user], math.dist(refitted, users[user]), similarity)
        )
    assert_same_rows(upkeep.user_taste_drift(spark, awkward_dir), expected)


def test_recommendation_changes_update_lists_idempotently(
    spark, awkward_dir, shop, tmp_path
):
    ratings, users, products = shop
    refreshed_users = users | solve_ridge(
        [row for row in ratings if row[0] in users], products
    )
    old, new = (
        {
            (user, product): pos
            for user, pos, product, _ in brute_force_top_k(
                user_factors, products, decimals=9
            )
        }
        for user_factors in (users, refreshed_users)
    )
    change_types = {
        (False, True): "added",
        (True, False): "removed",
        (True, True): "moved",
    }
    changed_pairs = [pair for pair in old | new if old.get(pair) != new.get(pair)]
    expected = [
        (*pair, change_types[pair in old, pair in new], old.get(pair), new.get(pair))
        for pair in changed_pairs
    ]

    for _ in range(2):
        assert_same_rows(
            upkeep.recommendation_changes(spark, awkward_dir, str(tmp_path)), expected
        )
        table = KeyedTable(
            spark,
            f"{tmp_path}/lists",
            upkeep.RECOMMENDATIONS_SCHEMA,
            PAIR,
            deleted_when="pos is null",
        )
        assert_same_rows(table.read(), [(*pair, pos) for pair, pos in new.items()])


def test_interrupted_warm_start_resumes_with_same_result(
    spark, awkward_dir, shop, tmp_path, at_any_size, stop_before_commit
):
    ratings, saved_users, _ = shop
    users = {user: saved_users.get(user, np.zeros(10)) for user, _, _ in ratings}
    for _ in range(10):
        products = solve_ridge(swap_user_item(ratings), users)
        users = solve_ridge(ratings, products)

    with stop_before_commit("items-10"):
        upkeep.als_warm_start(spark, awkward_dir, str(tmp_path))
    fitted_users, fitted_products = factors_by_kind(
        upkeep.als_warm_start(spark, awkward_dir, str(tmp_path))
    )
    assert_same_vectors(fitted_users, users)
    assert_same_vectors(fitted_products, products)
    assert len(list(tmp_path.glob("runs/*/users-5-*"))) == 1


def test_convergence_trace_reports_metrics_after_each_iteration(
    spark, awkward_dir, shop, at_any_size
):
    settings = AlsSettings(iterations=7)
    train, test = split_pairs(shop[0])
    user_ids_df = spark.createDataFrame([row[:1] for row in train], "user_id bigint")
    users = {
        user: np.array(features)
        for user, features in als.init_user_factors(user_ids_df, settings).collect()
    }
    expected = []
    for iteration in range(1, 8):
        items = solve_ridge(swap_user_item(train), users)
        users = solve_ridge(train, items)
        errors = model_error(train, users, items), model_error(test, users, items)
        penalty = 0.1 * sum(
            users[user] @ users[user] + items[item] @ items[item]
            for user, item, _ in train
        )
        objective = float(len(train) * errors[0] ** 2 + penalty)
        expected.append(
            (iteration, len(train), len(warm_rows(test, train)), objective, *errors)
        )
    assert_same_rows(als_convergence_trace(spark, awkward_dir, settings), expected)


def test_fold_in_shuffles_only_factors_of_users_with_ratings(spark, swept_vectors):
    users_df = spark.range(500_000).selectExpr(
        "id as user_id", "array(1F, float(id % 7)) as features"
    )
    items_df = spark.range(1).selectExpr("id as item_id", "array(1F, 1F) as features")
    ratings_df = spark.range(10).selectExpr(
        "id * 1000 as user_id", "5L as item_id", "4 as rating"
    )
    assert (
        fold_in(FactorModel(users_df, items_df, 2), ratings_df, ITEM, 0.1)
        .first()
        .n_ratings
        == 10
    )
    assert swept_vectors == [10]
