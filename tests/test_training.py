"""Tests for training from random initialization: model invariants and holdout accuracy."""

import math
from collections import Counter
from dataclasses import asdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS

from tastegrid.operators import als, skew, sweeps
from tastegrid.operators.als import AlsSettings
from tastegrid.operators.evaluation import (
    HoldoutFallback,
    holdout_error,
    holdout_predictions,
)
from tastegrid.operators.model import FactorModel
from tastegrid.operators.splitting import is_train, split_by_pair
from tastegrid.plans import training
from tastegrid.plans.upkeep import retrain_and_promote
from tastegrid.sources.models import ModelRegistry
from tastegrid.sources.workspace import scratch_path, scratch_scope
from tests.helpers import (
    assert_same_rows,
    assert_same_vectors,
    complete_shop_ratings,
    factors_by_kind,
    collect_factors,
    group_by_key,
    model_error,
    root_mean_square,
    solve_ridge,
    split_pairs,
    spread,
    usable_history,
    vectors,
    warm_rows,
)
from tests.samples import read_table, write_folder

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"


def split_pair_means(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    ratings_by_pair = group_by_key(
        ((user, item), rating) for user, item, rating in usable_history(data_dir)
    )
    return split_pairs(
        [(*pair, float(np.mean(values))) for pair, values in ratings_by_pair.items()]
    )


def test_als_settings_reject_zero_rank():
    with pytest.raises(ValueError, match="positive"):
        AlsSettings(rank=0)


def test_als_factors_match_ridge_solution_and_are_reproducible(
    spark, awkward_dir, tmp_path, at_any_size
):
    history = usable_history(awkward_dir)
    factors_df = training.als_factors(spark, awkward_dir, str(tmp_path))
    user_factors, item_factors = factors_by_kind(factors_df)
    assert_same_vectors(
        user_factors, solve_ridge(history, item_factors), tolerance=1e-4
    )
    rating_counts = Counter(
        key for user, item, _ in history for key in (("user", user), ("item", item))
    )
    assert_same_rows(
        factors_df.drop("features"),
        [(*key, count) for key, count in rating_counts.items()],
    )
    assert ModelRegistry(spark, f"{tmp_path}/models").notes()["settings"] == asdict(
        als.DEFAULT_ALS_SETTINGS
    )

    reordered_df = spark.createDataFrame(
        history[::-1], "user_id string, item_id string, rating double"
    ).repartition(3)
    assert_same_vectors(
        collect_factors(als.fit(reordered_df))[1], item_factors, tolerance=1e-4
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_fit_is_invariant_to_skew_threshold_and_block_size(
    spark, awkward_dir, monkeypatch, implicit
):
    rows = [
        (user, item, 1.0 + rating)
        for user, item, rating in complete_shop_ratings(awkward_dir)
    ]
    ratings_df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    settings = AlsSettings(iterations=3, implicit=implicit)
    baseline_factors = collect_factors(als.fit(ratings_df, settings))
    monkeypatch.setattr(skew, "HOT_ROWS", 12)
    monkeypatch.setattr(sweeps, "CELLS_PER_BLOCK", 30)
    for actual, expected in zip(
        collect_factors(als.fit(ratings_df, settings)), baseline_factors
    ):
        assert_same_vectors(actual, expected, tolerance=1e-4)


def test_fit_rmse_is_comparable_to_mllib(spark, typical_dir):
    rows = [
        (*row[:2], float(row[2]))
        for row in complete_shop_ratings(typical_dir)
        if max(map(abs, row)) < 2**31
    ]
    train_df, test_df = (
        spark.createDataFrame(subset, RATINGS_SCHEMA) for subset in split_pairs(rows)
    )
    mllib_df = (
        ALS(userCol="user_id", itemCol="item_id", coldStartStrategy="drop", seed=1)
        .fit(train_df)
        .transform(test_df)
    )
    rmse = RegressionEvaluator(labelCol="rating").evaluate
    assert rmse(als.fit(train_df).predict(test_df)) < 1.03 * rmse(mllib_df)


@pytest.mark.parametrize("implicit", [False, True])
def test_scratch_table_count_does_not_grow_with_iterations(
    spark, monkeypatch, implicit
):
    monkeypatch.setattr(sweeps, "ITERATIONS_PER_CHECKPOINT", 1)

    def count_tables_after_fit(iterations: int) -> int:
        with scratch_scope(spark):
            als.fit(
                spark.createDataFrame([(1, 1, 4.0)], RATINGS_SCHEMA),
                AlsSettings(2, iterations, implicit=implicit),
            )
            return len(list(Path(scratch_path(spark)).parent.iterdir()))

    assert count_tables_after_fit(1) == count_tables_after_fit(3)


def test_fit_recovers_synthetic_low_rank_matrix(spark):
    rng = np.random.default_rng(0)
    matrix = rng.uniform(0.5, 1.5, (200, 2)) @ rng.uniform(0.5, 1.5, (2, 100))
    observed = np.argwhere(rng.random(matrix.shape) < 0.4).tolist()
    split_df = split_by_pair(
        spark.createDataFrame(
            [(u, 2**40 + i, float(matrix[u, i])) for u, i in observed], RATINGS_SCHEMA
        )
    )
    model = als.fit(
        split_df.filter(is_train()),
        AlsSettings(rank=2, iterations=15, regularization=1e-4),
    )

    metrics = holdout_error(model, split_df)
    assert metrics.evaluated_on == "test" and metrics.rmse < 0.01
    evaluator_rmse = RegressionEvaluator(labelCol="rating").evaluate(
        model.predict(split_df.filter(~is_train()))
    )
    assert metrics.rmse == pytest.approx(evaluator_rmse)


def test_implicit_user_factors_satisfy_normal_equations(
    spark, awkward_dir, at_any_size
):
    pair_counts = Counter(row[:2] for row in complete_shop_ratings(awkward_dir))
    ratings_df = spark.createDataFrame(
        [(*pair, float(count)) for pair, count in pair_counts.items()], RATINGS_SCHEMA
    )
    user_factors, item_factors = collect_factors(
        als.fit(ratings_df, AlsSettings(iterations=2, implicit=True))
    )
    design_matrix = np.array(list(item_factors.values()))
    for user, vector in user_factors.items():
        counts = np.array([pair_counts[user, item] for item in item_factors])
        weighted_transpose = design_matrix.T * (1 + counts)
        normal_matrix = weighted_transpose @ design_matrix + 0.1 * np.count_nonzero(
            counts
        ) * np.eye(10)
        np.testing.assert_allclose(
            vector,
            np.linalg.solve(normal_matrix, weighted_transpose @ (counts > 0)),
            atol=1e-4,
        )


@pytest.mark.parametrize(
    "test_rows, fallback, expected",
    [
        ([(1, 1, 5.0), (9, 1, 1.0)], HoldoutFallback.NO_PREDICTIONS, ("test", 1, 3.0)),
        ([(9, 1, 1.0)], HoldoutFallback.NO_PREDICTIONS, ("train", 2, 1.0)),
        ([(9, 1, 1.0)], HoldoutFallback.EMPTY_TEST, ("test", 0, None)),
        ([], HoldoutFallback.EMPTY_TEST, ("train", 2, 1.0)),
    ],
)
def test_holdout_evaluation_follows_fallback_policy(
    spark, test_rows, fallback, expected
):
    user_rows, item_rows = ([(1, [value])] for value in (1.0, 2.0))
    model = FactorModel(
        spark.createDataFrame(user_rows, ["user_id", "features"]),
        spark.createDataFrame(item_rows, ["item_id", "features"]),
        1,
    )
    rows = [(1, 1, 3.0, "train")] * 2 + [(*row, "test") for row in test_rows]
    split_df = spark.createDataFrame(rows, f"{RATINGS_SCHEMA}, side string")
    assert tuple(asdict(holdout_error(model, split_df, fallback)).values()) == expected
    if fallback is HoldoutFallback.NO_PREDICTIONS:
        assert [row.side for row in holdout_predictions(model, split_df).collect()] == [
            expected[0]
        ] * expected[1]


def test_fit_on_full_history_has_low_training_error(spark, typical_dir):
    history = usable_history(typical_dir)
    assert model_error(
        history, *factors_by_kind(training.als_factors(spark, typical_dir))
    ) < 0.6 * spread(history)


def test_holdout_predictions_outperform_item_mean_baseline(spark, typical_dir):
    train, test = split_pair_means(typical_dir)
    rows = training.als_holdout_predictions(spark, typical_dir).collect()
    assert_same_rows(
        [(row.user_id, row.asin, row.rating) for row in rows], warm_rows(test, train)
    )
    item_means = {
        item: np.mean(ratings)
        for item, ratings in group_by_key(row[1:] for row in train).items()
    }
    rmse = root_mean_square(row.rating - row.prediction for row in rows)
    assert rmse < root_mean_square(row.rating - item_means[row.asin] for row in rows)


def test_biased_mf_predicts_warm_and_cold_start_pairs(spark, typical_dir):
    train, test = split_pair_means(typical_dir)
    users, items, ratings = zip(*train)
    users = set(users)
    items = set(items)
    global_mean = np.mean(ratings)
    rows = training.biased_mf_predictions(spark, typical_dir).collect()
    assert_same_rows([row[:3] for row in rows], test)
    for row in rows:
        assert math.isclose(row.global_mean, global_mean) and row.is_cold != (
            row.user_id in users and row.asin in items
        )
        assert (row.user_id in users or row.user_bias == 0) and (
            row.asin in items or row.item_bias == 0
        )
        assert not row.is_cold or math.isclose(
            row.prediction, global_mean + row.user_bias + row.item_bias
        )
    rmse = root_mean_square(row.rating - row.prediction for row in rows)
    assert rmse < 0.8 * root_mean_square(row.rating - global_mean for row in rows)


def test_implicit_recommendations_outperform_popularity_baseline(spark, typical_dir):
    pairs = {
        row[:2] for row in read_table(typical_dir, "ratings") if None not in row[:2]
    }
    train, test = map(set, split_pairs(list(pairs)))
    rows = training.implicit_als_recommendations(spark, typical_dir).collect()
    is_hit_by_pair = {(row.user_id, row.product_id): row.is_hit for row in rows}
    assert Counter(user for user, _ in is_hit_by_pair) == {user: 3 for user, _ in train}
    assert all(
        pair not in train and is_hit == (pair in test)
        for pair, is_hit in is_hit_by_pair.items()
    )

    popular_items = [
        product for product, _ in Counter(product for _, product in train).most_common()
    ]
    baseline_recs = [
        [(user, item) for item in popular_items if (user, item) not in train][:3]
        for user in group_by_key(train)
    ]
    assert sum(is_hit_by_pair.values()) > sum(
        pair in test for user_recs in baseline_recs for pair in user_recs
    )


def test_better_model_is_promoted(spark, awkward_dir, tmp_path):
    result_df = retrain_and_promote(spark, awkward_dir, str(tmp_path))
    saved_factors = vectors(awkward_dir, "user_factors"), vectors(
        awkward_dir, "product_factors"
    )
    train, test = split_pairs(complete_shop_ratings(awkward_dir))
    eval_rows = [
        row
        for row in warm_rows(test, train)
        if row[0] in saved_factors[0] and row[1] in saved_factors[1]
    ]
    current_factors = collect_factors(ModelRegistry(spark, f"{tmp_path}/models").load())
    errors = model_error(eval_rows, *saved_factors), model_error(
        eval_rows, *current_factors
    )
    assert_same_rows(result_df, [(len(train), len(eval_rows), *errors, True)])


def test_worse_model_is_stored_but_not_promoted(spark, tmp_path):
    exact_factors = [(key, [2.0] + [0.0] * 9) for key in range(8)]
    ratings = [(user, product, 4) for user in range(8) for product in range(8)]
    data_dir = write_folder(
        tmp_path,
        ratings=ratings,
        user_factors=exact_factors,
        product_factors=exact_factors,
    )
    result = retrain_and_promote(spark, data_dir, str(tmp_path)).first()
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    assert not result.promoted and registry.current_version() == 0
    assert [registry.notes(version)["rmse"] for version in (0, 1)] == [
        0.0,
        result.new_rmse,
    ]
