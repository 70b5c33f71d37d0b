"""Check experiment row counts against reference counts, and their errors against simple baselines."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tastegrid.plans import studies
from tastegrid.sources.models import ModelRegistry
from tests.helpers import (
    complete_shop_ratings,
    collect_factors,
    group_by_key,
    model_error,
    number,
    pair_hash,
    root_mean_square,
    split_pairs,
    spread,
    text_hash,
    usable_history,
    warm_rows,
)
from tests.samples import read_table


def mean_baseline_rmse(test: list[tuple], train: list[tuple]) -> float:
    mean = np.mean([row[2] for row in train])
    return root_mean_square(row[2] - mean for row in warm_rows(test, train))


def test_grid_search_saves_best_model(spark, typical_dir, tmp_path):
    ratings = complete_shop_ratings(typical_dir)
    train, test = split_pairs(ratings)
    rows = sorted(studies.als_grid_search(spark, typical_dir, str(tmp_path)).collect())
    assert [row[1:4] for row in rows] == [
        (params.rank, params.iterations, params.regularization)
        for params in studies.PARAM_GRID
    ]
    assert {(row.n_train, row.n_scored) for row in rows} == {
        (len(train), len(warm_rows(test, train)))
    }
    assert all(row.train_rmse < row.test_rmse < 0.9 * spread(ratings) for row in rows)

    (best,) = [row for row in rows if row.is_best]
    factors = collect_factors(ModelRegistry(spark, f"{tmp_path}/models").load())
    assert best.test_rmse == min(row.test_rmse for row in rows)
    assert (best.train_rmse, best.test_rmse) == pytest.approx(
        (model_error(train, *factors), model_error(test, *factors))
    )


def test_every_cross_validation_fold_beats_mean_baseline(spark, typical_dir):
    folds = group_by_key(
        (5 * int(pair_hash(*row[:2])[:4], 16) // 65536, row)
        for row in complete_shop_ratings(typical_dir)
    )
    rows = sorted(studies.als_cross_validation(spark, typical_dir).collect())
    assert [row.fold for row in rows] == [0, 1, 2, 3, 4]
    for row in rows:
        train = [rating for fold in folds if fold != row.fold for rating in folds[fold]]
        test = folds[row.fold]
        assert (row.n_train, row.n_test, row.n_scored) == (
            len(train),
            len(test),
            len(warm_rows(test, train)),
        )
        assert row.baseline_rmse == pytest.approx(mean_baseline_rmse(test, train))
        assert row.rmse < 0.9 * row.baseline_rmse


def test_data_size_sweep_uses_nested_subsets(spark, typical_dir):
    history = sorted(
        usable_history(typical_dir), key=lambda row: (text_hash(row[0]), row)
    )
    rows_by_size = {
        row.data_size: row
        for row in studies.als_data_size_sweep(spark, typical_dir).collect()
    }
    for label, size in {
        "1000": 1000,
        "3000": 3000,
        "1000000": None,
        "all": None,
    }.items():
        train, test = split_pairs(history[:size])
        assert rows_by_size[label][1:4] == (
            len(train + test),
            "test",
            len(warm_rows(test, train)),
        )
    assert rows_by_size["all"].rmse < 0.9 * spread(history)


def test_convergence_trace_objective_is_non_increasing(spark, typical_dir):
    rows = sorted(studies.als_convergence_trace(spark, typical_dir).collect())
    assert [row.iteration for row in rows] == list(range(1, 21))
    assert all(
        current.objective <= previous.objective for previous, current in pairwise(rows)
    )
    assert rows[-1].test_rmse < 0.9 * spread(complete_shop_ratings(typical_dir))


def test_model_trained_on_history_beats_baseline_across_later_days(spark, typical_dir):
    history = usable_history(typical_dir)
    feed = set(read_table(typical_dir, "rating_feed"))
    events = [
        (received_at.date(), (user, item, number(raw_rating)))
        for _, user, item, raw_rating, _, received_at in feed
    ]
    ratings_by_day = group_by_key(event for event in events if None not in event[1])
    rows = studies.model_error_by_day(spark, typical_dir).collect()
    assert Counter(row.received_day for row in rows) == dict.fromkeys(ratings_by_day, 1)
    for row in rows:
        daily_ratings = ratings_by_day[row.received_day]
        assert (row.n_events, row.n_scored) == (
            len(daily_ratings),
            len(warm_rows(daily_ratings, history)),
        )
        assert row.baseline_rmse == pytest.approx(
            mean_baseline_rmse(daily_ratings, history)
        )
    assert sum(row.n_scored * (row.rmse**2 - row.baseline_rmse**2) for row in rows) < 0
