"""All folds share one block layout, which must shuffle few bytes per rating and not leak test data into training."""

import random

import pytest

from tastegrid.operators import als, skew, sweeps
from tastegrid.operators.als import AlsSettings, TrainingSet
from tastegrid.operators.sides import union_sides
from tastegrid.plans.studies import als_cross_validation
from tests.helpers import assert_same_rows
from tests.samples import write_folder
from tests.test_packing import track_packed_shuffle_bytes

FOLD_RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating int, fold int"


def test_cross_validation_uses_packed_shuffles(spark, monkeypatch, tmp_path):
    rng = random.Random(5)
    n_ratings = 4000 * spark.sparkContext.defaultParallelism
    ratings = [
        (rng.randrange(5000), rng.randrange(250), rng.randint(1, 5))
        for _ in range(n_ratings)
    ]
    data_dir = write_folder(tmp_path, ratings=ratings)
    shuffle_bytes = track_packed_shuffle_bytes(monkeypatch)
    folds = als_cross_validation(
        spark, data_dir, 2, AlsSettings(2, iterations=1)
    ).collect()
    assert [row.n_train + row.n_test for row in folds] == [n_ratings] * 2
    assert len(shuffle_bytes) == 2 and sum(shuffle_bytes) < 2 * 6 * n_ratings


def test_five_folds_shuffle_each_rating_once_per_side(spark, monkeypatch, tmp_path):
    rng = random.Random(6)
    n_ratings = 4000 * spark.sparkContext.defaultParallelism
    ratings = [
        (rng.randrange(5000), rng.randrange(250), rng.randint(1, 5))
        for _ in range(n_ratings)
    ]
    data_dir = write_folder(tmp_path, ratings=ratings)
    shuffle_bytes = track_packed_shuffle_bytes(monkeypatch)
    folds = als_cross_validation(
        spark, data_dir, 5, AlsSettings(2, iterations=1)
    ).collect()
    assert sum(row.n_train for row in folds) == 4 * n_ratings
    assert sum(shuffle_bytes) < 2 * 6 * n_ratings


@pytest.mark.parametrize(
    ("implicit", "with_hot_ids"), [(False, False), (False, True), (True, True)]
)
def test_holding_out_fold_matches_training_on_remaining_folds(
    spark, monkeypatch, implicit, with_hot_ids
):
    rng = random.Random(7)
    rows = [
        (rng.randrange(60), rng.randrange(25), rng.randint(1, 5), rng.randrange(3))
        for _ in range(300)
    ]
    heavy_user_rows = [(100, n % 25, 1 + n % 5, n % 3) for n in range(75)]
    holdout_only_rows = [
        (101, 0, 5, 0),
        (0, 101, 5, 0),
        *((102, n, 4, 0) for n in range(25)),
    ]
    holdout_only_rows += [(n, 102, 2, 0) for n in range(40)]
    zero_factor_rows = [(103, 103, 0, 1), (103, 0, 5, 0)]
    ratings = spark.createDataFrame(
        rows + heavy_user_rows + holdout_only_rows + zero_factor_rows,
        FOLD_RATINGS_SCHEMA,
    ).localCheckpoint()
    settings = AlsSettings(6, iterations=2, implicit=implicit)
    expected = als.fit(ratings.filter("fold != 0"), settings)
    if with_hot_ids:
        monkeypatch.setattr(skew, "HOT_ROWS", 12)
        monkeypatch.setattr(sweeps, "CELLS_PER_BLOCK", 30)
        monkeypatch.setattr(sweeps, "ITERATIONS_PER_CHECKPOINT", 1)
    with TrainingSet(ratings, settings.rank, has_folds=True) as all_folds:
        model = all_folds.without(0).fit(settings)
    assert_same_rows(
        union_sides(model.factors), union_sides(expected.factors), tolerance=1e-5
    )


def test_holdout_requires_full_training_set_with_folds(spark):
    ratings = spark.createDataFrame([(1, 1, 4, 0)], FOLD_RATINGS_SCHEMA)
    for training_set in (
        TrainingSet(ratings),
        TrainingSet(ratings, has_folds=True).without(1),
    ):
        with pytest.raises(ValueError, match="whole training set"):
            training_set.without(0)
