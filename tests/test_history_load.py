"""When the rating history only needs filtering, training must read the source table without materializing a copy."""

from datetime import date, datetime

import pytest

from tastegrid.operators import als
from tastegrid.plans import studies, training
from tests.helpers import assert_same_rows
from tests.samples import write_folder

FAST_ALS_SETTINGS = als.AlsSettings(2, iterations=1)


@pytest.fixture
def data_dir(tmp_path):
    # Synthetic data, including invalid rows.
    history = [
        ("a", "x", "4"),
        ("a", "x", " 4.0"),
        ("b", "x", "1"),
        ("b", "y", "N/A"),
        (None, "y", "5"),
    ]
    feed = [
        (event_id, "a", item, "5", None, datetime(2024, 3, 4, 12))
        for event_id, item in enumerate("xy")
    ]
    return write_folder(tmp_path, cleaned_ratings=history, rating_feed=feed * 2)


@pytest.fixture
def fitted_tables(monkeypatch):
    """Record the directories that each ALS fit reads its ratings from."""
    dir_names, original_fit = [], als.fit

    def spy_fit(ratings, settings):
        dir_names.extend(path.split("/")[-2] for path in ratings.inputFiles())
        return original_fit(ratings, settings)

    monkeypatch.setattr(als, "fit", spy_fit)
    return dir_names


def test_model_error_by_day_does_not_copy_history(spark, data_dir, fitted_tables):
    errors = studies.model_error_by_day(spark, data_dir, FAST_ALS_SETTINGS)
    assert_same_rows(errors.drop("rmse"), [(date(2024, 3, 4), 2, 1, 2.0)])
    assert fitted_tables == ["cleaned_ratings.parquet"]


def test_als_factors_does_not_copy_history(spark, data_dir, fitted_tables):
    factors = training.als_factors(spark, data_dir, settings=FAST_ALS_SETTINGS)
    assert_same_rows(
        factors.drop("features"), [("user", "a", 2), ("user", "b", 1), ("item", "x", 3)]
    )
    assert fitted_tables == ["cleaned_ratings.parquet"]
