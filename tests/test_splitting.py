import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastegrid.functions.hashing import md5_uniform
from tastegrid.operators.splitting import (
    take_lowest_hash_rows,
    sample_exactly,
    split_disjoint,
    split_sample_and_rest,
)
from tastegrid.plans.splits import split_random, split_sample_except
from tastegrid.sources.tables import HISTORY, SHOP_RATINGS, load
from tests.helpers import assert_same_rows, group_by_key, text_hash, usable_history
from tests.samples import read_table


def assert_fraction_close(n_sampled: int, n_rows: int, fraction: float) -> None:
    assert abs(n_sampled - fraction * n_rows) <= 4 * math.sqrt(
        n_rows * fraction * (1 - fraction)
    )


def test_random_split_preserves_rows_and_assigns_duplicates_independently(
    spark, awkward_dir
):
    rows = split_random(spark, awkward_dir).collect()
    assert_same_rows([row[:3] for row in rows], read_table(awkward_dir, "ratings"))
    assert {row.side for row in rows if row[:3] == (1, 101, 5)} == {"train", "test"}
    assert_same_rows(split_random(spark, awkward_dir), rows)


def test_random_split_is_unbiased_across_rating_values(spark, typical_dir):
    splits_by_rating = group_by_key(
        (row.rating, row.side) for row in split_random(spark, typical_dir).collect()
    )
    for rating in range(1, 6):
        assert_fraction_close(
            splits_by_rating[rating].count("train"), len(splits_by_rating[rating]), 0.9
        )


def test_sample_except_assigns_exactly_the_unsampled_rows_to_test(
    spark, awkward_dir, at_any_size
):
    rows = split_sample_except(spark, awkward_dir).collect()
    assert {row[:3]: row.n_copies for row in rows} == Counter(
        read_table(awkward_dir, "ratings")
    )
    assert all(
        0 <= row.n_train <= row.n_copies and row.in_test == (row.n_train == 0)
        for row in rows
    )
    assert_fraction_close(
        sum(row.n_train for row in rows), sum(row.n_copies for row in rows), 0.8
    )
    most_duplicated = max(rows, key=lambda row: row.n_copies)
    assert_fraction_close(most_duplicated.n_train, most_duplicated.n_copies, 0.8)


def test_sample_is_independent_of_duplicate_chunk_size(spark, awkward_dir, monkeypatch):
    expected = split_sample_except(spark, awkward_dir).collect()
    monkeypatch.setattr("tastegrid.operators.splitting.ROWS_PER_RUN", 7)
    assert_same_rows(split_sample_except(spark, awkward_dir), expected)


def test_sample_remainder_is_set_difference(spark, awkward_dir):
    ratings_df = load(spark, awkward_dir, SHOP_RATINGS)
    split_df = split_sample_and_rest(ratings_df, 0.8)
    train_df, test_df = (
        split_df.filter(F.col("side") == side).drop("side")
        for side in ("train", "test")
    )
    assert_same_rows(test_df, ratings_df.subtract(train_df))
    assert train_df.exceptAll(ratings_df).isEmpty()


def test_disjoint_split_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    ratings_df = load(spark, awkward_dir, SHOP_RATINGS)
    split_df = split_disjoint(ratings_df, 0.8)
    assert_same_rows(split_df.drop("side"), ratings_df)
    assert_same_rows(split_disjoint(ratings_df.repartition(7), 0.8), split_df)
    assert not split_disjoint(ratings_df, 0.8, seed=1).exceptAll(split_df).isEmpty()


def test_exact_samples_are_nested_subsets(spark, awkward_dir, at_any_size):
    history_df = load(spark, awkward_dir, HISTORY)
    small, medium, full = (
        Counter(map(tuple, sample_exactly(history_df, n).collect()))
        for n in (30, 600, 3000)
    )
    assert (small.total(), medium.total()) == (30, 600)
    assert (
        small <= medium <= full == Counter(read_table(awkward_dir, "cleaned_ratings"))
    )


@pytest.mark.parametrize("n_rows", [20, 400])
def test_take_lowest_hash_rows_matches_sort_and_limit(
    spark, awkward_dir, as_if_huge, n_rows
):
    history = usable_history(awkward_dir)
    df = spark.createDataFrame(history, "user_id string, item_id string, rating double")
    sample_df = take_lowest_hash_rows(
        df,
        n_rows,
        F.expr(md5_uniform("user_id")),
        [F.md5("user_id"), "item_id", "rating"],
    )
    assert_same_rows(
        sample_df, sorted(history, key=lambda row: (text_hash(row[0]), row))[:n_rows]
    )


def test_sample_has_requested_size_when_all_rows_are_identical(spark):
    assert (
        sample_exactly(spark.range(50_000).selectExpr("'same' as text"), 10).count()
        == 10
    )
