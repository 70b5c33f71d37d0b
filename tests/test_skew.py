"""Hot keys must be distributed across tasks without changing any result."""

import re

import pytest
from pyspark.sql import functions as F

from tastegrid.operators import skew
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.ranking import add_global_row_number
from tastegrid.operators.sides import SIDES
from tastegrid.operators.splitting import repeat_rows
from tastegrid.operators.sweeps import BlockedRatings, aggregate_rating_cells
from tastegrid.sources.workspace import materialize
from tests.helpers import assert_same_rows


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def without_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 1 and a third have a null key."""
    return spark.range(0, 3000, 1, 24).selectExpr(
        "case id % 3 when 0 then 1 when 1 then id end as key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(2000).selectExpr("id as key", "-id as value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, dimension, as_if_huge, how):
    assert_same_rows(
        join_dimensions(facts, {"key": dimension}, how),
        facts.join(dimension, "key", how),
    )


def test_salted_join_distributes_hot_and_null_keys(
    facts, dimension, as_if_huge, without_coalescing
):
    assert largest_partition_fraction(facts.join(dimension, "key", "left")) > 1 / 3
    assert (
        largest_partition_fraction(join_dimensions(facts, {"key": dimension}, "left"))
        < 1 / 4
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_batch_prefilters_large_dimension_before_shuffle(spark, capsys, how):
    batch_df = materialize(
        spark.createDataFrame([(3,), (3,), (-1,), (None,)], "key bigint")
    )
    joined_df = join_dimensions(
        batch_df,
        {"key": spark.range(5_000_000).selectExpr("id as key", "-id as value")},
        how,
    )
    joined_df.explain()
    assert re.search("BroadcastHashJoin .* LeftSemi", capsys.readouterr().out)
    assert_same_rows(
        joined_df,
        (
            [(3, -3), (3, -3), (-1, None), (None, None)]
            if how == "left"
            else [(-1,), (None,)]
        ),
    )


def test_repeat_rows_distributes_copies_across_tasks(spark, as_if_huge):
    repeated_df = repeat_rows(
        spark.createDataFrame([("hot", 4999), ("cold", 2)], "name string, n bigint"),
        "n",
    )
    expected = [("hot", 4999, copy_number) for copy_number in range(1, 5000)] + [
        ("cold", 2, 1),
        ("cold", 2, 2),
    ]
    assert_same_rows(repeated_df, expected)
    assert largest_partition_fraction(repeated_df) < 1 / 4


def test_row_numbers_and_running_totals_span_range_partitions(
    spark, without_coalescing
):
    numbered_df = add_global_row_number(
        spark.range(1000).repartition(5), [F.desc("id")], "pos", first=7, total_of="id"
    )
    assert_same_rows(
        numbered_df,
        [(value, 1006 - value, sum(range(value, 1000))) for value in range(1000)],
    )


def test_hot_id_ratings_are_balanced_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 500)
    ratings_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, id % 1999, -1) as user_id",
        "if(id % 3 = 1, id % 1777, -1) as item_id",
        "4 as rating",
    )
    matrix = BlockedRatings(aggregate_rating_cells(ratings_df))
    for side in SIDES:
        blocks = matrix.blocks[side].toArrow()
        block_sizes = [blocks.take([index]).nbytes for index in range(len(blocks))]
        assert max(block_sizes) < 1.5 * sum(block_sizes) / len(block_sizes)
