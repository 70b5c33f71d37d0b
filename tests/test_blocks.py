"""Tests for ALS block serialization and sizing."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkConf

from tastegrid.operators.blocks import Block
from tastegrid.operators.sizing import task_gigabytes

VALUE_COLUMNS = ["n_ratings", "total"]


@pytest.mark.parametrize("id_type", [pa.string(), pa.int64()])
@pytest.mark.parametrize("n_cells", [3, 6], ids=["ordinary", "with_hot_ids"])
def test_block_round_trips_through_typed_columns(id_type, n_cells):
    cells = {
        "block_no": [2] * 6,
        "id": pa.array([7, 7, 8, 9, 9, 8]).cast(id_type),
        "other_block": [0, 1, 1, 0, 1, 1],
        "other": [10, 11, 11, None, 12, 12],
        "other_is_hotter": [False] * 4 + [True] * 2,
        "n_ratings": [1.0, 1.0, 2.0, 500.0, 1.0, 1.0],
        "total": [4.0, 5.0, 7.0, 2000.0, 3.0, 1.5],
    }
    block = Block.of(pa.table(cells)[:n_cells], VALUE_COLUMNS)
    row = block.to_row(VALUE_COLUMNS)
    assert row.num_rows == 1 and row.schema == Block.row_schema(id_type, VALUE_COLUMNS)
    np.testing.assert_equal(vars(Block.from_row(row)), vars(block))


@pytest.mark.parametrize(
    ("settings", "gigabytes"),
    [
        ({}, 1),
        ({"executor.memory": "64g"}, 1),
        ({"executor.memory": "1800m", "executor.cores": "2"}, 1),
        ({"executor.memory": "32G", "executor.cores": "8"}, 4),
        ({"executor.memory": "12288", "executor.cores": "4"}, 3),
        ({"executor.memory": "32gb", "executor.cores": "8", "task.cpus": "2"}, 8),
    ],
)
def test_task_memory_is_derived_from_executor_config(settings, gigabytes):
    conf_pairs = [(f"spark.{name}", value) for name, value in settings.items()]
    assert task_gigabytes(SparkConf(loadDefaults=False).setAll(conf_pairs)) == gigabytes
