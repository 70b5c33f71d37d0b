import csv
import random
from itertools import accumulate
from pathlib import Path

import pytest

from tastegrid.jobs.preparation import load_csv
from tastegrid.sources import tables
from tests.helpers import assert_same_rows
from tests.samples import EDGE_CASE_TEXTS

MULTILINE_TEXTS = ['"\n"', "a\r\nb", 'looks,like\n"a",record\n' * 200, "\r", "x"]
TEXT_ROWS = [
    (text, other)
    for text in [*EDGE_CASE_TEXTS, None]
    for other in (text, None, "x" * 5000)
]


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def unmerged_shuffles(spark):
    """Disable AQE partition coalescing, which sends a small shuffle to one task regardless of its keys."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_schema_inference_preserves_values(spark, tmp_path):
    Path(tmp_path, "any.csv").write_text(
        'a.b,`c`,stars,big,none\n007,1,4,3000000000,\nB7,"",4.5,-1,\n'
    )
    df = load_csv(spark, str(tmp_path)).rows
    assert dict(df.dtypes) == {
        "a.b": "string",
        "`c`": "int",
        "stars": "double",
        "big": "bigint",
        "none": "string",
    }
    assert sorted(df.collect()) == [
        ("007", 1, 4.0, 3_000_000_000, None),
        ("B7", None, 4.5, -1, None),
    ]


def test_csv_with_header_is_cast_by_column_name(spark, tmp_path):
    path = Path(tmp_path, "ratings.csv")
    path.write_bytes(
        b"rating,note,userId,productId\r\n4.5,a,1,3000000000\r\nfive,b,2,7\r\n3,,,8"
    )
    df = tables.read(spark, str(path), tables.SHOP_RATINGS)
    assert df.dtypes == [
        ("user_id", "bigint"),
        ("item_id", "bigint"),
        ("rating", "double"),
    ]
    assert_same_rows(df, [(1, 3_000_000_000, 4.5), (2, 7, None), (None, 8, 3.0)])


def test_missing_column_error_includes_column_name(spark, tmp_path):
    path = Path(tmp_path, "ratings.csv")
    path.write_text("userId,stars\n1,2\n")
    with pytest.raises(ValueError, match="product_id"):
        tables.read(spark, str(path), tables.SHOP_RATINGS)


def test_reader_options_override_csv_dialect(spark, tmp_path):
    path = Path(tmp_path, "history.csv")
    path.write_text('"a\\"b";007;4\n')
    df = tables.read(
        spark,
        str(path),
        tables.HISTORY,
        {"sep": ";", "escape": "\\", "multiLine": "false"},
    )
    assert_same_rows(df, [('a"b', "007", "4")])
