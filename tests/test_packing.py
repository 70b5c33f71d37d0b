"""Packed shuffles must preserve rows, and ALS must use them to partition ratings into blocks."""

import pyarrow as pa
import pytest

from tastegrid.operators import als, packing, sizing
from tastegrid.operators.als import AlsSettings


def track_packed_shuffle_bytes(monkeypatch) -> list[int]:
    """Return a list that collects the payload size in bytes of each subsequent packed shuffle."""
    shuffle_bytes = []
    original_by_piece = sizing.by_piece

    def spy_by_piece(packed_df, *args):
        shuffle_bytes.append(packed_df.selectExpr("sum(length(pack))").first()[0])
        return original_by_piece(packed_df, *args)

    monkeypatch.setattr(sizing, "by_piece", spy_by_piece)
    return shuffle_bytes


@pytest.mark.parametrize(
    "key",
    [
        "int(id - 5)",
        "xxhash64(id)",
        "repeat('é\\n', id % 3)",
        "id / 7",
        "sequence(1, id % 4)",
    ],
)
def test_packed_shuffle_preserves_rows_and_grouping(spark, key):
    df = spark.range(500).selectExpr(
        "int(id % 3) as piece", f"if(id % 5 = 0, null, {key}) as key", "id > 9 as late"
    )

    def add_row_count(group: pa.Table) -> pa.Table:
        return group.append_column("n_rows", pa.repeat(len(group), len(group)))

    schema = df.selectExpr("*", "0L as n_rows").schema
    actual = packing.by_piece(df, "piece", 4).applyInArrow(add_row_count, schema)
    expected = [(*row, 166 if row.piece == 2 else 167) for row in df.collect()]
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)


def test_coalesce_batches_respects_byte_limit(monkeypatch):
    monkeypatch.setattr(packing, "GATHERED_BYTES", 8 * 30)
    table = pa.table({"id": range(100)})
    chunks = list(packing._coalesce_batches(table.to_batches(10)))
    assert (
        list(map(len, chunks)) == [30, 30, 30, 10] and pa.concat_tables(chunks) == table
    )


def test_shuffle_bytes_per_rating_are_bounded(spark, monkeypatch):
    n_ratings = 20_000 * spark.sparkContext.defaultParallelism
    shuffle_bytes = track_packed_shuffle_bytes(monkeypatch)
    id_exprs = (
        "pmod(xxhash64(id), 50000) as user_id",
        "pmod(xxhash64(-id), 50000) as item_id",
    )
    ratings = spark.range(n_ratings, numPartitions=2).selectExpr(
        *id_exprs, "1 + pmod(hash(id), 5) as rating"
    )
    user_factors = als.fit(ratings, AlsSettings(2, iterations=1)).users
    assert user_factors.selectExpr("sum(n_ratings)").first()[0] == n_ratings
    assert len(shuffle_bytes) == 2 and max(shuffle_bytes) < 6 * n_ratings
