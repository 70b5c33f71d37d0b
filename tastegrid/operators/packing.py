"""Shuffle large numbers of narrow rows as compressed columnar blobs.

Spark shuffles rows with at least eight bytes per field, and sorts them in that format on the reduce side, spilling what
does not fit in memory. Serialized as Parquet, a partition's rows are much smaller, and Spark only has a few blobs to sort.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from tastegrid.functions.arrays import group_indices_by_value
from tastegrid.operators import sizing

# Bytes a task buffers before serializing, so that each blob has enough rows to compress well.
GATHERED_BYTES = 32 << 20
# Ids repeat too rarely within a blob to benefit from dictionary encoding.
_ID_ENCODINGS = {pa.string(): "DELTA_LENGTH_BYTE_ARRAY"} | dict.fromkeys(
    [pa.int32(), pa.int64()], "BYTE_STREAM_SPLIT"
)


@dataclass(frozen=True)
class PackedPartitions:
    """Rows serialized as Parquet blobs, grouped by partition id."""

    packs: GroupedData

    def applyInArrow(
        self, function: Callable[[pa.Table], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply `function` to the deserialized rows of each partition, like `GroupedData.applyInArrow`."""

        def unpack_and_apply(blobs: pa.Table) -> pa.Table:
            tables = (
                pq.ParquetFile(blob.as_buffer()).read(use_threads=False)
                for blob in blobs["pack"]
            )
            return function(pa.concat_tables(tables))

        return self.packs.applyInArrow(unpack_and_apply, schema)


def by_piece(rows: DataFrame, piece: str, n_pieces: int) -> PackedPartitions:
    """Group rows like `sizing.by_piece`, but serialize them to Parquet before the shuffle."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            partition_ids = np.asarray(table[piece], np.int32)
            for row_indices in group_indices_by_value(partition_ids):
                yield pa.record_batch(
                    {
                        "piece": partition_ids[row_indices[:1]],
                        "pack": [_serialize_table(table.take(row_indices))],
                    }
                )

    return PackedPartitions(
        sizing.by_piece(
            rows.mapInArrow(pack_batches, "piece int, pack binary"), "piece", n_pieces
        )
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= GATHERED_BYTES:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            n_bytes = 0
            yield table
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _serialize_table(table: pa.Table) -> bytes:
    column_types = dict(zip(table.column_names, table.schema.types))
    column_types |= {
        f"{name}.list.element": dtype.value_type
        for name, dtype in column_types.items()
        if pa.types.is_list(dtype)
    }
    encodings = {
        path: _ID_ENCODINGS[dtype]
        for path, dtype in column_types.items()
        if dtype in _ID_ENCODINGS
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        column_encoding=encodings,
        use_dictionary=[name for name in table.column_names if name not in encodings],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
