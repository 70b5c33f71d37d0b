"""Helpers for running vectorized functions over text columns and joining per-document results back to the input."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Identifies a document even when ids are null or duplicated, and avoids shuffle skew from copies of the same text.
ROW_KEY = ["key_id", "key_hash"]
ROW_KEY_SCHEMA = "key_id bigint, key_hash bigint"

# Approximate chunk size for vectorized functions, chosen to fit the CPU cache and bound worker memory.
CHUNK_BYTES = 1 << 20
CHUNK_ROW_BITS = 10


def key_columns(content: Sequence[str] = ("text",)) -> list[Column]:
    """Return the `ROW_KEY` expressions: a hash of the id and a hash of the content columns."""
    hash_inputs = (expr for name in content for expr in (F.col(name), F.isnull(name)))
    return [F.xxhash64("doc_id"), F.xxhash64(*hash_inputs)]


def select_with_row_key(
    docs: DataFrame, *extra_cols: str, content: Sequence[str] = ("text",)
) -> DataFrame:
    """Select the `ROW_KEY`, the content columns and `extra_cols`."""
    return docs.select(*key_columns(content), *content, *extra_cols).toDF(
        *ROW_KEY, *content, *extra_cols
    )


def join_results(
    docs: DataFrame, results: DataFrame, content: Sequence[str] = ("text",)
) -> DataFrame:
    """Left join `results`, which must have at most one row per `ROW_KEY`, onto `docs`. Unmatched rows get nulls."""
    result_cols = [name for name in results.columns if name not in ROW_KEY]
    # Computing the keys as columns rather than in the join condition lets Spark prune unused texts before the shuffle.
    temp_key_cols = [name + "_" * max(map(len, docs.columns)) for name in ROW_KEY]
    keyed_docs = docs.drop(*result_cols).withColumns(
        dict(zip(temp_key_cols, key_columns(content)))
    )
    return keyed_docs.join(
        results.withColumnsRenamed(dict(zip(ROW_KEY, temp_key_cols))),
        temp_key_cols,
        "left",
    ).drop(*temp_key_cols)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of a struct as a column, computing the struct once."""
    field_names = docs.select(struct_col).schema[0].dataType.names
    return docs.withColumn(field_names[0], struct_col).withColumns(
        {name: F.col(field_names[0])[name] for name in field_names}
    )


def slice_by_size(
    sizes: np.ndarray, max_size: int, max_count: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `max_size`. An oversized element gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        stop = min(stop, start + (max_count or len(end_offsets)))
        yield slice(start, stop)
        start = stop


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of bounded `text` size."""
    for batch in batches:
        for row_slice in slice_by_size(
            _byte_sizes(batch["text"]), CHUNK_BYTES, 1 << CHUNK_ROW_BITS
        ):
            yield batch[row_slice]


def map_chunks(
    docs: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to each chunk. It must return a dict of output columns keyed by name."""
    return map_chunks_in_steps(docs, lambda chunk: [func(chunk)], schema)


def map_chunks_in_steps(
    docs: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Like `map_chunks`, but `func` yields batches incrementally, for output that may be much larger than its chunk."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for columns in func(chunk):
                yield pa.record_batch(columns).select(arrow_schema.names).cast(
                    arrow_schema
                )

    return docs.mapInArrow(process_partition, schema)


def take_row_keys(
    chunk: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    """Return the `ROW_KEY` columns for the given rows of a chunk."""
    return {
        name: chunk[name].take(pa.array(row_indices, pa.int64())) for name in ROW_KEY
    }


def apply_chunked_udf(
    func: Callable[..., dict],
    schema: str,
    *columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
    chunk_rows: int | None = 1 << CHUNK_ROW_BITS,
) -> Column:
    """Apply `func` as an Arrow UDF. It takes chunks of text or list columns and returns the output struct's fields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        sizes = sum(
            _byte_sizes(array) for array in arrays if not pa.types.is_nested(array.type)
        )
        slices = slice_by_size(sizes, chunk_bytes, chunk_rows)
        results = (
            pa.record_batch(func(*(array[row_slice] for array in arrays)))
            for row_slice in slices
        )
        struct_arrays = [
            result.select(arrow_schema.names).cast(arrow_schema).to_struct_array()
            for result in results
        ]
        return pa.chunked_array(struct_arrays, pa.struct(arrow_schema)).combine_chunks()

    # The UDF is deterministic; marking it otherwise stops Spark from evaluating it again for a pushed-down filter.
    return F.arrow_udf(process_batch, StructType.fromDDL(schema)).asNondeterministic()(
        *columns
    )


def _byte_sizes(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.binary_length(texts).fill_null(0))
