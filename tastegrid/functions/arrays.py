"""Helpers for converting between Arrow batches and NumPy arrays on executors."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_lists(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def list_parent_indices(lists: ArrowColumn) -> np.ndarray:
    """Return the parent list index of each element returned by `flatten_lists`."""
    return np.repeat(
        np.arange(len(lists)), np.asarray(pc.list_value_length(lists).fill_null(0))
    )


def to_matrix(vectors: ArrowColumn, n_cols: int) -> np.ndarray:
    """Convert a vector column to a float64 matrix with one row per vector."""
    return (
        flatten_lists(vectors)
        .astype(np.float64, copy=False)
        .reshape(len(vectors), n_cols)
    )


def to_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a vector column."""
    return to_lists(pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1]))


def to_records(table: pa.Table, dtype: DTypeLike) -> np.ndarray:
    """Convert the columns named in `dtype` to a structured array."""
    records = np.empty(table.num_rows, dtype)
    for name in records.dtype.names:
        records[name] = table[name]
    return records


def serialize_records(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialize records into binary blobs, starting a new blob at each index in `starts`.

    Spark transfers a blob with a single memory copy, whereas rows would be converted field by field.
    """
    data = np.ascontiguousarray(records).reshape(-1).view(np.uint8)
    offsets = pa.array(
        np.append(starts * (len(data) // max(len(records), 1)), len(data)), pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def deserialize_records(
    blobs: Iterable[pa.BinaryScalar], dtype: DTypeLike
) -> np.ndarray:
    """Deserialize binary blobs into a single array of records."""
    return np.frombuffer(b"".join(blob.as_buffer() for blob in blobs), dtype)


def compress_matrix(matrix: np.ndarray) -> np.ndarray:
    """Compress a matrix losslessly. Byte shuffling separates signs and exponents from mantissas to compress better."""
    byte_planes = np.ascontiguousarray(matrix.reshape(-1, 1).view(np.uint8).T)
    return np.frombuffer(pa.compress(byte_planes, "zstd", asbytes=True), np.uint8)


def decompress_matrix_rows(
    data: pa.Buffer, shape: tuple[int, int], dtype: DTypeLike, rows: np.ndarray
) -> np.ndarray:
    """Decompress `compress_matrix` output and return the given rows. `shape` and `dtype` describe the original."""
    itemsize = np.dtype(dtype).itemsize
    byte_planes = np.frombuffer(
        pa.decompress(data, itemsize * shape[0] * shape[1], "zstd", asbytes=True),
        np.uint8,
    )
    return np.stack(
        byte_planes.reshape(itemsize, *shape).take(rows, axis=1), axis=2
    ).view(dtype)[:, :, 0]


def lookup_indices(ids: ArrowColumn, known_ids: ArrowColumn) -> np.ndarray:
    """Return the index of each id in `known_ids`, or -1 if it is missing."""
    return np.asarray(
        pc.index_in(ids, value_set=known_ids).fill_null(-1), dtype=np.int64
    )


def factorize_sorted(ids: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted unique ids and the index of each input id among them."""
    unique_ids = pc.unique(ids).sort()
    return unique_ids, lookup_indices(ids, unique_ids)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), dtype=bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    """Return one array of indices per distinct value, in ascending order of value."""
    order = np.argsort(values, kind="stable")
    return np.split(order, run_starts(values[order]))[1:]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run of equal values."""
    return concat_ranges(
        0, np.diff(run_starts(sorted_values), append=len(sorted_values))
    )


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, tie_breaker: np.ndarray, k: int
) -> np.ndarray:
    """Return the top `k` indices per group, best first. `groups` must be sorted ascending and `scores` non-negative."""
    # An approximate single-key sort finds each group's cutoff, so only the candidates need the slower exact sort.
    approx_key = groups - scores / (1 + 2 * scores.max(initial=0))
    starts = run_starts(groups)
    sizes = np.diff(starts, append=len(groups))
    candidates = np.flatnonzero(
        approx_key
        <= np.repeat(np.sort(approx_key)[starts + np.minimum(sizes, k) - 1], sizes)
    )
    candidates = candidates[
        np.lexsort((tie_breaker[candidates], -scores[candidates], groups[candidates]))
    ]
    return candidates[positions_in_runs(groups[candidates]) < k]
