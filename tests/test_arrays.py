import numpy as np
import pyarrow as pa
import pytest

from tastegrid.functions import arrays


def test_list_flattening_handles_slices_and_nulls():
    lists = pa.chunked_array(
        [pa.array([[9], [1, 2], None]).slice(1), pa.array([[], [3]])]
    )
    assert arrays.flatten_lists(lists).tolist() == [1, 2, 3]
    assert arrays.list_parent_indices(lists).tolist() == [0, 0, 3]


@pytest.mark.parametrize("n_rows, starts", [(5, [0, 2, 3]), (0, [])])
def test_matrix_round_trips_through_binary_and_vectors(n_rows, starts):
    matrix = np.arange(3.0 * n_rows).reshape(n_rows, 3)
    blobs = arrays.serialize_records(matrix, np.array(starts, dtype=int))
    assert [len(blob.as_py()) for blob in blobs] == (
        24 * np.diff([*starts, n_rows])
    ).tolist()
    np.testing.assert_array_equal(
        arrays.deserialize_records(blobs, float).reshape(-1, 3), matrix
    )
    np.testing.assert_array_equal(
        arrays.to_matrix(arrays.to_vectors(matrix), 3), matrix
    )


def test_factorize_sorted_uses_code_point_order():
    distinct, codes = arrays.factorize_sorted(
        pa.array(["b", "\U0001f600", "", "～", "b", "B"])
    )
    assert distinct.to_pylist() == ["", "B", "b", "～", "\U0001f600"]
    assert codes.tolist() == [2, 4, 0, 3, 2, 1]


def test_concat_ranges_handles_empty_ranges():
    assert arrays.concat_ranges(np.array([7, 3, 0]), np.array([2, 0, 3])).tolist() == [
        7,
        8,
        0,
        1,
        2,
    ]


def test_top_k_per_group_is_exact_for_nearly_equal_scores():
    rng = np.random.default_rng(0)
    group = np.sort(rng.integers(2**40, 2**40 + 90, 500))
    score = rng.choice([0, 0.25, 0.25 + 1e-15, 7], 500)
    tie_break = rng.permutation(500)
    order = np.lexsort((tie_break, -score, group))
    expected = [
        row
        for group_id in np.unique(group)
        for row in order[group[order] == group_id][:4]
    ]
    assert arrays.top_k_per_group(group, score, tie_break, 4).tolist() == expected
