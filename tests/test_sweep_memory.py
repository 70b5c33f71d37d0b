"""A task must not keep multiple copies of its sweep results in memory."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa

from tastegrid.functions.arrays import to_vectors
from tastegrid.operators.blocks import Block, Post
from tastegrid.operators.least_squares import ExplicitRatingsRule
from tests.test_blocks import VALUE_COLUMNS

RULE = ExplicitRatingsRule(10, 0.1)
POST = Post(1, np.float32)


def make_block(
    ids: np.ndarray, other_ids: np.ndarray, others_are_hot: bool = False
) -> Block:
    columns = {
        "id": ids,
        "other": other_ids,
        "other_is_hotter": np.full(len(ids), others_are_hot),
    }
    columns |= dict.fromkeys(["block_no", "other_block"], np.zeros(len(ids), np.int32))
    return Block.of(
        pa.table(columns | dict.fromkeys(VALUE_COLUMNS, np.ones(len(ids)))),
        VALUE_COLUMNS,
    )


def measure_peak_memory(func) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_computed_vectors_are_not_duplicated_in_memory():
    user_ids = np.arange(200_000)
    user_block = make_block(user_ids, user_ids % 7)
    item_block = make_block(user_ids % 7, user_ids)
    messages = POST.send(
        item_block.to_row(VALUE_COLUMNS), [(item_block, np.ones((7, 10)))], RULE
    )
    vectors, peak_bytes = measure_peak_memory(
        lambda: user_block.compute(messages, RULE, POST)
    )
    np.testing.assert_allclose(vectors, np.full((len(user_ids), 10), 1 / 10.1))
    assert peak_bytes < 1.5 * vectors.nbytes


def test_input_vectors_are_not_upcast():
    user_ids = np.arange(100_000)
    user_block = make_block(user_ids, user_ids % 7)
    features = np.repeat(user_ids, 10).reshape(-1, 10).astype(np.float32)
    input_table = pa.table(
        {"to_block": 0 * user_ids, "id": user_ids, "features": to_vectors(features)}
    ).take(user_ids[:0:-1])
    vectors, peak_bytes = measure_peak_memory(lambda: user_block.adopt(input_table, 10))
    np.testing.assert_array_equal(vectors, features)
    assert peak_bytes < 3 * features.nbytes


def test_block_is_released_before_next_is_solved():
    user_ids, weak_refs = np.arange(10), []

    def solve_block() -> tuple[Block, np.ndarray]:
        assert all(ref() is None for ref in weak_refs)
        result = make_block(user_ids, user_ids % 7), np.ones((10, 10))
        weak_refs.extend(map(weakref.ref, result))
        return result

    messages = POST.send(
        make_block(user_ids, user_ids % 7).to_row(VALUE_COLUMNS),
        (solve_block() for _ in range(3)),
        RULE,
    )
    assert messages["n_vectors"].to_pylist() == [10] * 3


def test_partial_sums_are_added_in_place():
    user_ids, n_items = np.arange(100_000), 50_000
    user_block = make_block(user_ids, user_ids % n_items, others_are_hot=True)
    block_row = user_block.to_row(VALUE_COLUMNS)
    vectors = np.ones((len(user_ids), 10), np.float32)
    messages, peak_bytes = measure_peak_memory(
        lambda: POST.send(block_row, [(user_block, vectors)], RULE)
    )
    partial_sums = np.frombuffer(messages["parcel"][0].as_buffer()).reshape(n_items, -1)
    np.testing.assert_allclose(partial_sums[:, :2], np.tile([2.2, 2], (n_items, 1)))
    assert peak_bytes < 2.5 * partial_sums.nbytes
