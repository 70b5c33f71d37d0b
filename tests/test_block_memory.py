"""A block must use little memory per rating, both during indexing and after serialization."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tastegrid.operators.blocks import Block
from tests.test_blocks import VALUE_COLUMNS


def test_block_memory_per_cell_is_bounded():
    rng, n_cells = np.random.default_rng(0), 200_000
    other_ids = rng.integers(0, 1_000_000, n_cells)
    cells = {
        "block_no": np.zeros(n_cells, np.int32),
        "id": rng.integers(0, n_cells // 10, n_cells),
        "other_block": (other_ids % 96).astype(np.int32),
        "other": other_ids,
        "other_is_hotter": np.zeros(n_cells, bool),
        "n_ratings": np.ones(n_cells),
        "total": rng.integers(1, 6, n_cells).astype(float),
    }
    table = pa.table(cells)
    Block.of(table[:10], VALUE_COLUMNS)
    tracemalloc.start()
    try:
        row = Block.of(table, VALUE_COLUMNS).to_row(VALUE_COLUMNS)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 * n_cells
    assert row.nbytes < 15 * n_cells
