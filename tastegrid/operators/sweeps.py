"""The rating matrix partitioned into user blocks and item blocks for iterative computations.

A sweep computes a vector for every user from the vectors of the items they rated, or vice versa.
Least squares, biases and matrix products are all sweeps; they differ only in their `UpdateRule`.

Ratings are shuffled into blocks once; a sweep shuffles only vectors. Each task processes a group of blocks, one block
at a time, and receives a single copy of each vector the group needs. A hot id would need too many vectors, so its
ratings are stored only in the opposite side's blocks, whose groups send it partial sums instead of vectors
(the hybrid cut of Chen et al., "PowerLyra", 2015).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_type

from tastegrid.functions.arrays import to_vectors
from tastegrid.operators import packing, skew
from tastegrid.operators.blocks import (
    MESSAGE_SCHEMA,
    MAX_BLOCKS_PER_GROUP,
    Block,
    Post,
    UpdateRule,
)
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.sides import (
    ITEM,
    PAIR,
    SIDES,
    USER,
    Side,
    map_sides_concurrently,
)
from tastegrid.operators.sizing import (
    by_piece,
    repartition_by_id,
    partition_count_for_work,
    hash_partition_id,
    task_gigabytes,
)
from tastegrid.sources.workspace import (
    RollingCheckpointer,
    materialize,
    materialize_with_count,
)

# Block size per gigabyte of task memory.
CELLS_PER_BLOCK = 500_000
# Memory budget for a group's stored cells and their vectors, in bytes per cell of a single block.
_GROUP_BYTES = 800
_STORED_CELL_BYTES = 10
_MIN_BLOCKS_PER_GROUP = 2
# An id is hot at this many cells per group, where a row of partial sums is smaller than the vectors it replaces.
_CELLS_PER_SUM = 64
# There are at most about (cells per group / `_CELLS_PER_SUM`) hot ids, so they fit in a task's memory. Broadcast up to
# this many regardless of the session's threshold, since any other join would shuffle all cells once per side.
_MAX_BROADCAST_IDS = 1_000_000
# A block is stored as one row, which must stay well below Spark's 2 GB limit.
_MAX_GIGABYTES = 8
# Checkpointing vectors at this interval bounds both the query plan size and the recomputation after executor loss.
ITERATIONS_PER_CHECKPOINT = 5
# A block is one row of many megabytes, so Parquet must check its page size after every row, not every hundredth.
_LARGE_ROW_WRITER_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

# A callback that materializes a DataFrame under a name and returns the stored table.
Store = Callable[[str, DataFrame], DataFrame]


def aggregate_rating_cells(ratings: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Convert each rating to a matrix cell: the pair, `n_ratings`, `total` and any `labels`. Expects no nulls."""
    return ratings.selectExpr(
        *PAIR, "1D as n_ratings", "double(rating) as total", *labels
    )


class BlockedRatings:
    """Matrix cells partitioned into blocks for sweeps. As a context manager, materializes and caches the blocks.

    A cell is a user-item pair with `n_ratings` and any other additive double columns; a pair may have several cells.
    `cells` is read multiple times and should be materialized. Only the sides in `solving` can be computed,
    and vectors are shuffled in the given `precision`. If their maximum `rank` is known, as many blocks as
    fit in a task share their messages. Every id on the `summing` side receives partial sums like a hot id, which
    is worthwhile when a row of sums is no wider than a vector. `labels` lists non-additive numeric columns
    that an update rule can use to distinguish cells.
    """

    def __init__(
        self,
        cells: DataFrame,
        solving: Sequence[Side] = SIDES,
        precision: DTypeLike = np.float64,
        rank: int | None = None,
        summing: Side | None = None,
        labels: Sequence[str] = (),
    ):
        self.cells = cells
        self._labels = labels
        self.n_cells = cells.count()
        gigabytes = min(
            task_gigabytes(cells.sparkSession.sparkContext.getConf()), _MAX_GIGABYTES
        )
        block_size = CELLS_PER_BLOCK * gigabytes
        n_groups = partition_count_for_work(
            cells.sparkSession,
            self.n_cells,
            block_size * _blocks_per_group(rank, precision),
        )
        self._n_blocks = n_groups * max(
            1, math.ceil(self.n_cells / (n_groups * block_size))
        )
        self._post = Post(n_groups, precision)
        self.as_mailed = F.col("features").cast(
            from_arrow_type(pa.list_(pa.from_numpy_dtype(precision)))
        )
        with_counts = _with_hot_key_counts(
            cells, self.n_cells, min(skew.HOT_ROWS, _CELLS_PER_SUM * n_groups)
        )
        if summing:
            with_counts = with_counts.withColumn(
                f"{summing.kind}_heat", F.greatest(f"{summing.kind}_heat", F.lit(1.0))
            )
        self._unplaced = {
            side: self._lay_out(with_counts, side, side in solving) for side in SIDES
        }
        self.blocks = {
            side: self._place(blocks) for side, blocks in self._unplaced.items()
        }

    def __enter__(self):
        spark = self.cells.sparkSession
        materialized = map_sides_concurrently(
            spark,
            lambda side: materialize(self._unplaced[side], **_LARGE_ROW_WRITER_OPTIONS),
        )
        self.blocks = {
            side: self._place(blocks).persist() for side, blocks in materialized.items()
        }
        return self

    def __exit__(self, *_) -> None:
        for blocks in self.blocks.values():
            blocks.unpersist()

    def ids(self, side: Side) -> DataFrame:
        """Return the distinct ids of a side, read from its blocks."""
        return self.blocks[side].select(F.explode("ids").alias(side.id))

    def sweep(self, vectors: DataFrame, *rules: UpdateRule) -> DataFrame:
        """Run one sweep per rule, alternating sides and starting from the id and `features` of one side.

        Returns the id, `n_ratings` and `features` of the side computed last. Missing vectors are treated as zeros.
        """
        side = USER if USER.id in vectors.columns else ITEM
        # Cast ids to the type used in the cells, since an int and a bigint hash to different blocks.
        key = F.col(side.id).cast(self.cells.schema[side.id].dataType)
        df = vectors.select(
            hash_partition_id(self._n_blocks, key), key, self.as_mailed
        ).toDF("to_block", "id", "features")
        df = df.withColumn("to_group", F.col("to_block") % self._post.n_groups)
        for rule, next_rule in pairwise((None, *rules, None)):
            df = self._step(df, side, rule, next_rule)
            side = side.other
        return df

    def alternate(
        self,
        users: DataFrame,
        rule: UpdateRule,
        iterations: int,
        checkpoint: Store | None = None,
        pause_at: Side = USER,
    ) -> dict[Side, DataFrame]:
        """Alternately update all item vectors and all user vectors for the given number of iterations.

        `checkpoint` saves both final results, and the `pause_at` side every few iterations, to avoid recomputation.
        """
        checkpointer = RollingCheckpointer(keep=2)
        vectors = users
        sweeps_done = 0
        checkpoint = checkpoint or (
            lambda _, df: checkpointer.store(df.withColumn("features", self.as_mailed))
        )
        for iteration in range(
            ITERATIONS_PER_CHECKPOINT, iterations, ITERATIONS_PER_CHECKPOINT
        ):
            target_sweeps = 2 * iteration - (pause_at == ITEM)
            vectors = checkpoint(
                f"{pause_at.kind}s-{iteration}",
                self.sweep(vectors, *[rule] * (target_sweeps - sweeps_done)),
            )
            sweeps_done = target_sweeps
        items = checkpoint(
            f"items-{iterations}",
            self.sweep(vectors, *[rule] * (2 * iterations - 1 - sweeps_done)),
        )
        return {
            USER: checkpoint(f"users-{iterations}", self.sweep(items, rule)),
            ITEM: items,
        }

    def _lay_out(
        self, with_counts: DataFrame, side: Side, is_solved: bool
    ) -> DataFrame:
        """Build the blocks of one side, one row per block.

        An id stores the cells it shares with ids at least as hot; for a hot id, their number is at most the square
        root of the total cell count. For its other cells, it records only which blocks hold them.
        """
        fields = [name for name in self.cells.columns if name not in PAIR]
        additive_cols = [name for name in fields if name not in self._labels]
        count_col = f"{side.kind}_heat"
        other_count_col = f"{side.other.kind}_heat"
        is_local = f"{count_col} {'<=' if is_solved else '<'} {other_count_col}"
        keys = {
            "block_no": hash_partition_id(self._n_blocks, side.id),
            "id": F.expr(side.id),
            "other_block": hash_partition_id(self._n_blocks, side.other.id),
            "other": F.expr(f"if({is_local}, {side.other.id}, null)"),
            "other_is_hotter": F.expr(f"{count_col} < {other_count_col}"),
            **{name: F.expr(f"if({is_local}, {name}, 0)") for name in self._labels},
        }
        keyed = with_counts.withColumns(keys)
        skip_aggregation = f"{is_local} and {count_col} = 0"
        aggregated = (
            keyed.where(f"not ({skip_aggregation})").groupBy(*keys).sum(*additive_cols)
        )
        cells = (
            keyed.where(skip_aggregation)
            .select(*keys, *additive_cols)
            .union(aggregated)
        )
        schema = Block.row_schema(
            to_arrow_type(self.cells.schema[side.id].dataType), fields
        )
        return packing.by_piece(cells, "block_no", self._n_blocks).applyInArrow(
            lambda table: Block.of(table, fields).to_row(fields),
            from_arrow_schema(schema),
        )

    def _place(self, blocks: DataFrame) -> DataFrame:
        """Co-partition the blocks with their incoming messages, so that a sweep does not shuffle the blocks."""
        grouped = blocks.withColumn("group_no", F.col("block_no") % self._post.n_groups)
        return repartition_by_id(
            grouped, "group_no", self._post.n_groups
        ).sortWithinPartitions("group_no")

    def _step(
        self,
        messages: DataFrame,
        side: Side,
        rule: UpdateRule | None,
        next_rule: UpdateRule | None,
    ) -> DataFrame:
        """Compute each block's vectors with `rule`, or read them directly from `messages` if it is None.

        Returns the outgoing messages for `next_rule`, or the vectors themselves on the last step.
        """
        router = self._post
        id_type = to_arrow_type(self.cells.schema[side.id].dataType)
        vectors_schema = pa.schema(
            {
                side.id: id_type,
                "n_ratings": pa.int64(),
                "features": pa.list_(pa.float64()),
            }
        )
        schema = MESSAGE_SCHEMA if next_rule else vectors_schema

        def solve_blocks(
            block_rows: pa.Table, incoming: pa.Table
        ) -> Iterator[tuple[Block, np.ndarray]]:
            for i in range(block_rows.num_rows):
                block = Block.from_row(block_rows.slice(i, 1))
                yield block, (
                    block.compute(incoming, rule, router)
                    if rule
                    else block.adopt(incoming, next_rule.rank)
                )
                del block
                # Arrow's pool retains freed memory; release it so that NumPy can use it for the next block.
                pa.default_memory_pool().release_unused()

        def process_group(block_rows: pa.Table, incoming: pa.Table) -> pa.Table:
            if not block_rows.num_rows:
                return schema.empty_table()
            block_rows = pa.concat_tables(
                block_rows.slice(i, 1) for i in np.argsort(block_rows["block_no"])
            )
            solved = solve_blocks(block_rows, incoming)
            if next_rule:
                return router.send(block_rows, solved, next_rule)
            block_columns = (
                [block.ids, block.n_ratings, to_vectors(vectors)]
                for block, vectors in solved
            )
            return pa.concat_tables(
                pa.table(columns, schema=schema) for columns in block_columns
            )

        groups = self.blocks[side].groupBy("group_no")
        return groups.cogroup(
            by_piece(messages, "to_group", router.n_groups)
        ).applyInArrow(process_group, from_arrow_schema(schema))


def _blocks_per_group(rank: int | None, precision: DTypeLike) -> int:
    """Return how many blocks fit in a task in the worst case, where every cell needs a different vector."""
    if rank is None:
        return _MIN_BLOCKS_PER_GROUP
    cell_bytes = _STORED_CELL_BYTES + rank * np.dtype(precision).itemsize
    return min(
        max(_MIN_BLOCKS_PER_GROUP, _GROUP_BYTES // cell_bytes), MAX_BLOCKS_PER_GROUP
    )


def _with_hot_key_counts(cells: DataFrame, n_cells: int, threshold: int) -> DataFrame:
    """Add `user_heat` and `item_heat`: the id's estimated cell count if it exceeds `threshold`, otherwise 0."""
    with_counts = cells.selectExpr("*", "0D as user_heat", "0D as item_heat")
    if n_cells <= skew.HOT_ROWS:
        return with_counts
    spark = cells.sparkSession
    hot_keys_by_side = map_sides_concurrently(
        spark,
        lambda side: materialize_with_count(
            skew.estimate_hot_keys(cells, side.id, threshold)
        ),
    )
    for side, (hot_keys, n_hot_keys) in hot_keys_by_side.items():
        count_col = f"{side.kind}_heat"
        if n_hot_keys:
            with_counts = with_counts.drop(count_col)
            hot_keys = hot_keys.toDF(side.id, count_col)
            if n_hot_keys <= _MAX_BROADCAST_IDS:
                with_counts = with_counts.join(
                    F.broadcast(hot_keys), side.id, "left"
                ).fillna(0, [count_col])
            else:
                with_counts = join_dimensions(
                    with_counts, {side.id: hot_keys}, "left"
                ).fillna(0, [count_col])
    return with_counts
