"""Per-group and global ranking without shuffling a whole group or table to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.sources.workspace import materialize

Columns = Sequence[Column | str]

# Computed scores that agree to this many decimals differ only by floating-point error and count as tied.
TIE_DECIMALS = 9
# monotonically_increasing_id() stores the partition id above this bit and the row number below it.
_ROW_BITS = 33


def rounded_sort_key(score_col: str, decimals: int | None = TIE_DECIMALS) -> str:
    """Build a SQL sort key that compares scores rounded to `decimals` places. Much cheaper than `round`."""
    return score_col if decimals is None else f"rint({score_col} * 1e{decimals})"


def score_desc(score_col: str) -> Column:
    """Return a descending sort expression on the rounded score."""
    return F.expr(rounded_sort_key(score_col)).desc()


def top_per_group(
    df: DataFrame, group_by: Columns, order_by: Columns, k: int, position: str = "pos"
) -> DataFrame:
    """Return the top `k` rows of each group with their 1-based position.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `k` rows per task.
    """
    ranked = df.withColumn(
        position, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(f"{position} <= {k}")


def add_global_row_number(
    df: DataFrame,
    order_by: Columns,
    position: str,
    first: int = 1,
    total_of: str | None = None,
) -> DataFrame:
    """Add a global row number starting at `first`, and optionally a `running_total` of the integer column `total_of`.

    `order_by` must not produce ties. Rows are range-partitioned, sorted in parallel and materialized, then each
    partition is offset by the row count of the preceding ones. An unpartitioned window would run in a single task.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )
    indexed = sorted_df.selectExpr(
        "*",
        f"int(_slot >> {_ROW_BITS}) as _range",
        f"_slot % {1 << _ROW_BITS} as _place",
    )
    partition_stats = (
        indexed.groupBy("_range")
        .agg(F.count("*"), F.sum(total_of or F.lit(0)))
        .collect()
    )

    row_offset = _partition_offset(
        {partition_id: n_rows for partition_id, n_rows, _ in partition_stats}
    )
    numbered = indexed.withColumn(position, row_offset + F.col("_place") + first)
    if total_of:
        running_window = (
            Window.partitionBy("_range")
            .orderBy("_place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        total_offset = _partition_offset(
            {partition_id: total for partition_id, _, total in partition_stats}
        )
        numbered = numbered.withColumn(
            "running_total", total_offset + F.sum(total_of).over(running_window)
        )
    return numbered.drop("_slot", "_range", "_place")


def _partition_offset(totals: dict[int, int]) -> Column:
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
