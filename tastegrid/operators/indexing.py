"""Build, apply, audit and extend mappings from string ids to dense integer indices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.joins import join_dimensions, prefilter_by_keys
from tastegrid.operators.ranking import add_global_row_number
from tastegrid.operators.sides import Side

Mappings = dict[Side, DataFrame]


def distinct_ids(df: DataFrame, side: Side) -> DataFrame:
    """Return the distinct non-null ids of `side`."""
    return df.select(side.id).filter(F.col(side.id).isNotNull()).distinct()


def build_mapping(df: DataFrame, side: Side) -> DataFrame:
    """Assign zero-based indices in id order, so the same set of ids always produces the same mapping."""
    return add_global_row_number(distinct_ids(df, side), [side.id], side.index, first=0)


def apply_mappings(
    ratings: DataFrame, mappings: Mappings, keep_unmapped: bool = False
) -> DataFrame:
    """Add `user_index` and `item_index`. Rows with an unmapped id are dropped, or get a null index if `keep_unmapped`."""
    dimensions = {side.id: mapping for side, mapping in mappings.items()}
    return join_dimensions(ratings, dimensions, "left" if keep_unmapped else "inner")


def build_new_entries(
    df: DataFrame, mapping: DataFrame, side: Side, start_index: int
) -> DataFrame:
    """Build entries for the ids missing from `mapping`, indexed in id order from `start_index`."""
    unmapped = distinct_ids(df, side).join(
        prefilter_by_keys(mapping, df.select(side.id)), side.id, "left_anti"
    )
    return add_global_row_number(unmapped, [side.id], side.index, start_index)


def audit_mapping(df: DataFrame, mapping: DataFrame, side: Side) -> DataFrame:
    """Return the ids found only in `df` (`unmapped`, with the affected row count) or only in `mapping` (`unused`)."""
    counts = (
        df.filter(F.col(side.id).isNotNull())
        .groupBy(side.id)
        .agg(F.count("*").alias("n_rows"))
    )
    unmatched = counts.join(mapping, side.id, "full").filter(
        F.isnull("n_rows") | F.isnull(side.index)
    )
    return unmatched.select(
        side.id,
        F.when(F.isnull(side.index), "unmapped").otherwise("unused").alias("problem"),
        side.index,
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
    )
