"""Join facts, from small batches to large skewed tables, to dimensions keyed by user or item."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tastegrid.operators.sizing import input_bytes, is_broadcastable
from tastegrid.operators.skew import Salt
from tastegrid.sources.workspace import materialize


def join_dimensions(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join `facts` to each dimension on its join key. `how` is `inner`, `left`, `left_semi` or `left_anti`.

    Spark broadcasts dimensions within the session's broadcast threshold. Larger ones use a shuffle join with
    the hot keys in `facts` salted. This requires an extra scan of `facts`, so it should be cheap to read.
    """
    joined = facts
    for join_key, dimension in dimensions.items():
        salt = Salt(join_key)
        if not is_broadcastable(dimension):
            salt = Salt.of(facts, join_key)
            dimension = (
                dimension
                if how == "inner"
                else prefilter_by_keys(dimension, facts.select(join_key))
            )
        joined = (
            salt.spread(joined)
            .join(salt.replicate(dimension), [join_key, *salt.columns], how)
            .drop(*salt.columns)
        )
    return joined


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table to `keys` at scan time, if `keys` is much smaller and can be broadcast.

    Spark cannot broadcast the left side of a left join, and would shuffle the whole table for a small batch.
    """
    if (
        not is_broadcastable(table)
        and is_broadcastable(keys)
        and input_bytes(table) > 10 * input_bytes(keys)
    ):
        return table.join(keys.distinct(), keys.columns, "left_semi")
    return table


def semi_join(table: DataFrame, facts: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of `table` whose join key is in `facts`. Avoids shuffling `table` if there are few distinct keys."""
    return table.join(
        truly_sized(facts.select(join_key).distinct()), join_key, "left_semi"
    )


def truly_sized(dimension: DataFrame) -> DataFrame:
    """Materialize a filtered or aggregated dimension for accurate size statistics, unless it is already broadcastable.

    Spark estimates such a table by the size of its input, and would shuffle all facts to join a few rows.
    """
    return dimension if is_broadcastable(dimension) else materialize(dimension)
