"""Profile the marketplace rating history: size, user behavior, item popularity and matrix structure."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators import graph, profiling, svd
from tastegrid.operators.cleaning import (
    has_both_ids,
    mean_rating_per_pair,
    distinct_rated_pairs,
    parse_usable_ratings,
)
from tastegrid.operators.sides import PAIR, union_sides
from tastegrid.sources.models import ModelRegistry
from tastegrid.sources.tables import FEED, HISTORY, load, with_asin
from tastegrid.sources.workspace import materialize, output_folder, summary_table


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, user, item and duplicate counts, density and maximum skew as a check before training."""
    return profiling.matrix_profile(load(spark, data_dir, HISTORY))


def item_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, numeric rating count and average rating per item; null item ids form one group."""
    return with_asin(profiling.item_averages(load(spark, data_dir, HISTORY)))


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user activity and rating statistics to find users with too few or too uniform ratings to model."""
    return profiling.user_profiles(parse_usable_ratings(load(spark, data_dir, HISTORY)))


def item_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by number of distinct raters, with the cumulative share of activity."""
    return with_asin(
        profiling.long_tail(distinct_rated_pairs(load(spark, data_dir, HISTORY)))
    )


def item_rating_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-item rating drift from history to feed, which may indicate a product change or a campaign."""
    events = (
        parse_usable_ratings(load(spark, data_dir, FEED))
        .select("event_id", "item_id", "rating")
        .distinct()
    )
    return with_asin(
        profiling.rating_shifts(
            parse_usable_ratings(load(spark, data_dir, HISTORY)), events
        )
    )


def approx_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, items and pairs in the history, the feed and their union, to size the next model."""
    sources = {
        "history": load(spark, data_dir, HISTORY),
        "feed": load(spark, data_dir, FEED),
    }
    return profiling.estimate_sizes(sources, together="both")


def approx_frequent_items(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find items frequent enough in the history to skew training, with estimated row counts."""
    return with_asin(
        profiling.estimate_frequent_items(load(spark, data_dir, HISTORY), share)
    )


def rating_graph_core(
    spark: SparkSession, data_dir: str, min_degree: int = 5
) -> DataFrame:
    """Return the pairs in the rating graph's k-core, where every user and item has at least `min_degree` ratings."""
    core = graph.find_k_core(_rating_matrix(spark, data_dir), min_degree)
    return with_asin(core.select(*PAIR, "rating", "user_degree", "item_degree"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each user and item. Predictions across components are meaningless."""
    return union_sides(
        graph.find_connected_components(
            load(spark, data_dir, HISTORY).filter(has_both_ids())
        )
    )


def truncated_svd(
    spark: SparkSession, data_dir: str, output: str | None = None, rank: int = 10
) -> DataFrame:
    """Compute the largest singular values of the rating matrix and the share of total energy each explains.

    The singular vectors are saved as the current model in the `<output>/singular_vectors` registry.
    """
    decomposition = svd.decompose(_rating_matrix(spark, data_dir), rank)
    registry = ModelRegistry(
        spark, f"{output_folder(spark, output, 'truncated_svd')}/singular_vectors"
    )
    registry.replace_current(
        decomposition.vectors, {"singular_values": decomposition.values}
    )
    rows = (
        {
            "pos": pos,
            "singular_value": value,
            "energy_share": value**2 / decomposition.total_energy,
        }
        for pos, value in enumerate(decomposition.values, start=1)
    )
    return summary_table(
        spark, rows, "pos int, singular_value double, energy_share double"
    )


def _rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        mean_rating_per_pair(
            parse_usable_ratings(load(spark, data_dir, HISTORY))
        ).select(*PAIR, "rating")
    )
