"""Exact and approximate profiling statistics for a ratings table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.parsing import parse_rating
from tastegrid.operators.cleaning import (
    has_both_ids,
    mean_rating_per_pair,
    parse_usable_ratings,
)
from tastegrid.operators.ranking import add_global_row_number
from tastegrid.operators.sides import PAIR, SIDES

# 2**14 hashes per sketch: exact up to that many values, then a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def _rating_stddev() -> Column:
    """Return the population standard deviation, avoiding floating-point noise when all ratings are equal."""
    return F.when(F.min("rating") == F.max("rating"), 0.0).otherwise(
        F.stddev_pop("rating")
    )


def item_averages(raw: DataFrame) -> DataFrame:
    """Compute the row count, numeric rating count and mean rating per item, including the null item id."""
    parsed = raw.withColumn("rating", parse_rating(F.col("rating")))
    return parsed.groupBy("item_id").agg(
        F.count("*").alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating and item counts, and the mean, standard deviation and range of their ratings."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        _rating_stddev().alias("sd_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def rating_shifts(earlier: DataFrame, recent: DataFrame) -> DataFrame:
    """Compute per-period counts and means for items rated in both periods, and the `z_score` of the change in mean.

    The standard error uses the standard deviation of all earlier ratings, since most items have too few
    ratings for a per-item estimate.
    """
    global_stddev = earlier.agg(_rating_stddev()).first()[0]
    earlier_stats, recent_stats = (
        ratings.groupBy("item_id").agg(
            F.count("*").alias(f"n_{period}"), F.avg("rating").alias(f"{period}_mean")
        )
        for period, ratings in (("earlier", earlier), ("recent", recent))
    )
    standard_error = F.lit(global_stddev) * F.expr("sqrt(1 / n_earlier + 1 / n_recent)")
    z_score = F.try_divide(F.expr("recent_mean - earlier_mean"), standard_error)
    return earlier_stats.join(recent_stats, "item_id").withColumn("z_score", z_score)


def audience_sizes(pairs: DataFrame) -> DataFrame:
    """Count the users per item as `n_users`. Expects distinct user-item pairs."""
    return pairs.groupBy("item_id").agg(F.count("*").alias("n_users"))


def long_tail(pairs: DataFrame) -> DataFrame:
    """Rank items by descending user count and add their cumulative share of all user-item pairs."""
    ranked = add_global_row_number(
        audience_sizes(pairs), [F.desc("n_users"), "item_id"], "pos", total_of="n_users"
    )
    n_pairs = ranked.agg(F.sum("n_users")).first()[0] or 1
    return ranked.select(
        "item_id",
        "n_users",
        "pos",
        (F.col("running_total") / n_pairs).alias("cumulative_share"),
    )


def matrix_profile(raw: DataFrame) -> DataFrame:
    """Summarize the size, density, duplicates and skew of the usable ratings in a single row."""
    parsed = raw.select(
        F.when(has_both_ids(), parse_rating(F.col("rating"))).alias("rating")
    )
    row_stats = parsed.agg(
        F.count("*").alias("n_rows"),
        F.count("rating").alias("n_usable"),
        F.avg("rating").alias("mean_rating"),
        _rating_stddev().alias("sd_rating"),
    )
    unpivoted = mean_rating_per_pair(parse_usable_ratings(raw)).unpivot(
        ["n_ratings", "conflicting"], PAIR, "side", "id"
    )
    counts_per_id = unpivoted.groupBy("side", "id").agg(
        F.sum("n_ratings").alias("rows"),
        F.count("*").alias("pairs"),
        F.count_if("conflicting").alias("conflicts"),
    )
    is_side = {side.kind: F.col("side") == side.id for side in SIDES}
    id_stats = counts_per_id.agg(
        *(
            F.count_if(condition).alias(f"n_{kind}s")
            for kind, condition in is_side.items()
        ),
        *(
            F.max(F.when(condition, F.col("rows"))).alias(f"max_{kind}_rows")
            for kind, condition in is_side.items()
        ),
        F.coalesce(F.sum(F.when(is_side["user"], F.col("pairs"))), F.lit(0)).alias(
            "n_pairs"
        ),
        F.coalesce(F.sum(F.when(is_side["user"], F.col("conflicts"))), F.lit(0)).alias(
            "n_conflicting_pairs"
        ),
    )
    combined_stats = row_stats.unionByName(id_stats, allowMissingColumns=True)
    density = F.try_divide(
        "n_pairs", F.col("n_users").cast("double") * F.col("n_items")
    )
    return combined_stats.agg(
        *(F.max(name).alias(name) for name in combined_stats.columns)
    ).select(
        "n_rows",
        "n_usable",
        "n_users",
        "n_items",
        "n_pairs",
        "n_conflicting_pairs",
        density.alias("density"),
        "mean_rating",
        "sd_rating",
        "max_user_rows",
        "max_item_rows",
    )


def estimate_sizes(sources: dict[str, DataFrame], together: str) -> DataFrame:
    """Count rows and estimate distinct users, items and pairs per source, plus a total row labeled `together`.

    Each source is scanned once to build theta sketches, which are merged without rescanning the data.
    """
    keys = {"users": ["user_id"], "items": ["item_id"], "pairs": PAIR}
    sketches = [
        F.theta_sketch_agg(F.xxhash64(*key), _DISTINCT_SKETCH_BITS).alias(name)
        for name, key in keys.items()
    ]
    summaries = None
    for source, df in sources.items():
        summary = df.filter(has_both_ids()).agg(F.count("*").alias("n_rows"), *sketches)
        summary = summary.withColumn("source", F.explode(F.lit([source, together])))
        summaries = summary if summaries is None else summaries.unionByName(summary)
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _DISTINCT_SKETCH_BITS)).alias(
            f"approx_{name}"
        )
        for name in keys
    )
    return summaries.groupBy("source").agg(F.sum("n_rows").alias("n_rows"), *estimates)


def estimate_frequent_items(df: DataFrame, min_share: float) -> DataFrame:
    """Find all items with at least `min_share` of the rows, and none below half of that, using a fixed-size sketch.

    A frequent-items sketch has an error of at most 3.5 / counters of the rows: here, under a quarter of `min_share`.
    """
    max_items = int(2 / min_share)
    summary = df.filter(F.col("item_id").isNotNull()).agg(
        F.count("*").alias("n_total"),
        F.expr(f"approx_top_k(item_id, {max_items}, {10 * max_items})").alias("top"),
    )
    estimates = summary.select(F.inline("top"), "n_total").toDF(
        "item_id", "approx_rows", "n_total"
    )
    return estimates.filter(F.col("approx_rows") >= 0.75 * min_share * F.col("n_total"))
