"""Streaming aggregations of the marketplace feed. The state store holds the totals; only updated rows are written."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.cleaning import parse_usable_ratings
from tastegrid.operators.events import event_time, get_latest_events
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.ranking import top_per_group
from tastegrid.operators.sides import PAIR
from tastegrid.sources.versioned import SEED_VERSION, KeyedTable
from tastegrid.streaming.runner import deduplicate_events, run_stream

LATEST_SCHEMA = (
    "user_id string, item_id string, rating double, event_id bigint, n_events bigint"
)
AVERAGES_SCHEMA = "item_id string, n_history bigint, n_feed bigint, avg_rating double"
DAILY_TOP_SCHEMA = "rating_day date, items array<struct<pos:int,item_id:string,n_events:bigint,avg_rating:double>>"


def keep_latest_ratings(
    feed: DataFrame, output: str, every: str | None = None
) -> KeyedTable:
    """Maintain the latest rating per user-item pair. An older event never overwrites a newer one."""
    table = KeyedTable(
        feed.sparkSession, f"{output}/latest_ratings", LATEST_SCHEMA, PAIR
    )
    run_stream(
        get_latest_events(deduplicate_events(parse_usable_ratings(feed))),
        output,
        table.upsert,
        every,
    )
    return table


def maintain_item_averages(
    feed: DataFrame, history: DataFrame, output: str, every: str | None = None
) -> KeyedTable:
    """Maintain each item's average rating over valid history rows and feed events. The history is read only once."""
    table_path = f"{output}/item_averages"
    table = KeyedTable(
        feed.sparkSession,
        table_path,
        AVERAGES_SCHEMA,
        ["item_id"],
        clustered_by="item_id",
    )
    history_stats_df = (
        parse_usable_ratings(history)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_history"),
            F.lit(0).alias("n_feed"),
            F.avg("rating").alias("avg_rating"),
        )
    )
    table.upsert(history_stats_df, SEED_VERSION)

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        seed_df = table.read(SEED_VERSION, near=batch_df).drop("n_feed")
        joined_df = join_dimensions(batch_df, {"item_id": seed_df}, "left").fillna(0)
        rating_sum = F.col("avg_rating") * F.col("n_history") + F.col("feed_total")
        table.upsert(
            joined_df.withColumn(
                "avg_rating", rating_sum / (F.col("n_history") + F.col("n_feed"))
            ),
            version,
        )

    by_item = deduplicate_events(
        parse_usable_ratings(feed).select("event_id", "item_id", "rating")
    ).groupBy("item_id")
    run_stream(
        by_item.agg(F.count("*").alias("n_feed"), F.sum("rating").alias("feed_total")),
        output,
        upsert_batch,
        every,
    )
    return table


def maintain_daily_top_items(
    feed: DataFrame, output: str, k: int = 10, every: str | None = None
) -> KeyedTable:
    """Maintain one row per day with its `k` most rated items. Late events update the row for their event date.

    Counts only increase, so a day's new top k can be computed from its previous top k and the updated items.
    """
    table = KeyedTable(
        feed.sparkSession, f"{output}/daily_top_items", DAILY_TOP_SCHEMA, ["rating_day"]
    )
    key_cols = ["rating_day", "item_id"]

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        previous_df = table.read().join(
            batch_df.select("rating_day").distinct(), "rating_day", "left_semi"
        )
        unchanged_df = (
            previous_df.select("rating_day", F.inline("items"))
            .drop("pos")
            .join(batch_df, key_cols, "left_anti")
        )
        top_k_df = top_per_group(
            batch_df.unionByName(unchanged_df),
            ["rating_day"],
            [F.desc("n_events"), "item_id"],
            k,
        )
        items = F.sort_array(
            F.collect_list(F.struct("pos", "item_id", "n_events", "avg_rating"))
        )
        table.upsert(top_k_df.groupBy("rating_day").agg(items.alias("items")), version)

    events_df = parse_usable_ratings(feed).select(
        "event_id", F.to_date(event_time()).alias("rating_day"), "item_id", "rating"
    )
    by_day_item = deduplicate_events(events_df).groupBy(*key_cols)
    run_stream(
        by_day_item.agg(
            F.count("*").alias("n_events"), F.avg("rating").alias("avg_rating")
        ),
        output,
        upsert_batch,
        every,
    )
    return table
