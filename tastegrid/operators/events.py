"""Deduplicate rating events from the feed into one current rating per user and item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.cleaning import mean_rating_per_pair
from tastegrid.operators.joins import prefilter_by_keys
from tastegrid.operators.sides import PAIR

CURRENT_RATINGS_SCHEMA = "user_id string, item_id string, rating double, event_id bigint, event_time timestamp_ntz, outcome string"


def event_time() -> Column:
    """Return the event time: the device timestamp, falling back to the arrival time."""
    return F.coalesce("rated_at", "received_at")


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the `rating`, `event_id` and `event_time` of each pair's latest event, and the pair's row count `n_events`.

    Ties are broken by the highest event id, so arrival order does not matter. Supports batch and streaming input.
    """
    latest = F.max(F.struct(event_time().alias("event_time"), "event_id", "rating"))
    deduplicated = events.groupBy(*PAIR).agg(
        latest.alias("latest"), F.count("*").alias("n_events")
    )
    return deduplicated.select(
        *PAIR, "latest.rating", "latest.event_id", "latest.event_time", "n_events"
    )


def build_current_ratings(history: DataFrame) -> DataFrame:
    """Initialize current ratings from each pair's historical mean, marked `kept` until an event replaces it."""
    null_event_columns = {
        "event_id": F.lit(None).cast("long"),
        "event_time": F.lit(None).cast("timestamp_ntz"),
    }
    return (
        mean_rating_per_pair(history)
        .select(*PAIR, "rating")
        .withColumns({**null_event_columns, "outcome": F.lit("kept")})
    )


def compute_rating_upserts(current: DataFrame, events: DataFrame) -> DataFrame:
    """Return the rows to upsert into the current ratings, skipping events that are already applied or stale."""
    version = F.struct("event_time", "event_id")
    existing = current.select(
        *PAIR, version.alias("held"), F.col("outcome").alias("held_outcome")
    )
    joined = get_latest_events(events).join(
        prefilter_by_keys(existing, events.select(*PAIR)), PAIR, "left"
    )
    outcome = F.when(
        F.col("held_outcome").isin("kept", "updated"), "updated"
    ).otherwise("inserted")
    upserts = joined.filter(F.isnull("held.event_id") | (version > F.col("held")))
    return upserts.select(
        *PAIR, "rating", "event_id", "event_time", outcome.alias("outcome")
    )
