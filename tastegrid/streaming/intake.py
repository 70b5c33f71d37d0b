"""Marketplace feed ingestion: event validation and indexing of new ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.cleaning import validate
from tastegrid.operators.indexing import Mappings, apply_mappings
from tastegrid.operators.sides import Side, map_sides_concurrently
from tastegrid.sources.mappings import StoredMapping
from tastegrid.sources.versioned import AppendTable
from tastegrid.sources.workspace import materialize
from tastegrid.streaming.runner import deduplicate_events, run_stream

ACCEPTED_SCHEMA = "event_id bigint, received_day date, user_index bigint, item_index bigint, rating double"
QUARANTINE_SCHEMA = (
    f"{ACCEPTED_SCHEMA}, status string, user_id string, item_id string, rating_text string, "
    "rated_at timestamp_ntz, received_at timestamp_ntz"
)


def ingest_events(
    feed: DataFrame, mappings: Mappings, output: str, every: str | None = None
) -> tuple[AppendTable, AppendTable]:
    """Deduplicate events, append valid ones in indexed form, and quarantine the rest with raw values and `status`.

    An event is `invalid` if it lacks either id or a numeric rating, and `unmapped` if an id is not in its mapping.
    """
    accepted = AppendTable(feed.sparkSession, f"{output}/accepted", ACCEPTED_SCHEMA)
    quarantine = AppendTable(
        feed.sparkSession, f"{output}/quarantine", QUARANTINE_SCHEMA
    )
    is_unmapped = F.isnull("user_index") | F.isnull("item_index")
    status = (
        F.when(F.col("status") != "ok", "invalid")
        .when(is_unmapped, "unmapped")
        .otherwise("ok")
    )

    def append_batch(batch_df: DataFrame, version: int) -> None:
        indexed_df = apply_mappings(validate(batch_df), mappings, keep_unmapped=True)
        validated_df = materialize(
            indexed_df.withColumns(
                {"status": status, "received_day": F.to_date("received_at")}
            )
        )
        accepted.append(validated_df.filter("status = 'ok'"), version)
        quarantine.append(validated_df.filter("status != 'ok'"), version)

    run_stream(deduplicate_events(feed), output, append_batch, every)
    return accepted, quarantine


def index_new_ids(
    feed: DataFrame, mappings: Mappings, output: str, every: str | None = None
) -> dict[Side, AppendTable]:
    """Maintain persisted copies of both mappings, permanently assigning each new id the next available index."""
    spark = feed.sparkSession
    stored_mappings = map_sides_concurrently(
        spark, lambda side: StoredMapping(mappings[side], side, output)
    )

    def append_batch(batch_df: DataFrame, version: int) -> None:
        map_sides_concurrently(
            spark, lambda side: stored_mappings[side].extend(batch_df, version)
        )

    run_stream(feed.select("user_id", "item_id"), output, append_batch, every)
    return stored_mappings
