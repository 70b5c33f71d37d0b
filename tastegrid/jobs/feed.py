"""Marketplace jobs that use the saved model and the event feed. Inputs are Parquet; text tables may also be CSV."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.jobs.reporting import JobResult, Stopwatch, finish
from tastegrid.jobs.resumable import compute_run_key
from tastegrid.operators import als
from tastegrid.operators.cleaning import (
    MIN_LIKED_STARS,
    mean_rating_per_pair,
    parse_usable_ratings,
)
from tastegrid.operators.events import get_latest_events
from tastegrid.operators.indexing import Mappings, build_new_entries
from tastegrid.operators.joins import join_dimensions, truly_sized
from tastegrid.operators.least_squares import solve_side
from tastegrid.operators.liking import LikeModel, fit_like_model
from tastegrid.operators.model import FactorModel
from tastegrid.operators.ranking import TIE_DECIMALS
from tastegrid.operators.recommend import DEFAULT_TOP_K, top_items
from tastegrid.operators.sides import (
    ITEM,
    PAIR,
    SIDES,
    USER,
    Side,
    map_sides_concurrently,
)
from tastegrid.sources import tables
from tastegrid.sources.commits import CommitStore
from tastegrid.sources.mappings import read_mappings
from tastegrid.sources.models import (
    ModelRegistry,
    read_indexed_model,
    read_model,
    write_model,
)
from tastegrid.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_path,
    scratch_scope,
)


@dataclass(frozen=True)
class Release:
    """The id mappings, model and recommendations published together by a refresh."""

    mappings: Mappings
    model: FactorModel
    lists: DataFrame


def refresh_recommendations(
    spark: SparkSession,
    history: str,
    feed: str,
    user_mapping: str,
    item_mapping: str,
    user_factors: str,
    item_factors: str,
    output: str,
    list_length: int = DEFAULT_TOP_K,
    csv_options: Mapping[str, str] | None = None,
) -> JobResult:
    """Incrementally update ratings, mappings and model from the feed, and recommend unseen items to every user.

    Intended for use between full training runs. The latest event per user-item pair is upserted into the history.
    Factors are recomputed for the feed's items, then its users, including new ones. The merged ratings and both steps
    are checkpointed under `<output>/runs` so an interrupted run can resume. Mappings, model and recommendations are
    published as one version of `<output>/releases`; load them with `read_release`.
    """
    stopwatch = Stopwatch()
    history_df = tables.read(spark, history, tables.HISTORY, csv_options)
    feed_df = tables.read(spark, feed, tables.FEED, csv_options)
    mappings = read_mappings(spark, user_mapping, item_mapping, csv_options)
    base_model = read_indexed_model(spark, user_factors, item_factors, mappings)
    run_key = compute_run_key(
        [history_df, feed_df, *mappings.values(), base_model.users, base_model.items],
        list_length,
    )
    checkpoints = CommitStore(spark, f"{output}/runs/{run_key}")
    releases = CommitStore(spark, f"{output}/releases")
    rated_pairs = history_df.select(*PAIR).union(feed_df.select(*PAIR))

    def write_release(folder: str) -> dict:
        model = _refresh_model(
            base_model,
            parse_usable_ratings(history_df),
            parse_usable_ratings(feed_df),
            checkpoints,
        )
        n_added = map_sides_concurrently(
            spark,
            lambda side: _write_extended_mapping(
                mappings[side], rated_pairs, side, folder
            ),
        )
        tables.with_asin(
            top_items(model, list_length, rated_pairs, TIE_DECIMALS)
        ).write.parquet(f"{folder}/lists")
        return {
            **write_model(model, folder),
            "run": run_key,
            "new_ids": {side.kind: n_added[side] for side in SIDES},
        }

    release = releases.latest()
    if release is None or release.notes["run"] != run_key:
        with scratch_scope(spark):
            release = releases.once(releases.next_version(), write_release)
    report = {
        "run": run_key,
        "new_ids": release.notes["new_ids"],
        "seconds": stopwatch.seconds,
    }
    return finish(
        "refreshed recommendations", read_release(spark, output).lists, report
    )


def read_release(spark: SparkSession, output: str) -> Release:
    """Read the latest release committed by `refresh_recommendations`. The model is keyed by the original ids."""
    latest = CommitStore(spark, f"{output}/releases").current()
    mappings = {
        side: spark.read.parquet(f"{latest.folder}/{side.kind}_mapping")
        for side in SIDES
    }
    return Release(
        mappings,
        read_model(spark, latest),
        spark.read.parquet(f"{latest.folder}/lists"),
    )


def _refresh_model(
    model: FactorModel, history: DataFrame, events: DataFrame, checkpoints: CommitStore
) -> FactorModel:
    spark = history.sparkSession
    factors = model.factors
    joined = get_latest_events(events).join(
        mean_rating_per_pair(history).selectExpr(*PAIR, "rating as earlier"),
        PAIR,
        "full",
    )
    merged = joined.selectExpr(*PAIR, "coalesce(rating, earlier) as rating")
    ratings = spark.read.parquet(
        checkpoints.once("ratings", merged.write.parquet).folder
    )

    def update_factors(side: Side, folder: str) -> None:
        affected = join_dimensions(
            ratings,
            {side.id: truly_sized(events.select(side.id).distinct())},
            "left_semi",
        )
        solved = solve_side(
            materialize(affected),
            side,
            factors[side.other],
            model.rank,
            als.DEFAULT_ALS_SETTINGS.regularization,
        )
        joined_factors = solved.join(
            factors[side].selectExpr(side.id, "features as earlier"), side.id, "full"
        )
        joined_factors.selectExpr(
            side.id, "coalesce(features, earlier) as features"
        ).write.parquet(folder)

    for side in (ITEM, USER):
        factors[side] = spark.read.parquet(
            checkpoints.once(
                f"{side.kind}s", lambda folder: update_factors(side, folder)
            ).folder
        )
    return FactorModel(factors[USER], factors[ITEM], model.rank)


def _write_extended_mapping(
    mapping: DataFrame, rated_pairs: DataFrame, side: Side, folder: str
) -> int:
    """Assign indexes to unmapped ids, write the extended mapping, and return the number of ids added."""
    next_index = mapping.agg(F.coalesce(F.max(side.index) + 1, F.lit(0))).first()[0]
    extended = tables.with_asin(
        mapping.unionByName(build_new_entries(rated_pairs, mapping, side, next_index))
    )
    is_new = F.col(side.index) >= next_index
    return materialize_with_metrics(
        extended, f"{folder}/{side.kind}_mapping", n_new=F.count_if(is_new)
    )[1]["n_new"]


def score_likes(
    spark: SparkSession,
    history: str,
    feed: str,
    user_mapping: str,
    item_mapping: str,
    user_factors: str,
    item_factors: str,
    output: str,
    test_days: int = 7,
    csv_options: Mapping[str, str] | None = None,
) -> JobResult:
    """Train a model of the probability that a user likes an item, and evaluate it on the feed's last days.

    Training uses only events before the test window. The report contains the test MSE of the model and of a constant
    baseline that predicts the training like rate. The model is registered as the current version in `<output>/models`;
    load it with `read_like_model`.
    """
    stopwatch = Stopwatch()
    result_path = scratch_path(spark)
    with scratch_scope(spark):
        columns = [
            "event_id",
            *PAIR,
            f"rating >= {MIN_LIKED_STARS} as liked",
            "unix_date(date(received_at)) as day",
        ]
        events = (
            parse_usable_ratings(tables.read(spark, feed, tables.FEED, csv_options))
            .selectExpr(*columns)
            .distinct()
        )
        events, event_metrics = materialize_with_metrics(events, last_day=F.max("day"))
        is_test = F.col("day") > (event_metrics["last_day"] or 0) - test_days

        mappings = read_mappings(spark, user_mapping, item_mapping, csv_options)
        base_model = read_indexed_model(spark, user_factors, item_factors, mappings)
        history_df = parse_usable_ratings(
            tables.read(spark, history, tables.HISTORY, csv_options)
        )
        model = fit_like_model(events.filter(~is_test), history_df, base_model)
        metadata = {"intercept": model.intercept, "weights": model.weights}
        ModelRegistry(spark, f"{output}/models").replace_current(model.traits, metadata)

        label = F.col("liked").cast("double")
        base_rate = (
            events.filter(~is_test).agg(F.coalesce(F.avg(label), F.lit(0.5))).first()[0]
        )
        predictions, test_metrics = materialize_with_metrics(
            model.predict(events.filter(is_test)).select(
                "event_id", "liked", "saved_score", "probability"
            ),
            result_path,
            n_test=F.count("*"),
            squared_error=F.avg((label - F.col("probability")) ** 2),
            constant_squared_error=F.avg((label - base_rate) ** 2),
        )
    return finish(
        "like probabilities",
        predictions,
        {**test_metrics, "seconds": stopwatch.seconds},
    )


def read_like_model(spark: SparkSession, output: str) -> LikeModel:
    """Load the latest model saved by `score_likes`."""
    registry = ModelRegistry(spark, f"{output}/models")
    version = registry.current_version()
    metadata = registry.notes(version)
    return LikeModel(registry.load(version), metadata["intercept"], metadata["weights"])
