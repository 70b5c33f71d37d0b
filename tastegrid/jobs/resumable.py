"""Long-running jobs that checkpoint each completed stage and resume after an interruption."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.hashing import row_hash
from tastegrid.jobs.reporting import JobResult, Stopwatch, finish
from tastegrid.operators import als
from tastegrid.operators.als import AlsSettings
from tastegrid.operators.cleaning import count_by_status, validate
from tastegrid.operators.evaluation import rating_error
from tastegrid.operators.indexing import Mappings, apply_mappings, build_mapping
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.least_squares import ExplicitRatingsRule
from tastegrid.operators.model import FactorModel
from tastegrid.operators.recommend import DEFAULT_TOP_K, top_items
from tastegrid.operators.sides import ITEM, PAIR, USER, map_sides_concurrently
from tastegrid.operators.sweeps import BlockedRatings, aggregate_rating_cells
from tastegrid.sources import tables
from tastegrid.sources.commits import CommitStore
from tastegrid.sources.models import ModelRegistry, read_model, write_model
from tastegrid.sources.workspace import materialize, scratch_scope


def compute_run_key(inputs: Sequence[DataFrame], settings: object) -> str:
    """Fingerprint the input data and settings, so that a run resumes only from checkpoints of an identical run."""
    checksum_dfs = (
        df.selectExpr("count(*)", f"sum({row_hash(df.columns)}::decimal(28))")
        for df in inputs
    )
    checksums = [tuple(checksum_df.first()) for checksum_df in checksum_dfs]
    return hashlib.sha256(repr((checksums, settings)).encode()).hexdigest()[:16]


def publish_recommendations(
    spark: SparkSession,
    history: str,
    output: str,
    settings: AlsSettings = als.DEFAULT_ALS_SETTINGS,
    list_length: int = DEFAULT_TOP_K,
    csv_options: Mapping[str, str] | None = None,
) -> JobResult:
    """Train on the raw history and publish a full top-k list of unseen items per user, keyed by the original ids.

    The stages (quarantine, mappings, ratings, model) are checkpointed under `<output>/runs`. Recommendations are
    published as the next version of `<output>/recommendations`; load them with `read_published`.
    """
    stopwatch = Stopwatch()
    raw_df = tables.read(spark, history, tables.HISTORY, csv_options)
    run_key = compute_run_key([raw_df], settings)
    checkpoints = CommitStore(spark, f"{output}/runs/{run_key}")
    checked = validate(raw_df)

    quarantine_commit = checkpoints.once("quarantine", partial(_quarantine, checked))
    mappings_commit = checkpoints.once(
        "mappings", partial(_write_id_mappings, checked.filter("status = 'ok'"))
    )
    mappings = map_sides_concurrently(
        spark, lambda side: spark.read.parquet(f"{mappings_commit.folder}/{side.kind}s")
    )
    indexed = spark.read.parquet(
        checkpoints.once("ratings", partial(_index_ratings, checked, mappings)).folder
    )
    model_commit = checkpoints.once(
        "model", partial(_train, indexed.filter("rating is not null"), settings)
    )

    def write_recommendations(folder: str) -> dict:
        recs = top_items(read_model(spark, model_commit), list_length, seen=indexed)
        indexed_recs = materialize(
            recs.toDF("user_index", "pos", "item_index", "predicted_rating")
        )
        decoded = join_dimensions(
            indexed_recs, {side.index: mapping for side, mapping in mappings.items()}
        )
        train_rmse = (
            F.lit(model_commit.notes["train_rmse"]).cast("double").alias("train_rmse")
        )
        tables.with_asin(decoded).select(
            "user_id", "pos", "asin", "predicted_rating", train_rmse
        ).write.parquet(folder)
        return metadata

    metadata = {"run": run_key, "list_length": list_length}
    releases = CommitStore(spark, f"{output}/recommendations")
    latest = releases.latest()
    if latest is None or latest.notes != metadata:
        releases.once(releases.next_version(), write_recommendations)
    report = {
        "run": run_key,
        "quarantined": quarantine_commit.notes,
        "train_rmse": model_commit.notes["train_rmse"],
        "seconds": stopwatch.seconds,
    }
    return finish("published recommendations", read_published(spark, output), report)


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest recommendations committed by `publish_recommendations`."""
    return spark.read.parquet(
        CommitStore(spark, f"{output}/recommendations").current().folder
    )


def _quarantine(checked: DataFrame, folder: str) -> dict:
    invalid_df = checked.filter("status != 'ok'").select(*PAIR, "rating_text", "status")
    return count_by_status(materialize(tables.with_asin(invalid_df), folder))


def _write_id_mappings(usable: DataFrame, folder: str) -> None:
    spark = usable.sparkSession
    map_sides_concurrently(
        spark,
        lambda side: build_mapping(usable, side).write.parquet(
            f"{folder}/{side.kind}s"
        ),
    )


def _index_ratings(checked: DataFrame, mappings: Mappings, folder: str) -> None:
    """Write indexed ratings. Invalid ratings are kept as nulls so their items are also excluded from recommendations."""
    indexed = apply_mappings(checked.select(*PAIR, "rating"), mappings)
    indexed.select("user_index", "item_index", "rating").toDF(
        *PAIR, "rating"
    ).write.parquet(folder)


def _train(ratings: DataFrame, settings: AlsSettings, folder: str) -> dict:
    with scratch_scope(ratings.sparkSession):
        model = als.fit(ratings, settings)
        _, train_rmse = rating_error(model, ratings)
        return {
            **write_model(model, folder),
            "settings": asdict(settings),
            "train_rmse": train_rmse,
        }


def continue_training(
    ratings: DataFrame,
    user_factors: DataFrame,
    output: str,
    settings: AlsSettings = als.DEFAULT_ALS_SETTINGS,
) -> FactorModel:
    """Warm-start double-precision ALS from saved user factors, initializing other users to zero.

    Factors are checkpointed under `<output>/runs` every few iterations. Training is deterministic, so a resumed
    run produces the same factors. The model is registered as the current version in `<output>/models`.
    """
    spark = ratings.sparkSession
    update_rule = ExplicitRatingsRule(settings.rank, settings.regularization)
    checkpoints = CommitStore(
        spark, f"{output}/runs/{compute_run_key([ratings, user_factors], update_rule)}"
    )

    def checkpoint_factors(name: str, factors: DataFrame) -> DataFrame:
        return spark.read.schema(factors.schema).parquet(
            checkpoints.once(name, factors.write.parquet).folder
        )

    with BlockedRatings(
        aggregate_rating_cells(ratings), rank=update_rule.rank
    ) as matrix:
        fitted = matrix.alternate(
            user_factors, update_rule, settings.iterations, checkpoint_factors
        )
    model = FactorModel(fitted[USER], fitted[ITEM], settings.rank)
    return ModelRegistry(spark, f"{output}/models").replace_current(
        model, {"settings": asdict(settings)}
    )
