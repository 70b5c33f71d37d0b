"""Streaming jobs for the shop's factor model: error monitoring and incremental recommendation updates."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrays import to_matrix, to_vectors
from tastegrid.functions.errors import squared_error
from tastegrid.operators import als
from tastegrid.operators.als import AlsSettings
from tastegrid.operators.cleaning import (
    filter_complete_ratings,
    has_both_ids,
    is_complete,
)
from tastegrid.operators.joins import prefilter_by_keys
from tastegrid.operators.model import FactorModel
from tastegrid.operators.ranking import TIE_DECIMALS
from tastegrid.operators.recommend import DEFAULT_TOP_K, top_items_nested
from tastegrid.sources.versioned import KeyedTable
from tastegrid.sources.workspace import materialize
from tastegrid.streaming.runner import run_stream

ERROR_SCHEMA = (
    "item_id bigint, n_rated bigint, n_scored bigint, squared_error double, rmse double"
)
RECOMMENDATIONS_SCHEMA = "user_id bigint, features array<double>, recommendations array<struct<item_id:bigint,score:double>>"


def maintain_model_error(
    ratings: DataFrame, model: FactorModel, output: str, every: str | None = None
) -> KeyedTable:
    """Maintain the model's cumulative prediction coverage and RMSE per product."""
    table = KeyedTable(
        ratings.sparkSession, f"{output}/model_error", ERROR_SCHEMA, ["item_id"]
    )
    sum_cols = ["n_rated", "n_scored", "squared_error"]

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        by_item = model.predict(batch_df, keep_unknown=True).groupBy("item_id")
        delta_df = by_item.agg(
            F.count("*"),
            F.count("prediction"),
            F.sum(squared_error(F.col("prediction"))),
        )
        previous_df = prefilter_by_keys(table.read(), batch_df.select("item_id"))
        joined_df = (
            delta_df.toDF("item_id", *(f"added_{name}" for name in sum_cols))
            .join(previous_df, "item_id", "left")
            .fillna(0)
        )
        totals_df = joined_df.withColumns(
            {name: F.col(name) + F.col(f"added_{name}") for name in sum_cols}
        )
        table.upsert(
            totals_df.withColumn(
                "rmse", F.sqrt(F.try_divide("squared_error", "n_scored"))
            ),
            version,
        )

    run_stream(filter_complete_ratings(ratings), output, upsert_batch, every)
    return table


def maintain_unseen_recommendations(
    ratings: DataFrame,
    item_factors: DataFrame,
    output: str,
    settings: AlsSettings = als.DEFAULT_ALS_SETTINGS,
    k: int = DEFAULT_TOP_K,
    every: str | None = None,
) -> KeyedTable:
    """Refit users with new ratings against fixed item factors and upsert their top-k unseen items.

    The state store holds each user's normal equations and seen items, bounded by the catalog size. The cost of a
    micro-batch therefore scales with its own size, and past ratings are never stored or reread.
    """
    table = KeyedTable(
        ratings.sparkSession,
        f"{output}/recommendations",
        RECOMMENDATIONS_SCHEMA,
        ["user_id"],
    )
    rank = settings.rank

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        features = _make_ridge_solver(settings)(
            "n_ratings", "products", "targets"
        ).alias("features")
        user_factors = materialize(
            batch_df.filter("n_ratings > 0").select("user_id", features)
        )
        seen_df = batch_df.select("user_id", F.explode("seen").alias("item_id"))
        top_k_df = top_items_nested(
            FactorModel(user_factors, item_factors, rank),
            k,
            seen_df,
            decimals=TIE_DECIMALS,
        )
        table.upsert(top_k_df.join(user_factors, "user_id"), version)

    matched_df = ratings.filter(has_both_ids()).join(item_factors, "item_id")
    vectors_df = matched_df.withColumn(
        "vector", F.when(is_complete(), F.col("features").cast("array<double>"))
    )
    gram_exprs = (
        f"sum(vector[{i}] * vector[{j}])" for i, j in zip(*np.triu_indices(rank))
    )
    user_state_df = vectors_df.groupBy("user_id").agg(
        F.count("vector").alias("n_ratings"),
        F.array(*map(F.expr, gram_exprs)).alias("products"),
        F.array(*(F.expr(f"sum(rating * vector[{i}])") for i in range(rank))).alias(
            "targets"
        ),
        F.collect_set("item_id").alias("seen"),
    )
    run_stream(user_state_df, output, upsert_batch, every)
    return table


def _make_ridge_solver(settings: AlsSettings) -> Callable[..., Column]:
    """Build a UDF that solves the ridge normal equations for a factor vector.

    Its inputs are the rating count, the upper triangle of the Gram matrix (sum of v v') and the sum of rating * v.
    """
    rank, (row_idx, col_idx) = settings.rank, np.triu_indices(settings.rank)

    @F.arrow_udf("array<double>")
    def solve(n_ratings: pa.Array, gram_upper: pa.Array, rhs: pa.Array) -> pa.Array:
        lhs = np.empty((len(n_ratings), rank, rank))
        lhs[:, row_idx, col_idx] = lhs[:, col_idx, row_idx] = to_matrix(
            gram_upper, len(row_idx)
        )
        lhs += (
            settings.regularization
            * np.asarray(n_ratings)[:, None, None]
            * np.eye(rank)
        )
        return to_vectors(
            np.linalg.solve(lhs, to_matrix(rhs, rank)[:, :, None])[:, :, 0]
        )

    return solve
