"""Evaluation metrics for recommendation lists: ranking quality and item exposure."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.sides import PAIR
from tastegrid.sources.workspace import materialize_with_metrics


def ranking_metrics(
    recommendations: DataFrame, liked_pairs: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute mean precision, recall, hit rate and NDCG at each cutoff `k`. `liked_pairs` must be distinct."""
    liked_positions = liked_pairs.join(
        recommendations.select(*PAIR, "pos"), PAIR, "left"
    )
    pos, n_liked = F.col("pos"), F.col("n_liked")
    per_user = liked_positions.groupBy("user_id").agg(
        F.count("*").alias("n_liked"),
        *(F.count_if(pos <= k).alias(f"hits_{k}") for k in cutoffs),
        *(
            F.sum(F.when(pos <= k, 1 / F.log2(pos + 1)).otherwise(0.0)).alias(
                f"gain_{k}"
            )
            for k in cutoffs
        ),
    )
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(index + 2) for index in range(max(cutoffs))))
    )

    def build_mean_metrics(k: int) -> Column:
        hits = F.col(f"hits_{k}")
        ideal_dcg = F.element_at(ideal_dcgs, F.least(n_liked, F.lit(k)).cast("int"))
        return F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("n_users"),
            F.avg(hits / k).alias("mean_precision"),
            F.avg(hits / n_liked).alias("mean_recall"),
            F.avg((hits > 0).cast("double")).alias("hit_rate"),
            F.avg(F.col(f"gain_{k}") / ideal_dcg).alias("mean_ndcg"),
        )

    return per_user.agg(
        F.array(*map(build_mean_metrics, cutoffs)).alias("cutoffs")
    ).select(F.inline("cutoffs"))


def compute_item_exposure(
    recommendations: DataFrame, items: DataFrame, seen_pairs: DataFrame
) -> DataFrame:
    """Compute each item's list count, top-position count, rater count and share of all recommendation slots."""
    by_item = recommendations.groupBy("item_id").agg(
        F.count("*").alias("n_lists"), F.expr("count_if(pos = 1) as n_first")
    )
    list_counts, metrics = materialize_with_metrics(by_item, n_places=F.sum("n_lists"))
    rater_counts = seen_pairs.groupBy("item_id").agg(F.count("*").alias("n_raters"))
    item_counts = (
        items.select("item_id")
        .join(list_counts, "item_id", "left")
        .join(rater_counts, "item_id", "left")
        .fillna(0)
    )
    return item_counts.withColumn(
        "exposure_share", F.try_divide("n_lists", F.lit(metrics["n_places"] or 0))
    )
