"""Item-to-item collaborative filtering: nearest neighbors by shared raters, recommendations and rating predictions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastegrid.functions import arrays
from tastegrid.operators import baskets
from tastegrid.operators.baskets import beside_baskets
from tastegrid.operators.co_ratings import CoRatings
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.ranking import (
    TIE_DECIMALS,
    score_desc,
    add_global_row_number,
    top_per_group,
)
from tastegrid.operators.sizing import (
    by_piece,
    partition_count_for_work,
    hash_partition_id,
)
from tastegrid.sources.workspace import materialize

# A task receives each item's neighbor list once, and expands the lists for one batch of user-item links at a time.
CANDIDATES_PER_TASK = 20_000_000
_LINKS_PER_BATCH = 1 << 14
_SCORES_SCHEMA = pa.schema(
    {
        "user_no": pa.int64(),
        "pos": pa.int32(),
        "item_no": pa.int64(),
        "score": pa.float64(),
        "is_seen": pa.bool_(),
    }
)


def co_rated_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    """Find each item's `k` most similar co-rated items. `pairs` must be distinct and materialized.

    Returns `item_id`, `pos`, `other_id`, `n_shared` and `similarity`. Ties are broken by the lowest id.
    """
    matrix = CoRatings(pairs)
    item_mapping = matrix.items
    neighbors = join_dimensions(
        matrix.closest_items(k),
        {
            "item_no": item_mapping,
            "other_no": item_mapping.toDF("other_no", "other_id"),
        },
    )
    return neighbors.select("item_id", "pos", "other_id", "n_shared", "similarity")


def recommend_from_neighbors(pairs: DataFrame, n_neighbors: int, k: int) -> DataFrame:
    """Recommend the top `k` unseen items for each user. `pairs` must be distinct and materialized.

    Each rated item contributes its `n_neighbors` nearest neighbors as candidates, scored by their summed similarities.
    """
    matrix = CoRatings(pairs)
    item_mapping = matrix.items
    by_item = matrix.closest_items(n_neighbors).groupBy("item_no")
    neighbors = by_item.agg(
        F.expr("collect_list(struct(int(other_no) as other_no, similarity)) as offers")
    )
    neighbors = materialize(
        neighbors.select("item_no", "offers.other_no", "offers.similarity")
    )

    # Partition by user; highly active users are also split by item to avoid skew.
    n_partitions = partition_count_for_work(
        pairs.sparkSession, n_neighbors * matrix.n_pairs, CANDIDATES_PER_TASK
    )
    partition_id = hash_partition_id(
        n_partitions, "user_no", F.expr("if(is_active, item_no, null)")
    ).alias("piece")
    links = matrix.links.withColumn(
        "is_active", F.col("n_items") > baskets.ITEMS_PER_BASKET
    )
    links = links.select(partition_id, "user_no", "is_active", "item_no")
    replicated_neighbors = join_dimensions(
        materialize(links.select("piece", "item_no").distinct()), {"item_no": neighbors}
    )
    cogrouped = by_piece(links, "piece", n_partitions).cogroup(
        by_piece(replicated_neighbors, "piece", n_partitions)
    )
    scores = materialize(
        cogrouped.applyInArrow(
            lambda task_links, task_neighbors: _sum_scores_in_batches(
                task_links, task_neighbors, k
            ),
            from_arrow_schema(_SCORES_SCHEMA),
        )
    )

    partial_scores = scores.where("pos = 0").groupBy("user_no", "item_no")
    total_scores = partial_scores.agg(
        F.sum("score").alias("score"), F.bool_or("is_seen").alias("is_seen")
    ).where("not is_seen")
    active_user_top_k = top_per_group(
        total_scores, ["user_no"], [score_desc("score"), "item_no"], k
    )
    recommendations = materialize(
        scores.where("pos > 0").unionByName(active_user_top_k)
    )
    return join_dimensions(
        recommendations, {"item_no": item_mapping, "user_no": matrix.users}
    ).select("user_id", "pos", "item_id", "score")


def predict_from_neighbors(train: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """Add `n_neighbors` and `prediction` to the `wanted` pairs whose item is in `train`. Both must hold distinct pairs.

    A prediction is the item's mean plus the similarity-weighted mean of the user's deviations from the
    item means on the `k` most similar other items that the user rated. Item co-occurrence counts are computed once,
    with map-side aggregation over each user's items, which suits a catalog that is small relative to the rating count.
    """
    by_item = train.groupBy("item_id").agg(
        F.count("*").alias("n_users"), F.avg("rating").alias("item_mean")
    )
    items = add_global_row_number(by_item, ["item_id"], "item_no")
    users = materialize(train.groupBy("user_id").agg(F.count("*").alias("n_items")))
    dimensions = {"item_id": items, "user_id": users}
    centered_ratings = materialize(
        join_dimensions(train, dimensions).selectExpr(
            "*", "rating - item_mean as deviation"
        )
    )

    def with_rated_items(df: DataFrame, *fields: str) -> DataFrame:
        exploded = beside_baskets(df, centered_ratings, "item_no", *fields).selectExpr(
            *df.columns, "explode(basket) as other"
        )
        pair_key = "shiftleft(least(item_no, other.item_no), 32) + greatest(item_no, other.item_no) as pair"
        return exploded.selectExpr("*", pair_key)

    cooccurrences = materialize(
        with_rated_items(centered_ratings)
        .where("item_no < other.item_no")
        .groupBy("pair")
        .count()
    )
    candidates = join_dimensions(
        with_rated_items(
            materialize(join_dimensions(wanted, dimensions)), "n_users", "deviation"
        ),
        {"pair": cooccurrences},
    )
    similarity = "count / (n_users + other.n_users - count) as similarity"
    candidates = candidates.selectExpr(
        "user_id", "item_no", "other.item_no as other_no", "other.deviation", similarity
    )
    neighbors = top_per_group(
        candidates, ["user_id", "item_no"], [F.desc("similarity"), "other_no"], k
    )
    adjustments = neighbors.groupBy("user_id", "item_no").agg(
        F.expr("int(count(*)) as n_neighbors"),
        F.expr("sum(similarity * deviation) / sum(similarity) as shift"),
    )
    joined = join_dimensions(wanted, {"item_id": items}).join(
        adjustments, ["user_id", "item_no"], "left"
    )
    filled = joined.fillna(0, ["n_neighbors", "shift"])
    return filled.selectExpr(
        *wanted.columns, "n_neighbors", "item_mean + shift as prediction"
    )


def _sum_scores_in_batches(links: pa.Table, neighbors: pa.Table, k: int) -> pa.Table:
    """Apply `_sum_candidate_scores` to a task's links in batches. Only highly active users may span batches."""
    if not neighbors.num_rows:
        return _SCORES_SCHEMA.empty_table()
    neighbors, user_no = neighbors.combine_chunks(), np.asarray(links["user_no"])
    neighbor_indices = arrays.lookup_indices(links["item_no"], neighbors["item_no"])
    is_active = np.asarray(links["is_active"])
    order = np.lexsort((links["item_no"], user_no))
    order = order[neighbor_indices[order] >= 0]
    split_points = np.union1d(
        arrays.run_starts(user_no[order]), np.flatnonzero(is_active[order])
    )
    batches = (
        neighbors.take(neighbor_indices[indices])
        .append_column("user_no", [user_no[indices]])
        .append_column("is_active", [is_active[indices]])
        for indices in np.split(
            order, split_points[arrays.run_starts(split_points // _LINKS_PER_BATCH)][1:]
        )
    )
    return pa.concat_tables(_sum_candidate_scores(batch, k) for batch in batches)


def _sum_candidate_scores(batch: pa.Table, k: int) -> pa.Table:
    """Return the top `k` unseen items for each regular user, and all partial scores for highly active users."""
    users, user_no = arrays.factorize_sorted(batch["user_no"])
    # Add each rated item to its user's candidates with zero similarity, which marks it as seen.
    row_indices = np.concatenate(
        [arrays.list_parent_indices(batch["other_no"]), np.arange(len(batch))]
    )
    item_no = np.concatenate(
        [arrays.flatten_lists(batch["other_no"]), batch["item_no"]]
    )
    similarity = np.concatenate(
        [arrays.flatten_lists(batch["similarity"]), np.zeros(len(batch))]
    )

    candidate_keys = user_no[row_indices] * (item_no.max() + 1) + item_no
    order = np.argsort(candidate_keys)
    starts = arrays.run_starts(candidate_keys[order])
    similarity = similarity[order]
    score = np.add.reduceat(similarity, starts)
    is_seen = np.minimum.reduceat(similarity, starts) == 0
    row_indices = row_indices[order[starts]]
    item_no = item_no[order[starts]]

    user_no = user_no[row_indices]
    is_active = np.asarray(batch["is_active"])[row_indices]
    unseen_indices = np.flatnonzero(~is_active & ~is_seen)
    top_k_indices = unseen_indices[
        arrays.top_k_per_group(
            user_no[unseen_indices],
            score[unseen_indices].round(TIE_DECIMALS),
            unseen_indices,
            k,
        )
    ]
    output_indices = np.concatenate([top_k_indices, np.flatnonzero(is_active)])
    columns = {
        "user_no": users.take(user_no[output_indices]),
        "pos": np.where(
            is_active[output_indices],
            0,
            1 + arrays.positions_in_runs(user_no[output_indices]),
        ).astype(np.int32),
        "item_no": item_no[output_indices],
        "score": score[output_indices],
        "is_seen": is_seen[output_indices],
    }
    return pa.table(columns)
