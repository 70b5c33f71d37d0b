"""Generate recommendations from a factor model or a global item ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.vectors import dot, norm
from tastegrid.operators.joins import join_dimensions, truly_sized
from tastegrid.operators.model import FactorModel
from tastegrid.operators.ranking import (
    Columns,
    score_desc,
    add_global_row_number,
    top_per_group,
)
from tastegrid.operators.scoring import TopK
from tastegrid.operators.search import flatten_matches, top_matches
from tastegrid.operators.sides import ITEM, PAIR, USER, Side
from tastegrid.sources.workspace import materialize

DEFAULT_TOP_K = 3
SEARCH_TOLERANCE = 0.05


def top_items(
    model: FactorModel,
    k: int = DEFAULT_TOP_K,
    seen: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return each user's top `k` items as `user_id`, `pos`, `item_id`, `score`; ties go to the smaller item id.

    Pairs in `seen` are excluded during the search, so they do not use up any of a user's `k` results.
    If `decimals` is set, scores that round to the same value are tied.
    """
    return flatten_matches(
        _top_matches_for_side(model, USER, k, seen, decimals), "user_id", "item_id"
    )


def top_items_nested(
    model: FactorModel,
    k: int = DEFAULT_TOP_K,
    seen: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return `top_items` as one row per user, with a `recommendations` array of (`item_id`, `score`), best first."""
    id_type = model.items.schema["item_id"].dataType.simpleString()
    recs_col = F.col("matches").cast(f"array<struct<item_id:{id_type},score:double>>")
    return (
        _top_matches_for_side(model, USER, k, seen, decimals)
        .select("query", recs_col)
        .toDF("user_id", "recommendations")
    )


def top_users(model: FactorModel, k: int, seen: DataFrame | None = None) -> DataFrame:
    """Return each item's top `k` users, excluding pairs in `seen`."""
    return flatten_matches(
        _top_matches_for_side(model, ITEM, k, seen, None), "item_id", "user_id"
    )


def _top_matches_for_side(
    model: FactorModel, side: Side, k: int, seen: DataFrame | None, decimals: int | None
) -> DataFrame:
    queries, catalog = (
        model.factors[s].select(s.id, "features") for s in (side, side.other)
    )
    excluded = None if seen is None else seen.select(side.id, side.other.id)
    return top_matches(queries, catalog, TopK(k, model.rank, decimals), excluded)


def approx_top_items(
    model: FactorModel, k: int = DEFAULT_TOP_K, slack: float = SEARCH_TOLERANCE
) -> DataFrame:
    """Approximate `top_items` at lower cost: an omitted item exceeds the k-th score by at most the fraction `slack`.

    Items are scanned by descending norm. Few align exactly with a user's vector, so true matches are rarely missed.
    """
    users, items = (
        model.factors[side].select(side.id, "features") for side in (USER, ITEM)
    )
    return flatten_matches(
        top_matches(users, items, TopK(k, model.rank, slack=slack)),
        "user_id",
        "item_id",
    )


def filter_positive_scores(recs: DataFrame) -> DataFrame:
    """Keep only recommendations with a positive score."""
    return recs.filter("score > 0")


def drop_seen(recs: DataFrame, seen: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Remove seen pairs without backfilling; `pos` is renumbered and `model_pos` keeps the original position.

    Few distinct items are recommended, so most seen pairs are filtered out before the shuffle.
    """
    model_recs = materialize(recs.withColumnRenamed("pos", "model_pos"))
    relevant = join_dimensions(
        seen.select(*PAIR),
        {"item_id": truly_sized(model_recs.select("item_id").distinct())},
        "left_semi",
    )
    unseen = model_recs.join(relevant.distinct(), PAIR, "left_anti")
    renumbered = top_per_group(unseen, ["user_id"], ["model_pos"], k)
    return renumbered.select("user_id", "pos", "item_id", "score", "model_pos")


def with_product_names(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each item's minimum `product_name`. Missing or duplicate catalog entries never drop or duplicate rows."""
    names = catalog.groupBy("item_id").agg(F.min("product_name").alias("product_name"))
    return join_dimensions(recs, {"item_id": truly_sized(names)}, "left")


def top_unseen_candidates(
    ratings: DataFrame, candidates: DataFrame, order_by: Columns, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` unseen candidates for each user in `ratings`, using a single global ranking.

    Avoids a cross join of users and candidates: a run of unseen positions starts either at the top of the ranking
    or right after a seen position, and a user with n ratings needs no position beyond n + k.
    """
    ranked = add_global_row_number(candidates, order_by, "place")
    user_counts = materialize(
        ratings.filter("user_id is not null").groupBy("user_id").count()
    )
    joined = join_dimensions(
        ratings.select(*PAIR),
        {"item_id": ranked.select("item_id", "place"), "user_id": user_counts},
    )
    seen = joined.filter(f"place <= count + {k}").select("user_id", "place")
    range_starts = seen.unionByName(user_counts.selectExpr("user_id", "0L as place"))
    positions = range_starts.selectExpr(
        "user_id", f"posexplode(sequence(place, place + {k})) as (gap, place)"
    )
    unseen = (
        positions.groupBy("user_id", "place")
        .agg(F.min("gap").alias("gap"))
        .filter("gap > 0")
    )
    top_unseen = materialize(top_per_group(unseen, ["user_id"], ["place"], k))
    return join_dimensions(top_unseen, {"place": ranked}).select(
        "user_id", "pos", *candidates.columns
    )


def with_reasons(recs: DataFrame, model: FactorModel, liked: DataFrame) -> DataFrame:
    """Add the most similar liked item (`because_item_id`) and its cosine `similarity` to materialized `recs`."""
    vectors = model.items.select(
        "item_id", "features", norm("features", model.rank).alias("length")
    )
    vectors = vectors.filter("length > 0")
    recs_by_user = join_dimensions(recs, {"item_id": vectors}).groupBy("user_id")
    rec_vectors = materialize(
        recs_by_user.agg(
            F.expr("collect_list(struct(pos, features, length)) as offers")
        )
    )
    pairs = join_dimensions(
        liked, {"item_id": vectors, "user_id": rec_vectors}
    ).withColumn("offer", F.explode("offers"))
    similarity = dot("features", "offer.features", model.rank) / F.expr(
        "length * offer.length"
    )
    scored = pairs.select(
        "user_id", "offer.pos", "item_id", similarity.alias("similarity")
    )
    closest = top_per_group(
        scored,
        ["user_id", "pos"],
        [score_desc("similarity"), "item_id"],
        1,
        position="place",
    )
    reasons = closest.selectExpr(
        "user_id", "pos", "item_id as because_item_id", "similarity"
    )
    return recs.join(reasons, ["user_id", "pos"], "left")


def diff_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the user-item pairs that were `added`, `removed` or `moved` between two sets of recommendations."""
    positions = old.selectExpr(*PAIR, "pos as old_pos").join(
        new.selectExpr(*PAIR, "pos as new_pos"), PAIR, "full"
    )
    change_type = (
        F.when(F.isnull("old_pos"), "added")
        .when(F.isnull("new_pos"), "removed")
        .otherwise("moved")
    )
    changed = positions.filter("old_pos is distinct from new_pos")
    return changed.select(*PAIR, change_type.alias("change_type"), "old_pos", "new_pos")
