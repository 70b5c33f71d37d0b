"""Serve predictions and recommendations from a saved model (the shop's, unless noted) without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators import recommend, similarity
from tastegrid.operators.cleaning import filter_likes, distinct_rated_pairs
from tastegrid.operators.indexing import apply_mappings
from tastegrid.operators.joins import join_dimensions, truly_sized
from tastegrid.operators.model import FactorModel
from tastegrid.operators.profiling import audience_sizes
from tastegrid.operators.ranking import add_global_row_number
from tastegrid.operators.recommend import DEFAULT_TOP_K
from tastegrid.operators.scoring import TopK
from tastegrid.operators.search import flatten_matches, top_matches
from tastegrid.operators.segments import segment_users
from tastegrid.operators.sides import ITEM, PAIR, USER
from tastegrid.sources import csv_files
from tastegrid.sources.mappings import load_mappings
from tastegrid.sources.models import load_saved_model, infer_rank
from tastegrid.sources.tables import (
    HISTORY,
    MARKET_ITEM_FACTORS,
    MARKET_USER_FACTORS,
    PRODUCT_FACTORS,
    PRODUCTS,
    SHOP_RATINGS,
    USER_FACTORS,
    load,
    with_asin,
    with_product_id,
)
from tastegrid.sources.workspace import materialize, output_folder


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted ratings for rows whose user and product are both in the model."""
    return with_product_id(
        load_saved_model(spark, data_dir).predict(load(spark, data_dir, SHOP_RATINGS))
    )


def top_products_nested(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return one row per user with an array of their top-k products, including already rated ones."""
    nested_recs = recommend.top_items_nested(load_saved_model(spark, data_dir), k)
    return nested_recs.select(
        "user_id",
        F.col("recommendations").cast("array<struct<product_id:bigint,score:double>>"),
    )


def top_products_flat(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top-k products as rows, including already rated ones and dropping non-positive scores."""
    return with_product_id(
        recommend.filter_positive_scores(
            recommend.top_items(load_saved_model(spark, data_dir), k)
        )
    )


def approx_top_products(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's approximate top-k products, stopping early once no product could score over 5% higher."""
    return with_product_id(
        recommend.approx_top_items(load_saved_model(spark, data_dir), k)
    )


def named_recommendations_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Export each user's top products and their names to `<output>/recommendations` as sorted CSV with a header.

    Returns the rows read back from the export. Disable `single_file` if the export is too large for one writer.
    """
    recs = recommend.filter_positive_scores(
        recommend.top_items(load_saved_model(spark, data_dir))
    )
    named_recs = materialize(
        with_product_id(
            recommend.with_product_names(recs, load(spark, data_dir, PRODUCTS))
        )
    )
    export_rows = named_recs.select("user_id", "product_id", "score", "product_name")
    numbered_rows = add_global_row_number(
        export_rows, [F.desc("user_id"), F.desc("score"), "product_id"], "row_no"
    )
    output_dir = output_folder(spark, output, "named_recommendations_export")
    return csv_files.write_headed(
        numbered_rows, output_dir, "recommendations", "row_no", single_file
    )


def top_then_drop_seen(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Select each user's top-k products, then drop already rated ones, which may leave fewer than `k` or none."""
    recs = recommend.top_items(load_saved_model(spark, data_dir), k)
    return with_product_id(
        recommend.drop_seen(recs, load(spark, data_dir, SHOP_RATINGS), k)
    )


def top_unseen_products(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top-k unrated products; already rated products do not count toward `k`."""
    model = load_saved_model(spark, data_dir)
    ratings = load(spark, data_dir, SHOP_RATINGS)
    return with_product_id(recommend.top_items(model, k, seen=ratings))


def marketplace_top_unseen_items(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's exact top-k unrated items from the saved marketplace model, breaking ties by lowest index."""
    mappings = load_mappings(spark, data_dir)
    saved_factors = {
        USER: load(spark, data_dir, MARKET_USER_FACTORS),
        ITEM: load(spark, data_dir, MARKET_ITEM_FACTORS),
    }
    mapped_factors = {
        side: df.join(mappings[side], side.index, "left_semi")
        for side, df in saved_factors.items()
    }
    model_factors = (
        df.toDF(side.id, "features") for side, df in mapped_factors.items()
    )
    model = FactorModel(
        *map(truly_sized, model_factors), infer_rank(*saved_factors.values())
    )
    seen = truly_sized(
        apply_mappings(load(spark, data_dir, HISTORY), mappings).select(
            "user_index", "item_index"
        )
    )
    recs = recommend.top_items(model, k, seen.toDF(*PAIR)).toDF(
        "user_index", "pos", "item_index", "score"
    )
    recs_with_ids = join_dimensions(
        materialize(recs), {side.index: mapping for side, mapping in mappings.items()}
    )
    return with_asin(recs_with_ids.select("user_id", "pos", "item_id", "score"))


def recommendations_with_fallback(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend unseen products from the `model`, falling back to the most `popular` ones for cold-start users."""
    model = load_saved_model(spark, data_dir)
    ratings = load(spark, data_dir, SHOP_RATINGS)
    cold_start_ratings = materialize(
        join_dimensions(
            ratings, {"user_id": model.users.select("user_id")}, "left_anti"
        )
    )
    popularity = audience_sizes(distinct_rated_pairs(ratings))
    popular_recs = recommend.top_unseen_candidates(
        cold_start_ratings, popularity, [F.desc("n_users"), "item_id"], k
    )
    model_recs = recommend.top_items(model, k, seen=ratings).withColumn(
        "source", F.lit("model")
    )
    all_recs = model_recs.unionByName(
        popular_recs.withColumn("source", F.lit("popular")), allowMissingColumns=True
    )
    return with_product_id(
        all_recs.select("user_id", "pos", "item_id", "source", "score")
    )


def recommendation_reasons(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Explain each unseen recommendation with the user's most similar liked product ("because you liked ...")."""
    model = load_saved_model(spark, data_dir)
    ratings = load(spark, data_dir, SHOP_RATINGS)
    recs = materialize(recommend.top_items(model, k, seen=ratings).drop("score"))
    recs_with_reasons = recommend.with_reasons(recs, model, filter_likes(ratings))
    return with_product_id(recs_with_reasons).withColumnRenamed(
        "because_item_id", "because_product_id"
    )


def product_audiences(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return each product's top-k users by predicted score, excluding users who have already rated it."""
    model = load_saved_model(spark, data_dir)
    ratings = load(spark, data_dir, SHOP_RATINGS)
    return with_product_id(recommend.top_users(model, k, seen=ratings))


def similar_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find each product's nearest neighbors by cosine similarity, for similar-item recommendations."""
    product_factors = load(spark, data_dir, PRODUCT_FACTORS)
    neighbors = similarity.nearest_neighbors(
        product_factors, infer_rank(product_factors), k
    )
    return flatten_matches(neighbors, "product_id", "similar_product_id", "similarity")


def approx_similar_users(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each user's approximate nearest neighbors by cosine similarity, avoiding an all-pairs comparison."""
    user_factors = load(spark, data_dir, USER_FACTORS)
    neighbors = similarity.approx_nearest_neighbors(
        user_factors, infer_rank(user_factors), k
    )
    return flatten_matches(neighbors, "user_id", "similar_user_id", "similarity")


def user_taste_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 8
) -> DataFrame:
    """Cluster users and return each user's segment, distance to its centroid and the centroid's top product."""
    model = load_saved_model(spark, data_dir)
    segmentation = segment_users(model.users, model.rank, n_segments)
    matches = top_matches(segmentation.centers, model.items, TopK(1, model.rank))
    top_products = materialize(
        matches.select("query", F.get("matches", 0)["id"]).toDF(
            "segment_no", "top_product_id"
        )
    )
    members = join_dimensions(segmentation.members, {"segment_no": top_products})
    return members.select("user_id", "segment_no", "distance", "top_product_id")
