"""Train/test splits and their cold-start statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators.cleaning import parse_usable_ratings
from tastegrid.operators.evaluation import cold_start_counts
from tastegrid.operators.events import get_latest_events
from tastegrid.operators.splitting import (
    sample_duplicates,
    split_by_pair,
    split_by_recency,
    split_by_file_position,
)
from tastegrid.sources.tables import (
    FEED,
    HISTORY,
    SHOP_RATINGS,
    load,
    with_asin,
    with_product_id,
)
from tastegrid.sources.workspace import materialize


def split_by_pair_hash(
    spark: SparkSession, data_dir: str, train_share: float = 0.8
) -> DataFrame:
    """Assign each valid history row a train/test `side`, keeping all ratings of a user-item pair together."""
    return with_asin(
        split_by_pair(parse_usable_ratings(load(spark, data_dir, HISTORY)), train_share)
    )


def split_sample_except(
    spark: SparkSession, data_dir: str, train_share: float = 0.8
) -> DataFrame:
    """Count the copies of each distinct shop rating sampled for training; ratings with none form the test set."""
    sample_counts = sample_duplicates(load(spark, data_dir, SHOP_RATINGS), train_share)
    return with_product_id(sample_counts.withColumn("in_test", F.col("n_train") == 0))


def split_random(
    spark: SparkSession, data_dir: str, train_share: float = 0.9
) -> DataFrame:
    """Assign each shop rating a train/test `side` by row-level sampling."""
    return with_product_id(
        split_by_file_position(load(spark, data_dir, SHOP_RATINGS), train_share)
    )


def split_leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed's current ratings, holding out each user's latest to evaluate next-item prediction."""
    current_ratings = get_latest_events(
        parse_usable_ratings(load(spark, data_dir, FEED))
    ).drop("n_events")
    return with_asin(split_by_recency(materialize(current_ratings)))


def split_cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cold-start test rows in the history when training on 80, 90 or 100% of the user-item pairs."""
    return cold_start_counts(
        parse_usable_ratings(load(spark, data_dir, HISTORY)), [80, 90, 100]
    )
