"""Validate, filter and deduplicate raw ratings for modeling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.parsing import is_numeric_rating, parse_rating
from tastegrid.operators.sides import PAIR

MIN_STARS = 1
MAX_STARS = 5
MIN_LIKED_STARS = 4


def has_both_ids() -> Column:
    """Check that `user_id` and `item_id` are not null. Any string is a valid id, including the empty string."""
    return F.expr("user_id is not null and item_id is not null")


def parse_usable_ratings(raw_df: DataFrame) -> DataFrame:
    """Keep rows with both ids and a numeric rating string, and cast `rating` to double."""
    text = F.col("rating")
    return raw_df.filter(has_both_ids() & is_numeric_rating(text)).withColumn(
        "rating", text.try_cast("double")
    )


def is_complete() -> Column:
    """Check that a row of an already typed DataFrame has both ids and a finite rating."""
    return has_both_ids() & F.expr(
        "rating is not null and abs(double(rating)) < double('inf')"
    )


def filter_complete_ratings(typed_df: DataFrame) -> DataFrame:
    """Keep the rows of an already typed DataFrame that have both ids and a finite rating."""
    return typed_df.filter(is_complete())


def validate(raw_df: DataFrame) -> DataFrame:
    """Return all rows with the raw `rating_text`, the parsed `rating` (or null), a `status` and an `off_scale` flag."""
    typed_df = raw_df.withColumnRenamed("rating", "rating_text").withColumn(
        "rating", parse_rating(F.col("rating_text"))
    )
    status = (
        F.when(F.isnull("user_id"), "missing_user")
        .when(F.isnull("item_id"), "missing_item")
        .when(F.isnull("rating_text") | (F.trim("rating_text") == ""), "missing_rating")
        .when(F.isnull("rating"), "bad_rating")
        .otherwise("ok")
    )
    is_out_of_range = F.coalesce(
        ~F.col("rating").between(MIN_STARS, MAX_STARS), F.lit(False)
    )
    return typed_df.withColumns({"status": status, "off_scale": is_out_of_range})


def count_by_status(df: DataFrame) -> dict[str, int]:
    """Return the row count per `status`, which has few enough values to collect."""
    return dict(sorted(df.groupBy("status").count().collect()))


def distinct_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs regardless of rating value, i.e. the items each user has seen."""
    return ratings.filter(has_both_ids()).select(*PAIR).distinct()


def filter_likes(ratings: DataFrame) -> DataFrame:
    """Return the user-item pairs rated at least `MIN_LIKED_STARS`, including duplicates."""
    return ratings.filter(has_both_ids() & (F.col("rating") >= MIN_LIKED_STARS)).select(
        *PAIR
    )


def mean_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Aggregate to one row per pair with the mean `rating`, `n_ratings` and a `conflicting` flag."""
    return ratings.groupBy(*PAIR).agg(
        F.avg("rating").alias("rating"),
        F.count("*").alias("n_ratings"),
        (F.min("rating") != F.max("rating")).alias("conflicting"),
    )
