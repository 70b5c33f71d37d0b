"""Deterministic sampling and train/test splits.

Sampling is based on a hash of each row's contents or storage location. `sample` and `randomSplit` depend on
row order instead, which can change after a shuffle or task retry and leak test rows into the training set.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.hashing import (
    PAIR_BUCKETS,
    SEED,
    pair_bucket,
    pair_bucket_is_below,
    row_hash,
    uniform,
)
from tastegrid.operators.ranking import Columns, add_global_row_number, top_per_group
from tastegrid.operators.sizing import shuffle_partitions
from tastegrid.sources.workspace import materialize_with_count, materialize_with_metrics

# Maximum number of rows, or copies of one row, that a task samples, explodes or selects in one chunk.
ROWS_PER_RUN = 1 << 16


def is_train() -> Column:
    """Return a predicate that matches the training rows of a split."""
    return F.expr("side = 'train'")


def train_bucket_threshold(train_fraction: float) -> int:
    """Return the exclusive upper bound on `pair_bucket` for training pairs."""
    return math.ceil(train_fraction * PAIR_BUCKETS)


def split_by_pair(
    ratings: DataFrame, train_fraction: float = 0.8, seed: int = SEED
) -> DataFrame:
    """Add `side` without a shuffle, keeping all ratings of a user-item pair in the same split."""
    return ratings.withColumn(
        "side",
        _split_label(
            pair_bucket_is_below(train_bucket_threshold(train_fraction), seed)
        ),
    )


def assign_folds(ratings: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based `fold`, keeping all ratings of a user-item pair in the same fold."""
    return ratings.withColumn(
        "fold", F.floor(pair_bucket(seed) * n_folds / PAIR_BUCKETS).cast("int")
    )


def split_by_file_position(
    df: DataFrame, train_fraction: float, seed: int = SEED
) -> DataFrame:
    """Add `side` by hashing file position and row contents, without a shuffle. `df` must be a direct Parquet read."""
    uniform_sql = uniform(
        "_metadata.file_name", "_metadata.row_index", row_hash(df.columns, seed)
    )
    return df.withColumn("side", _split_label(F.expr(uniform_sql) < train_fraction))


def split_disjoint(df: DataFrame, train_fraction: float, seed: int = SEED) -> DataFrame:
    """Add `side`, sampling each row independently. The result does not depend on the storage layout."""
    return with_split_side(
        repeat_rows(sample_duplicates(df, train_fraction, seed), "n_copies")
    ).select(*df.columns, "side")


def split_sample_and_rest(
    df: DataFrame, train_fraction: float, seed: int = SEED
) -> DataFrame:
    """Add `side`, using a sample as the training set and the distinct rows absent from it as the test set."""
    sampled = sample_duplicates(df, train_fraction, seed).selectExpr(
        "*", "greatest(n_train, 1) as n_kept"
    )
    return with_split_side(repeat_rows(sampled, "n_kept")).select(*df.columns, "side")


def split_by_recency(pairs: DataFrame) -> DataFrame:
    """Add `side`, holding out each user's most recent pair for testing unless it is their only one.

    `pairs` is the materialized output of `get_latest_events`.
    """
    latest_two = top_per_group(
        pairs, ["user_id"], [F.desc("event_time"), F.desc("event_id")], 2
    )
    latest = latest_two.groupBy("user_id").agg(
        F.expr("min_by(event_id, pos) as event_id"), F.expr("count(*) = 2 as tests")
    )
    joined = pairs.join(latest.drop("user_id"), "event_id", "left")
    return joined.select(
        *pairs.columns, _split_label(F.expr("tests is not true")).alias("side")
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in `n_copies`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))


def sample_duplicates(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample each copy of a row with probability `fraction`; return the distinct rows with `n_copies` and `n_train`.

    Sampling depends on the row's contents and the copy number. Heavily duplicated rows are sampled across many tasks.
    """
    keyed = count_duplicates(df).withColumn("_key", F.expr(row_hash(df.columns, seed)))
    is_sampled = f"copy_no -> {uniform('_key', 'copy_no')} < {fraction}D"
    n_sampled = F.expr(
        f"bigint(size(filter({_copy_numbers_sql('n_copies')}, {is_sampled})))"
    )
    fits_one_chunk = F.col("n_copies") <= ROWS_PER_RUN
    single_chunk = (
        keyed.filter(fits_one_chunk)
        .selectExpr("*", "1L as _first")
        .select(*keyed.columns, n_sampled.alias("n_train"))
    )
    multi_chunk = (
        _distribute_repeat_chunks(keyed.filter(~fits_one_chunk), "n_copies")
        .groupBy(*keyed.columns)
        .agg(F.sum(n_sampled))
    )
    return single_chunk.union(multi_chunk).drop("_key")


def sample_by_position(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample like `sample_duplicates`, but with no shuffle or aggregation. Duplicates must differ in `place`."""
    is_sampled = f"{uniform(row_hash(df.columns, seed))} < {fraction}D"
    return df.selectExpr(
        "*", "1L as n_copies", f"bigint({is_sampled}) as n_train"
    ).drop("place")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the positive count in `count_col`, adding a one-based `copy_no`.

    The input is materialized first, so the result is cheap to reread. Large counts are split across many tasks.
    """
    materialized, metrics = materialize_with_metrics(df, most=F.max(count_col))
    return repeat_materialized_rows(materialized, count_col, metrics["most"] or 0)


def repeat_materialized_rows(
    df: DataFrame, count_col: str, max_count: int
) -> DataFrame:
    """Repeat rows like `repeat_rows`, for materialized input whose counts do not exceed `max_count`."""
    chunks = df.filter(f"{count_col} <= {ROWS_PER_RUN}").selectExpr("*", "1L as _first")
    if max_count > ROWS_PER_RUN:
        chunks = chunks.unionByName(
            _distribute_repeat_chunks(
                df.filter(f"{count_col} > {ROWS_PER_RUN}"), count_col
            )
        )
    return chunks.selectExpr(
        "*", f"explode({_copy_numbers_sql(count_col)}) as copy_no"
    ).drop("_first")


def with_split_side(copies: DataFrame) -> DataFrame:
    """Add `side` to repeated rows, assigning the first `n_train` copies of each to the training set."""
    return copies.withColumn("side", _split_label(F.expr("copy_no <= n_train")))


def _distribute_repeat_chunks(df: DataFrame, count_col: str) -> DataFrame:
    """Explode each row into one row per chunk of copies, starting at copy number `_first`, and repartition."""
    chunks = df.selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {ROWS_PER_RUN})) as _first"
    )
    return chunks.repartition(shuffle_partitions(df.sparkSession), *chunks.columns)


def _copy_numbers_sql(count_col: str) -> str:
    return f"sequence(_first, least(_first + {ROWS_PER_RUN - 1}, {count_col}))"


def take_lowest_hash_rows(
    df: DataFrame, n_rows: int, hash_col: Column, tiebreakers: Columns
) -> DataFrame:
    """Return the `n_rows` rows with the lowest `hash_col` (between 0 and 1), or all rows if there are fewer.

    Only rows below a hash threshold are sorted; the threshold is raised until there are enough candidates.
    """
    threshold = (1.25 * n_rows + 100) / max(df.count(), 1)
    while True:
        candidates, n_candidates = materialize_with_count(
            df.filter(hash_col < threshold)
        )
        if n_candidates >= n_rows or threshold >= 1:
            break
        threshold *= 4
    if n_rows <= ROWS_PER_RUN:
        return candidates.orderBy(hash_col, *tiebreakers).limit(n_rows)
    # Avoid `limit`, which would move all these rows to a single partition.
    ranked = add_global_row_number(
        count_duplicates(candidates),
        [hash_col, *tiebreakers],
        "place",
        total_of="n_copies",
    )
    selected = ranked.selectExpr(
        "*", f"least(n_copies, {n_rows} - running_total + n_copies) as n_taken"
    )
    return repeat_rows(selected.filter("n_taken > 0"), "n_taken").select(*df.columns)


def sample_exactly(df: DataFrame, n_rows: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `n_rows` rows, or all rows if there are fewer. Smaller samples are subsets of larger ones."""
    return take_lowest_hash_rows(
        df, n_rows, F.expr(uniform(row_hash(df.columns, seed))), df.columns
    )


def _split_label(train_condition: Column) -> Column:
    return F.when(train_condition, "train").otherwise("test")
