"""Ingest ratings from uploaded files, the raw history and the event feed into typed tables."""

import logging
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.jobs.preparation import load_csv
from tastegrid.operators.cleaning import (
    count_by_status,
    mean_rating_per_pair,
    distinct_rated_pairs,
    parse_usable_ratings,
    validate,
)
from tastegrid.operators.events import (
    CURRENT_RATINGS_SCHEMA,
    compute_rating_upserts,
    build_current_ratings,
)
from tastegrid.operators.joins import prefilter_by_keys
from tastegrid.operators.sides import PAIR
from tastegrid.operators.uploads import infer_column_types, parse_lines
from tastegrid.session import map_concurrently
from tastegrid.sources import csv_files
from tastegrid.sources.commits import CommitStore
from tastegrid.sources.tables import (
    FEED,
    HISTORY,
    PRODUCTS,
    SHOP_RATINGS,
    UPLOADED_LINES,
    Table,
    load,
    with_asin,
)
from tastegrid.sources.versioned import SEED_VERSION, AppendTable, KeyedTable
from tastegrid.sources.workspace import materialize, output_folder, summary_table

logger = logging.getLogger(__name__)

# Column names in the header row of an uploaded file.
UPLOAD_HEADER = ("userId", "productId", "rating")
UPLOADED_SCHEMA = (
    "file_name string, line_no bigint, user_id bigint, product_id bigint, rating double"
)
BAD_LINES_SCHEMA = "file_name string, line_no bigint, status string, line_text string"
COLUMNS_SCHEMA = (
    "source string, column_no int, column_name string, inferred_type string, "
    "n_values bigint, n_empty bigint, n_text bigint"
)


def rating_files_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append valid uploaded lines to `<output>/ratings` and invalid ones, with raw text, to `<output>/quarantine`.

    Returns the validation status of every line. Lines already in the target table are skipped.
    """
    output_dir = output_folder(spark, output, "rating_files_ingest")
    parsed = materialize(parse_lines(load(spark, data_dir, UPLOADED_LINES)))
    statuses_by_table = {
        AppendTable(spark, f"{output_dir}/ratings", UPLOADED_SCHEMA): ["ok"],
        AppendTable(spark, f"{output_dir}/quarantine", BAD_LINES_SCHEMA): [
            "malformed",
            "incomplete",
        ],
    }

    def append_new_lines(table: AppendTable) -> None:
        lines = parsed.filter(F.col("status").isin(statuses_by_table[table]))
        line_keys = lines.select("file_name", "line_no")
        table.append(
            lines.join(
                prefilter_by_keys(table.read(), line_keys),
                line_keys.columns,
                "left_anti",
            )
        )

    map_concurrently(spark, append_new_lines, statuses_by_table)
    return parsed.drop("line_text")


def rating_files_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file to find columns that would not load as integers."""
    return infer_column_types(load(spark, data_dir, UPLOADED_LINES))


def ratings_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export shop ratings to `<output>/ratings_csv` in the upload format and read them back with their schema."""
    output_dir = output_folder(spark, output, "ratings_csv_export")
    ratings = load(spark, data_dir, SHOP_RATINGS)
    csv_files.write_headed(ratings.toDF(*UPLOAD_HEADER), output_dir, "ratings_csv")
    return csv_files.read_headed(
        spark, f"{output_dir}/ratings_csv", SHOP_RATINGS.schema
    )


def csv_type_inference(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ratings, catalog and history as CSV with headers, and report the inferred schema of each."""
    output_dir = output_folder(spark, output, "csv_type_inference")

    def export_and_profile(table: Table) -> list[dict]:
        csv_path = csv_files.export(
            spark.read.parquet(table.path_in(data_dir)),
            output_dir,
            table.name,
            header=True,
        )
        return [
            {"source": table.name, **column}
            for column in load_csv(spark, csv_path).report["columns"]
        ]

    column_profiles = map_concurrently(
        spark, export_and_profile, (SHOP_RATINGS, PRODUCTS, HISTORY)
    )
    return summary_table(spark, chain.from_iterable(column_profiles), COLUMNS_SCHEMA)


def ratings_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every history row with its parsed numeric rating and validation status.

    Writes the next version of `<output>/validated` in a single pass, with valid rows in partition `part=typed`
    and the rest in `part=quarantine`. Row counts per status are logged and saved in the commit metadata.
    """
    commit_store = CommitStore(
        spark, f"{output_folder(spark, output, 'ratings_validate')}/validated"
    )
    validated = with_asin(validate(load(spark, data_dir, HISTORY)))
    with_partition = validated.withColumn(
        "part", F.when(F.col("status") == "ok", "typed").otherwise("quarantine")
    )
    reader = spark.read.schema(with_partition.schema)

    def write_partitions(folder: str) -> dict:
        with_partition.write.partitionBy("part").parquet(folder)
        return count_by_status(reader.parquet(folder))

    commit = commit_store.once(commit_store.next_version(), write_partitions)
    logger.info("history rows per status: %s", commit.notes)
    return reader.parquet(commit.folder).drop("part")


def pair_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the history ratings per user-item pair so that repeat ratings carry no extra weight."""
    return with_asin(
        mean_rating_per_pair(parse_usable_ratings(load(spark, data_dir, HISTORY)))
    )


def seen_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-item pairs in the history, which must be excluded from unseen recommendations."""
    return with_asin(distinct_rated_pairs(load(spark, data_dir, HISTORY)))


def ratings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into `<output>/current_ratings`, seeded from the history with one row per user-item pair.

    Keeps the latest event per pair. Returns the table with each pair marked `kept`, `updated` or `inserted`.
    """
    table_path = f"{output_folder(spark, output, 'ratings_upsert')}/current_ratings"
    table = KeyedTable(spark, table_path, CURRENT_RATINGS_SCHEMA, PAIR)
    table.upsert(
        build_current_ratings(parse_usable_ratings(load(spark, data_dir, HISTORY))),
        SEED_VERSION,
    )
    table.upsert(
        compute_rating_upserts(
            table.read(), parse_usable_ratings(load(spark, data_dir, FEED))
        )
    )
    return with_asin(table.read().drop("event_time"))
