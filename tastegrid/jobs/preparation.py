"""Jobs that prepare data for training. The marketplace rating history is Parquet or headerless CSV."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.parsing import parse_rating
from tastegrid.jobs.reporting import JobResult, Stopwatch, finish
from tastegrid.operators.column_types import describe_columns, cast_columns
from tastegrid.operators.indexing import apply_mappings, build_mapping
from tastegrid.operators.profiling import item_averages
from tastegrid.operators.sides import ITEM, map_sides_concurrently
from tastegrid.operators.splitting import sample_exactly
from tastegrid.sources import csv_files, tables

SUBSET_ROWS = 3000


def export_subset(
    spark: SparkSession,
    history: str,
    output: str,
    n_rows: int = SUBSET_ROWS,
    csv_options: Mapping[str, str] | None = None,
) -> JobResult:
    """Export a sample of the raw rating history, including invalid rows.

    Writes headerless CSV to `<output>/cleaned_ratings_<n_rows>`, overwriting any previous output,
    and returns the rows read back from that path.
    """
    stopwatch = Stopwatch()
    subset = sample_exactly(
        tables.read(spark, history, tables.HISTORY, csv_options, lazily=True), n_rows
    )
    name = f"{tables.HISTORY.name}_{n_rows}"
    written_df = csv_files.write_headerless(tables.with_asin(subset), output, name)
    return finish(
        "subset",
        written_df,
        {"written_to": f"{output}/{name}", "seconds": stopwatch.seconds},
    )


def build_id_mappings(
    spark: SparkSession,
    history: str,
    output: str,
    csv_options: Mapping[str, str] | None = None,
) -> JobResult:
    """Assign integer indexes to all users and items, write both mappings, and encode the history with them.

    Writes headerless CSV to `<output>/user_mapping` and `<output>/item_mapping`, overwriting any previous
    output. Returns every history row with the indexes read back from those paths, its parsed rating
    and its item's average rating.
    """
    stopwatch = Stopwatch()
    raw_df = tables.read(spark, history, tables.HISTORY, csv_options)
    mappings = map_sides_concurrently(
        spark,
        lambda side: csv_files.write_headerless(
            build_mapping(raw_df, side), output, f"{side.kind}_mapping"
        ),
    )
    averages = item_averages(raw_df).select(
        "item_id", F.col("avg_rating").alias("item_avg_rating")
    )
    mappings[ITEM] = mappings[ITEM].join(averages, "item_id")
    indexed = apply_mappings(
        raw_df.withColumn("rating", parse_rating(F.col("rating"))),
        mappings,
        keep_unmapped=True,
    )
    result_df = tables.with_asin(indexed).select(
        "user_id", "asin", "user_index", "item_index", "rating", "item_avg_rating"
    )
    return finish(
        "id mappings", result_df, {"written_to": output, "seconds": stopwatch.seconds}
    )


def load_csv(
    spark: SparkSession, source: str, csv_options: Mapping[str, str] | None = None
) -> JobResult:
    """Load a CSV file or directory with a header, inferring the narrowest type that fits each column.

    String ids remain strings. The report profiles each column, including counts of empty and non-numeric values.
    """
    stopwatch = Stopwatch()
    raw_df = csv_files.read_as_text(spark, source, **(csv_options or {}))
    column_profiles = [row.asDict() for row in describe_columns(raw_df).collect()]
    typed_df = cast_columns(
        raw_df, [profile["inferred_type"] for profile in column_profiles]
    )
    return finish(
        "CSV load", typed_df, {"columns": column_profiles, "seconds": stopwatch.seconds}
    )
