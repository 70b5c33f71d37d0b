"""Queries that build, apply, audit and extend the marketplace's id mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.parsing import parse_rating
from tastegrid.operators.cleaning import parse_usable_ratings
from tastegrid.operators.indexing import apply_mappings, audit_mapping, build_mapping
from tastegrid.operators.sides import PAIR, Side, map_sides_concurrently, union_sides
from tastegrid.sources.mappings import StoredMapping, load_mappings
from tastegrid.sources.tables import FEED, HISTORY, load
from tastegrid.sources.versioned import SEED_VERSION
from tastegrid.sources.workspace import output_folder


def stable_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense indices to the history's users and items in id order, so that rebuilds are deterministic."""
    history = load(spark, data_dir, HISTORY)
    return union_sides(
        map_sides_concurrently(spark, lambda side: build_mapping(history, side))
    )


def ratings_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input: usable history rows with ids mapped to stored indices. Unmapped rows are dropped."""
    indexed = apply_mappings(
        parse_usable_ratings(load(spark, data_dir, HISTORY)),
        load_mappings(spark, data_dir),
    )
    return indexed.select("user_index", "item_index", "rating")


def ratings_indexed_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every history row, leaving nulls for unmapped ids and invalid ratings to show what training would drop."""
    parsed = load(spark, data_dir, HISTORY).withColumn(
        "rating", parse_rating(F.col("rating"))
    )
    indexed = apply_mappings(parsed, load_mappings(spark, data_dir), keep_unmapped=True)
    return indexed.select("user_index", "item_index", "rating")


def mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids missing from the stored mappings, with their affected row counts, and unused mapping entries."""
    history = load(spark, data_dir, HISTORY)
    mappings = load_mappings(spark, data_dir)
    return union_sides(
        {
            side: audit_mapping(history, mapping, side)
            for side, mapping in mappings.items()
        }
    )


def mapping_extend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new ids from the history and feed to copies of both mappings in `output`, preserving existing indices.

    Returns the full mappings; `is_new` flags the ids missing from the original mappings.
    """
    output_dir = output_folder(spark, output, "mapping_extend")
    mappings = load_mappings(spark, data_dir)
    rated_pairs = (
        load(spark, data_dir, HISTORY)
        .select(*PAIR)
        .unionByName(load(spark, data_dir, FEED).select(*PAIR))
    )

    def extend_mapping(side: Side) -> DataFrame:
        stored_mapping = StoredMapping(mappings[side], side, output_dir)
        stored_mapping.extend(rated_pairs)
        new_entries = stored_mapping.read(after=SEED_VERSION).withColumn(
            "is_new", F.lit(True)
        )
        return (
            mappings[side].withColumn("is_new", F.lit(False)).unionByName(new_entries)
        )

    return union_sides(map_sides_concurrently(spark, extend_mapping))
