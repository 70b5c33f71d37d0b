"""Remove boilerplate by deduplicating long lines shared by many documents. Uses only built-in DataFrame functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.rows import (
    ROW_KEY,
    join_results,
    select_with_row_key,
    with_struct_fields,
)
from tastegrid.llm.words import WHITESPACE
from tastegrid.operators.joins import join_dimensions
from tastegrid.sources.workspace import materialize


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Add `kept_text`, `n_lines` (before deduplication) and `dropped_lines` (0-based positions) to every row.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at
    least `min_length` code points that occurs in `min_documents` or more documents is dropped from all but the one
    with the largest id, which keeps every occurrence. Counting shuffles 128-bit digests instead of the lines.

    A null or empty text counts as one empty line. Rows with the same id count as one document, and a null id sorts
    lowest. A document may lose all its lines. Other columns pass through; empty input returns no rows.
    """
    lines = materialize(_hash_long_lines(docs, min_length))
    doc_digests_df = lines.select("digest", "doc_id").distinct()
    doc_counts_df = doc_digests_df.groupBy("digest").agg(
        F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )
    frequent_df = materialize(
        doc_counts_df.filter(F.col("n_documents") >= min_documents).select(
            "digest", "keeper"
        )
    )

    duplicates_df = join_dimensions(lines, {"digest": frequent_df}).filter(
        "not doc_id <=> keeper"
    )
    dropped_lines_df = duplicates_df.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("position")).alias("dropped_lines")
    )
    annotated_df = join_results(docs, dropped_lines_df).withColumn(
        "dropped_lines", F.coalesce("dropped_lines", F.array())
    )
    # The one-element array binds the split text to a lambda variable, so that it is not split again for every kept line.
    return with_struct_fields(
        annotated_df, F.transform(F.array(_split_lines()), _join_kept_lines)[0]
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _hash_long_lines(docs: DataFrame, min_length: int) -> DataFrame:
    exploded_df = select_with_row_key(docs, "doc_id").select(
        *ROW_KEY, "doc_id", F.posexplode(_split_lines()).alias("position", "line")
    )
    long_lines_df = exploded_df.withColumn(
        "line", F.btrim("line", F.lit(WHITESPACE))
    ).filter(F.length("line") >= min_length)
    # `lower` is much faster than `translate`, but the two are equivalent only for ASCII input.
    normalized_line = F.when(
        F.length("line") == F.octet_length("line"), F.lower("line")
    ).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    return long_lines_df.select(
        *ROW_KEY, "doc_id", "position", F.unhex(F.md5(normalized_line)).alias("digest")
    )


def _join_kept_lines(lines: Column) -> Column:
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped_lines")
    )
    return F.struct(
        F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        ).alias("kept_text"),
        F.size(lines).cast("bigint").alias("n_lines"),
    )
