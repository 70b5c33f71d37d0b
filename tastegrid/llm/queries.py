"""Queries that run each corpus operator on a full table in a data directory, returning rewritten texts as digests."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    sanitising,
    secret_scan,
    spans,
    substring_dedup,
)
from tastegrid.llm.vector_search import VectorIndex

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings`, `benchmark` or `labels` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def equivalent_sql(query: str) -> str:
    """Load the DuckDB SQL that returns the same rows as the named query."""
    return (resources.files(__package__) / "sql" / f"{query}.sql").read_text(
        encoding="utf-8"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans per document: e-mail and IP addresses, card and phone numbers, and terms that reveal them."""
    sanitised = sanitising.sanitise(read_table(spark, data_dir, "documents"))
    return _build_span_report(sanitised, F.col("spans"), sanitising.PATTERN_KINDS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest cosine neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped per document: lines of 40+ characters found in at least five documents."""
    cleaned = line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents"), min_length=40, min_documents=5
    )
    n_dropped = F.size("dropped_lines").cast("bigint").alias("n_dropped")
    return cleaned.select(
        "doc_id", "n_lines", n_dropped, F.sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as part of 35-word sequences that occur more than once in the corpus."""
    cleaned = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, repeating each source at most three times."""
    weighting = mixing.round_robin_weights(SOURCE_WEIGHTS)
    mix_plan = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), weighting, share=1.0, max_repeats=3
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def leaked_secrets(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Report credential spans per document. Given the ledger of a previous run, scan only new texts."""
    scanned = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), ledger_path
    )
    return _build_span_report(
        scanned, F.col("secrets"), [rule.kind for rule in secret_scan.GENERIC_RULES]
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates at 80% Jaccard similarity of word bigrams and flag the document kept in each cluster."""
    similarity = near_dedup.SimilaritySettings(shingle_words=2, min_percent=80)
    marked = near_dedup.mark_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are `held_out` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, n_folds=5)
    )
    predictions = language_id.identify_language(
        docs, language_id.fit(docs.filter("not held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the words and items involved in matches of ten or more words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
        "bigint(coalesce(array_max(matches.length), 0)) as longest_match",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A quarter of them are `held_out` from training."""
    held_out = _in_fold(2, n_folds=4)
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = quality.score(
        docs, quality.fit(docs, labels.filter(~held_out)), threshold=0.7
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `n_folds` equals `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _build_span_report(
    docs: DataFrame, spans_col: Column, counted_kinds: list[str] | tuple[str, ...]
) -> DataFrame:
    counts = (
        F.size(spans.filter_by_kind(spans_col, [kind]))
        .cast("bigint")
        .alias(f"n_{kind}")
        for kind in counted_kinds
    )
    digest = F.sha2(
        spans.format_spans(spans.filter_by_kind(spans_col, counted_kinds)), 256
    )
    return docs.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        spans.format_spans(spans_col).alias("spans"),
    )
