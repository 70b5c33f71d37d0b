"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source weighting.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output of the
previous stage. All stages except the last preserve the input columns. See each operator's docstring for how it handles
nulls, empty and long texts, duplicate rows, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm import decontamination, language_id, line_dedup, mixing, near_dedup
from tastegrid.llm.queries import SOURCE_WEIGHTS, read_table
from tastegrid.sources.commits import CommitStore
from tastegrid.sources.workspace import scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, have no letters, or do not confidently match any language in the `lang` column."""
    return language_id.filter_by_language_score(
        docs, language_id.fit(docs), min_score=0.5
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop long lines found in at least five documents and update `n_chars`. Preserves all rows and null texts."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("original"))
    cleaned = line_dedup.drop_repeated_lines(packed, min_length=40, min_documents=5)
    text = F.when(F.isnotnull("text"), F.col("kept_text"))
    updated = (
        F.col("original")
        .withField("text", text)
        .withField("n_chars", F.length(text).cast("bigint"))
    )
    return cleaned.select(updated.alias("updated")).select("updated.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80% of their five-word shingles keep the smallest id, once. Texts without words stay."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilaritySettings(shingle_words=5, min_percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the selected documents with `size`, `source_size`, `target` and `taken` (words, including repeats)."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), share=1.0, max_repeats=3
    ).filter("taken > 0")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on `documents`, checkpointing each to Parquet, and return the final result.

    An interrupted run resumes after its last completed stage when restarted with the same `output`.
    """
    checkpoints = CommitStore(spark, output or scratch_path(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            commit = checkpoints.once(
                name, lambda folder: stage(spark, docs, sf_dir).write.parquet(folder)
            )
        docs = spark.read.parquet(commit.folder)
    return docs
