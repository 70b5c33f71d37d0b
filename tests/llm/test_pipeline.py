import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edge_case_rows,
    generate_text,
    create_df,
)

QUESTION = generate_text("question", 15)
FOOTER = generate_text("footer", 10)


def write_folder(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_applies_every_stage_and_resumes_from_checkpoints(spark, tmp_path, monkeypatch):
    rows = [(n, f"{generate_text(n, 80)}\n{FOOTER}", "en", "web") for n in range(10)]
    rows += [
        (20, "12 34 ?!", "en"),
        (21, generate_text(3, 82), "en"),
        (22, f"{generate_text(22, 40)} {QUESTION}", "en"),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows).select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    input_dir = write_folder(spark, tmp_path, docs)
    output_dir = f"{tmp_path}/output"
    mixed_rows = corpus_pipeline.run(spark, input_dir, output_dir).collect()

    remaining_ids = {row[0] for row in rows}
    dropped_ids_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{output_dir}/{name}-*")
        assert stage_df.dtypes == docs.dtypes
        rows_by_id = {row.doc_id: row for row in stage_df.collect()}
        remaining_ids, dropped_ids_by_stage[name] = set(
            rows_by_id
        ), remaining_ids - set(rows_by_id)
    assert list(dropped_ids_by_stage.values()) == [
        {20, 9001, 9002, 9003},
        set(),
        {21},
        {22},
    ]
    assert [n for n in range(10) if FOOTER in rows_by_id[n].text] == [9] and rows_by_id[
        0
    ].n_chars == len(generate_text(0, 80))
    assert {row.taken / row.size for row in mixed_rows if row.source == "web"} == {3}

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, input_dir, output_dir).count() == len(mixed_rows)


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("language_id", 5),
        ("line_dedup", 9),
        ("near_dedup", 8),
        ("decontamination", 9),
        ("source_mix", 5),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, n_kept):
    docs = documents(spark, edge_case_rows()[:9])
    assert (
        len(
            dict(corpus_pipeline.STAGES)[name](
                spark, docs, write_folder(spark, tmp_path, docs)
            ).collect()
        )
        == n_kept
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_folder(spark, tmp_path, documents(spark, []))
        ).collect()
        == []
    )
