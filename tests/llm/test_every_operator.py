"""Tests common to all operators: empty inputs, column name collisions, and parity with SQL."""

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from tastegrid.llm import __main__ as command_line
from tastegrid.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    queries,
    sanitising,
    secret_scan,
    substring_dedup,
)
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, documents, generate_text

OPERATORS = {
    "sanitise": sanitising.sanitise,
    "lines": line_dedup.drop_repeated_lines,
    "passages": substring_dedup.remove_repeated_passages,
    "mix": lambda docs: mixing.plan_mix(docs, mixing.round_robin_weights([2, 1])),
    "secrets": secret_scan.find_secrets,
    "near": near_dedup.mark_near_duplicates,
    "language": lambda docs: language_id.identify_language(docs, language_id.fit(docs)),
    "overlaps": lambda docs: decontamination.find_overlaps(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "quality": lambda docs: quality.score(
        docs, quality.fit(docs, docs.withColumn("quality", F.lit(1)))
    ),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_handles_empty_input_and_preserves_extra_columns(spark, operator):
    empty_df = operator(documents(spark, []))
    assert empty_df.collect() == []

    docs = documents(
        spark, [(n, generate_text("same", 40), "en", "web") for n in range(6)]
    )
    added_cols = {name.lower() for name in empty_df.columns if name not in docs.columns}
    result = operator(
        docs.select(
            "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )
    )
    passthrough_cols = [
        name for name in CONFLICTING_COLUMN_NAMES if name.lower() not in added_cols
    ]
    assert sorted(result.dtypes) == sorted(
        empty_df.dtypes + [(name, "string") for name in passthrough_cols]
    )
    rows = result.collect()
    assert len(rows) == 6 and all(
        row[name] == "own" for row in rows for name in passthrough_cols
    )


@pytest.mark.parametrize("name", ["lines", "secrets"])
def test_native_operators_use_no_python_udfs(spark, monkeypatch, name):
    docs, plans = documents(spark, [(1, "text")]), []
    original_write = type(docs).write

    def spy_write(df):
        plans.append(df._jdf.queryExecution().toString())
        return original_write.fget(df)

    monkeypatch.setattr(type(docs), "write", property(spy_write))
    OPERATORS[name](docs).write.format("noop").mode("append").save()
    assert len(plans) > 1 and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize(
    "name", ["repeated_lines", "repeated_passages", "benchmark_overlap"]
)
def test_queries_match_equivalent_sql(spark, typical_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{typical_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(queries.equivalent_sql(name))
        result = getattr(queries, name)(spark, typical_dir)
        assert result.columns == expected.columns
        assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    ("name", "counts", "counted", "added"),
    [
        ("personal_data", (1, 1, 0, 0), "ip:2:11,email:12:27", ""),
        ("leaked_secrets", (1, 0, 1), "assign:28:66,hex:34:66", ",url_password:70:80"),
    ],
)
def test_cli_writes_span_reports(
    spark, tmp_path, monkeypatch, name, counts, counted, added
):
    # The address and credentials are synthetic test data.
    text = f"é 192.0.2.1 ann@example.org token={'ab' * 16} ftp://me:pwd@host"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main([name, "--data", str(tmp_path), "--save", f"{tmp_path}/report"])
    assert sorted(spark.read.parquet(f"{tmp_path}/report").collect()) == [
        (1, *counts, sha256(counted.encode()).hexdigest(), counted + added),
        (2, *[0] * len(counts), sha256(b"").hexdigest(), ""),
    ]
