"""End-to-end job tests covering results, reports, output files, Parquet and CSV inputs, and failure recovery."""

import csv
import json
from collections import Counter
from pathlib import Path

import pytest

from tastegrid import cli
from tastegrid.jobs.resumable import read_published
from tastegrid.operators import als
from tastegrid.plans import ids, loading
from tastegrid.sources.commits import CommitStore
from tastegrid.sources.versioned import AppendTable
from tests.helpers import (
    assert_same_rows,
    collect_factors,
    number,
    spread,
    usable_history,
)
from tests.samples import read_table, write_folder, write_table


@pytest.fixture
def fits(monkeypatch):
    """Record the training rows, user vectors and item vectors of each ALS fit."""
    calls, original_fit = [], als.fit

    def spy_fit(ratings, settings):
        model = original_fit(ratings, settings)
        calls.append(([row[:3] for row in ratings.collect()], *collect_factors(model)))
        return model

    monkeypatch.setattr(als, "fit", spy_fit)
    return calls


@pytest.fixture
def run_command(spark, capsys, monkeypatch):
    """Provide a function that runs a CLI command on the test SparkSession and returns its JSON report."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run(command: str) -> dict:
        cli.main([*command.split(), "--show", "0"])
        return json.loads(capsys.readouterr().out or "{}")

    return run


def except_distinct(rows: list[tuple], train: list[tuple]) -> list[tuple]:
    return list(set(rows) - set(train))


def except_all(rows: list[tuple], train: list[tuple]) -> list[tuple]:
    return list((Counter(rows) - Counter(train)).elements())


def read_csv_rows(folder: Path) -> list[list[str]]:
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.reader(file)
    return rows


def test_publish_recomputes_when_history_changes(spark, tmp_path, run_command):
    history_path = tmp_path / "history.csv"
    for csv_text, expected in [
        ("a,x,5\nb,y,4\n", [("a", "y"), ("b", "x")]),
        ("a,x,5\na,y,?\nb,y,4\n", [("b", "x")]),
    ]:
        history_path.write_text(csv_text)
        run_command(
            f"publish --history {history_path} --output {tmp_path} --rank 2 --iterations 1"
        )
        assert_same_rows(
            read_published(spark, str(tmp_path)).select("user_id", "asin"), expected
        )


def test_marketplace_jobs_chain_through_csv_outputs(
    spark, awkward_dir, tmp_path, run_command
):
    history = read_table(awkward_dir, "cleaned_ratings")
    subset = run_command(
        f"subset --history {awkward_dir}/cleaned_ratings.parquet --output {tmp_path} --rows 5000"
    )
    assert subset["written_to"].endswith("_5000")
    input_args = f"--history {subset['written_to']}"
    run_command(f"map-ids {input_args} --output {tmp_path}")
    run_command(f"map-ids {input_args} --output {tmp_path} --save {tmp_path}/numeric")
    numeric_df = spark.read.parquet(f"{tmp_path}/numeric").select(
        "user_id", "asin", "rating"
    )
    assert_same_rows(
        numeric_df, [(user, item, number(text)) for user, item, text in history]
    )

    input_args += f" --user-mapping {tmp_path}/user_mapping --item-mapping {tmp_path}/item_mapping --iterations 2"
    for command in ("experiment", "recommend-indexed"):
        report = run_command(f"{command} {input_args} --train-share 1")
        assert report["n_used"] == report["n_train"] == len(usable_history(awkward_dir))
        assert report["n_unmapped"] == sum(None in row[:2] for row in history)
        assert report["n_used"] + report["n_unmapped"] + report["n_not_numeric"] == len(
            history
        )
        assert report["evaluated_on"] == "train" and report["seconds"] > 0


def test_shop_job_reads_csv_with_header_and_previews_output(tmp_path, run_command):
    (tmp_path / "ratings.csv").write_text(
        "userId,productId,rating\n7,21,5\n7,22,2\n8,21,4\n9,23,1\n9,,3\n9,22,x\n"
    )
    (tmp_path / "products.csv").write_text(
        "productId,productName\n21,Desk lamp\n22,Tea pot"
    )
    input_args = f"--ratings {tmp_path}/ratings.csv --products {tmp_path}/products.csv"
    report = run_command(
        f"recommend-named {input_args} --output {tmp_path} --recipe disjoint --train-share 1"
    )

    assert (report["n_rows"], report["n_with_nulls"], report["evaluated_on"]) == (
        6,
        2,
        "train",
    )
    sort_keys = [(row["user_id"], row["predicted_rating"]) for row in report["preview"]]
    assert (
        sort_keys == sorted(sort_keys, reverse=True)
        and len(sort_keys) == len(read_csv_rows(tmp_path / "recommendations")) - 1
    )
    product_names = {
        row["product_id"]: row["product_name"] for row in report["preview"]
    }
    assert product_names == {21: "Desk lamp", 22: "Tea pot", 23: None}


def test_validation_writes_each_row_to_typed_or_quarantine_partition(
    spark, awkward_dir, tmp_path, run_command
):
    run_command(f"query ratings_validate --data {awkward_dir} --output {tmp_path}")
    commit = CommitStore(spark, f"{tmp_path}/validated").latest()
    typed, quarantine = (
        spark.read.parquet(f"{commit.folder}/part={part}")
        for part in ("typed", "quarantine")
    )
    assert_same_rows(
        typed.select("user_id", "asin", "rating"), usable_history(awkward_dir)
    )
    assert (
        Counter(row.status for row in typed.union(quarantine).collect()) == commit.notes
    )
    assert sum(commit.notes.values()) == len(read_table(awkward_dir, "cleaned_ratings"))


def test_file_ingestion_is_idempotent(spark, tmp_path):
    lines = [("a", 1, "head"), ("a", 2, "1,2,3"), ("a", 3, "1,,3"), ("a", 4, "")]
    data_dir = write_folder(tmp_path, rating_lines=lines)
    loading.rating_files_ingest(spark, data_dir, data_dir)
    write_table(
        tmp_path / "rating_lines.parquet" / "more.parquet",
        "rating_lines",
        [("b", 2, "1,2,3"), ("b", 3, "?")],
    )
    loading.rating_files_ingest(spark, data_dir, data_dir)

    ratings = AppendTable(spark, f"{data_dir}/ratings", loading.UPLOADED_SCHEMA).read()
    quarantine = AppendTable(
        spark, f"{data_dir}/quarantine", loading.BAD_LINES_SCHEMA
    ).read()
    assert_same_rows(ratings, [("a", 2, 1, 2, 3.0), ("b", 2, 1, 2, 3.0)])
    assert_same_rows(
        quarantine, [("a", 3, "incomplete", "1,,3"), ("b", 3, "malformed", "?")]
    )


def test_upsert_is_idempotent_after_interruption_or_rerun(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    expected = loading.ratings_upsert(spark, awkward_dir).toArrow()
    with stop_before_commit("current_ratings/_commits/1"):
        loading.ratings_upsert(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            loading.ratings_upsert(spark, awkward_dir, str(tmp_path)), expected
        )


def test_mapping_extend_rerun_preserves_existing_indexes(
    spark, tmp_path, stop_before_commit
):
    data_dir = write_folder(
        tmp_path, cleaned_ratings=[("m", "y", None)], user_mapping=[("z", 7)]
    )
    with stop_before_commit("item_mapping/_commits/1"):
        ids.mapping_extend(spark, data_dir, data_dir)
    write_table(
        tmp_path / "cleaned_ratings.parquet" / "more.parquet",
        "cleaned_ratings",
        [("a", "x", "1")],
    )
    expected_users = [
        ("user", "z", 7, False),
        ("user", "m", 8, True),
        ("user", "a", 9, True),
    ]
    expected_items = [("item", "x", 0, True), ("item", "y", 1, True)]
    assert_same_rows(
        ids.mapping_extend(spark, data_dir, data_dir), expected_users + expected_items
    )
