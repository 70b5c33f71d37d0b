from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tastegrid.sources import versioned
from tastegrid.sources.commits import CommitStore
from tastegrid.sources.models import ModelRegistry, load_saved_model
from tastegrid.sources.versioned import AppendTable, KeyedTable
from tastegrid.sources.workspace import materialize, scratch_scope, shared_folder
from tests.helpers import assert_same_rows

SCHEMA = "key bigint, value string"


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert get_table_folder(materialize(spark.range(3))).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_dir = get_table_folder(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_dir = get_table_folder(materialize(spark.range(3)))
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()


def test_committed_output_is_not_rewritten(spark, tmp_path):
    first_commit = CommitStore(spark, str(tmp_path)).once(
        "stage", lambda folder: {"attempt": 1}
    )
    assert (
        CommitStore(spark, str(tmp_path)).once("stage", lambda folder: {"attempt": 2})
        == first_commit
    )


def test_uncommitted_append_is_invisible_and_replay_is_idempotent(
    spark, tmp_path, stop_before_commit
):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    df = spark.createDataFrame([(1, "a")], SCHEMA)
    with stop_before_commit("_commits/1"):
        table.append(df, 1)
    assert table.read().isEmpty()
    table.append(df, 1)
    table.append(df, 1)
    assert_same_rows(table.read(), [(1, "a")])


def test_keyed_table_supports_time_travel_to_every_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 3)
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], deleted_when="value is null"
    )
    changes = [
        {1: "a", 2: "b"},
        {2: "c", 3: "d"},
        {2: None},
        {1: None, 4: "e"},
        {2: "f"},
    ]
    for change in changes:
        table.upsert(spark.createDataFrame(change.items(), SCHEMA))

    expected = {}
    for version, change in enumerate(changes):
        expected |= change
        assert_same_rows(
            table.read(version), [row for row in expected.items() if row[1] is not None]
        )


def test_small_appends_are_compacted_without_rewriting_large_base_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 4)
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1000))
    for version in range(1, 10):
        table.append(spark.range(999 + version, 1000 + version))
        assert len(table.layers()) <= 4 and table.layers()[0].notes["version"] == 0
    assert_same_rows(table.read(), spark.range(1009))
    assert_same_rows(table.read(after=2), spark.range(1002, 1009))


def test_key_lookup_on_clustered_table_uses_data_skipping(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], clustered_by="key")
    table.upsert(spark.range(3_000_000).selectExpr("id as key", "'old' as value"))
    pruned_df = table.read(near=spark.range(20).toDF("key"))
    assert set(range(20)) <= {row.key for row in pruned_df.collect()}
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 300_000


def test_uncommitted_model_is_never_promoted(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    model = load_saved_model(spark, awkward_dir)
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(LookupError):
        registry.load()
    registry.replace_current(model, {"name": "first"})
    with stop_before_commit("versions/_commits/1"):
        registry.replace_current(model, {"name": "second"})

    with pytest.raises(LookupError):
        registry.promote(1)
    assert registry.notes()["name"] == "first"
    assert_same_rows(registry.load().users, model.users, tolerance=0)
