"""Streams must produce the same tables regardless of micro-batch boundaries or where they are interrupted."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tastegrid.operators.sides import PAIR
from tastegrid.plans import equivalent_sql
from tastegrid.sources.tables import FEED, read_stream
from tastegrid.sources.versioned import KeyedTable
from tastegrid.streaming import summaries
from tastegrid.streaming.runner import default_state_partitions
from tests.helpers import (
    assert_same_rows,
    vectors,
)
from tests.samples import SCHEMAS, read_table, write_folder, write_table


@pytest.fixture
def run_in_batches(spark, awkward_dir, tmp_path, stop_before_commit):
    """Run a query on its randomly ordered input in three batches. The second batch is interrupted and replayed."""

    def run(query, table: str, stopped_at: str = ""):
        tables = {name: read_table(awkward_dir, name) for name in SCHEMAS}
        rows = tables.pop(table)
        random.Random(1).shuffle(rows)
        data_dir = write_folder(tmp_path / "data", **tables)
        output_dir = str(tmp_path / "output")

        def ingest_batch(index: int):
            write_table(
                Path(data_dir, f"{table}.parquet", f"arrival-{index}.parquet"),
                table,
                rows[index::3],
            )
            return query(spark, data_dir, output_dir)

        ingest_batch(0)
        with stop_before_commit(f"{stopped_at}/_commits/2"):
            ingest_batch(1)
        return ingest_batch(2)

    return run


def test_state_partition_count_is_not_limited_by_initial_executors():
    def get_partition_count(master: str) -> int:
        spark_context = SimpleNamespace(master=master, defaultParallelism=2)
        return default_state_partitions(SimpleNamespace(sparkContext=spark_context))

    assert (get_partition_count("yarn"), get_partition_count("local[2]")) == (200, 2)


def test_running_stream_ingests_files_until_stopped(spark, tmp_path):
    input_dir = Path(write_folder(tmp_path), "rating_feed.parquet")
    feed_df = read_stream(spark, str(input_dir), FEED)
    table = KeyedTable(
        spark, f"{tmp_path}/latest_ratings", summaries.LATEST_SCHEMA, PAIR
    )
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            summaries.keep_latest_ratings,
            feed_df,
            str(tmp_path),
            every="200 milliseconds",
        )

        def wait_for_commit(version: int) -> None:
            deadline = time.monotonic() + 120
            while table.commits.find(version) is None:
                assert not stream_future.done() and time.monotonic() < deadline
                time.sleep(0.1)

        try:
            wait_for_commit(1)
            write_table(
                tmp_path / "new.parquet",
                "rating_feed",
                [(7, "a", "x", "4", None, datetime(2024, 3, 4))],
            )
            (tmp_path / "new.parquet").rename(input_dir / "new.parquet")
            wait_for_commit(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_rows(stream_future.result().read(), [("a", "x", 4.0, 7, 1)])
