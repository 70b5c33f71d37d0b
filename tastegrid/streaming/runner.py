"""Run streaming queries that write each micro-batch to versioned tables exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tastegrid.sources.versioned import SEED_VERSION
from tastegrid.sources.workspace import scratch_path, scratch_scope

MIN_STATE_PARTITIONS = 200
# Late events are never dropped, so state never expires. Use RocksDB to keep it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate the stream by `event_id`, with no watermark so that arbitrarily late duplicates are caught."""
    return feed.dropDuplicates(["event_id"])


def default_state_partitions(spark: SparkSession) -> int:
    """How many partitions a new stream's state gets unless `spark.sql.shuffle.partitions` is set.

    The checkpoint fixes the number for good, so on a cluster it must not follow the few executors present at the start.
    """
    sc = spark.sparkContext
    is_local = sc.master.split("[")[0] == "local"
    return (
        sc.defaultParallelism
        if is_local
        else max(sc.defaultParallelism, MIN_STATE_PARTITIONS)
    )


def run_stream(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call `process_batch(batch_df, version)` with the new or updated rows of each micro-batch.

    Versions start after `SEED_VERSION`, which is reserved for a table's initial load. On restart,
    Spark replays the unfinished batch under the same version, which versioned tables write idempotently.
    Returns once all available input is processed, or runs until stopped if `every` sets a trigger interval
    (such as "5 minutes").
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Materialize the batch so its stateful operators run once and in full, whatever `process_batch` reads.
            path = scratch_path(spark)
            batch_df.write.parquet(path)
            process_batch(
                spark.read.schema(batch_df.schema).parquet(path),
                SEED_VERSION + 1 + batch_id,
            )

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _with_default_settings(
        spark,
        {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": default_state_partitions(spark),
        },
    ):
        query = writer.foreachBatch(on_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
