"""Versioned Parquet tables with atomic commits.

Writing an existing version is a no-op, so replaying a micro-batch is idempotent. Each version adds a layer of rows
on top of earlier layers. At `MAX_LAYERS`, the next write compacts the small recent layers, so a read lists
few directories, and a large layer is rewritten only after a comparable number of rows has arrived.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.sources.commits import Commit, CommitStore
from tastegrid.sources.workspace import materialize_with_metrics, summary_table

# The version reserved for a table's initial load.
SEED_VERSION = 0
MAX_LAYERS = 16
N_BUCKETS = 1 << 17
# Parquet page skipping works on value ranges, not IN lists. A read pushes down at most this many ranges.
_MAX_RANGES = 128
_SMALL_PAGE_WRITER_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class _LayeredTable:
    """Base class for versioned tables. `clustered_by` sorts rows by that column's hash bucket for cheap lookups."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        clustered_by: str | None = None,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(f"{schema}, version bigint, bucket int")
        self._clustered_by = clustered_by
        self.commits = CommitStore(spark, root)

    def layers(self, as_of: int | None = None) -> list[Commit]:
        """Return the commits that make up the snapshot at `as_of` (the latest by default), oldest first."""
        versions = [
            version
            for version in self.commits.versions()
            if as_of is None or version <= as_of
        ]
        layers, version = [], max(versions, default=None)
        while version is not None:
            layers.insert(0, self.commits.find(version))
            version = layers[0].notes["rests_on"]
        return layers

    def _add_layer(
        self,
        rows: DataFrame,
        version: int | None,
        notes: dict,
        aggregates: dict[str, Column],
    ) -> None:
        version = self.commits.next_version() if version is None else version

        def write_layer(commit_dir: str) -> dict:
            layers = self.layers(version)
            n_retained = _count_layers_to_keep(
                [layer.notes["n_rows"] for layer in layers]
            )
            bucket = self._bucket() if self._clustered_by else F.lit(0)
            df = rows.withColumns({"version": F.lit(version), "bucket": bucket}).to(
                self._schema
            )
            if layers[n_retained:]:
                df = self._settled(df.unionByName(self._scan(layers[n_retained:])))
            df, options = (
                (df.orderBy("bucket"), _SMALL_PAGE_WRITER_OPTIONS)
                if self._clustered_by
                else (df, {})
            )
            _, metrics = materialize_with_metrics(
                df, commit_dir, options, n_rows=F.count("*"), **aggregates
            )
            parent_version = (
                layers[n_retained - 1].notes["version"] if n_retained else None
            )
            return {**notes, **metrics, "version": version, "rests_on": parent_version}

        self.commits.once(version, write_layer)

    def _settled(self, rows: DataFrame) -> DataFrame:
        """Merge rows from several layers. The base implementation keeps every row."""
        return rows

    def _bucket(self) -> Column:
        cluster_key = F.col(self._clustered_by).cast(
            self._schema[self._clustered_by].dataType
        )
        return F.pmod(F.xxhash64(cluster_key), N_BUCKETS).cast("int")

    def _in_buckets_of(self, near: DataFrame | None) -> str:
        """Build a predicate for Parquet page skipping that covers the bucket of every clustering key in `near`."""
        if near is None:
            return "true"
        buckets = np.sort(near.select(self._bucket()).distinct().toArrow().column(0))
        widest_gaps = np.sort(np.argsort(-np.diff(buckets))[: _MAX_RANGES - 1])
        return (
            _bucket_range_predicate(np.split(buckets, widest_gaps + 1))
            if len(buckets)
            else "false"
        )

    def _scan(self, layers: Sequence[Commit]) -> DataFrame:
        if not layers:
            return summary_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(layer.folder for layer in layers)
        )


class AppendTable(_LayeredTable):
    """An append-only versioned table."""

    def append(
        self, rows: DataFrame, version: int | None = None, **aggregates: Column
    ) -> None:
        """Append rows as `version` (the next by default), saving the aggregates over its layer as commit metadata."""
        self._add_layer(rows, version, {}, aggregates)

    def read(self, after: int = -1, near: DataFrame | None = None) -> DataFrame:
        """Read rows added after version `after`. `near` prunes to its keys' bucket ranges, so other keys may appear."""
        df = self._scan(self.layers()).filter(
            f"version > {after} and {self._in_buckets_of(near)}"
        )
        return df.drop("version", "bucket")


class KeyedTable(_LayeredTable):
    """A merge-on-read table with one row per key. The cost of an upsert scales with the number of changed rows.

    Upserting a row that matches the SQL predicate `deleted_when` deletes its key. `clustered_by` must be a key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        deleted_when: str = "false",
        clustered_by: str | None = None,
    ):
        super().__init__(spark, root, schema, clustered_by)
        self._keys = list(keys)
        self._is_live = f"not ({deleted_when})"

    def upsert(
        self, rows: DataFrame, version: int | None = None, notes: dict | None = None
    ) -> None:
        """Upsert rows as `version` (the next by default). Keys must be unique and non-null."""
        self._add_layer(rows, version, notes or {}, {})

    def read(
        self, as_of: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot at version `as_of` (the latest by default).

        `near` prunes the scan to the bucket ranges covering its keys, so a few other keys may also be returned.
        """
        return self.read_with_versions(as_of, near).drop("version")

    def read_with_versions(
        self, as_of: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but include the `version` that last wrote each row."""
        layers = self.layers(as_of)
        bucket_filter = self._in_buckets_of(near)
        df = self._scan(layers[:1]).filter(bucket_filter)
        if len(layers) > 1:
            changes_df = self._scan(layers[1:]).filter(bucket_filter)
            unchanged_df = df.join(
                changes_df.select(*self._keys), self._keys, "left_anti"
            )
            df = (
                self._settled(changes_df) if len(layers) > 2 else changes_df
            ).unionByName(unchanged_df)
        return df.filter(self._is_live).drop("bucket")

    def _settled(self, rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("version"))
        )
        return rows.withColumn("_age", row_number).filter("_age = 1").drop("_age")


def _count_layers_to_keep(sizes: Sequence[int]) -> int:
    """Return how many of the oldest layers to exclude from compaction.

    Below `MAX_LAYERS` all are kept. Otherwise, keep up to the last layer in the older half that is larger than all
    newer layers combined.
    """
    if len(sizes) < MAX_LAYERS:
        return len(sizes)
    cutoffs = [
        i for i in range(1, len(sizes) // 2 + 1) if sizes[i - 1] > sum(sizes[i:])
    ]
    return max(cutoffs, default=0)


def _bucket_range_predicate(ranges: Sequence[np.ndarray]) -> str:
    """Build a predicate matching `bucket` to any of the sorted ranges, as a balanced OR tree to limit its depth."""
    middle = len(ranges) // 2
    if middle:
        return f"({_bucket_range_predicate(ranges[:middle])} or {_bucket_range_predicate(ranges[middle:])})"
    return f"(bucket >= {ranges[0][0]} and bucket <= {ranges[0][-1]})"
