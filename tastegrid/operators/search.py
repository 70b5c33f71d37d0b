"""Exact top-k search by dot product between two tables of vectors, without a cross join.

If one table is small enough, it is broadcast and the other stays distributed. Otherwise the catalog is
sharded by distance from its centroid, and a query probes only the shards that could contribute to its top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastegrid.functions.arrays import to_matrix
from tastegrid.operators.joins import join_dimensions, truly_sized
from tastegrid.operators.least_squares import gram_matrix
from tastegrid.operators.ranking import add_global_row_number, rounded_sort_key
from tastegrid.operators.scoring import ROUNDING_MARGIN, Frame, Shard, TopK
from tastegrid.operators.sizing import (
    by_piece,
    compute_bound_partition_count,
    repartition_by_id,
    partition_count_for_work,
    hash_partition_id,
)
from tastegrid.sources.workspace import materialize, materialize_with_metrics

# Maximum bytes of vector data from one table to broadcast or to hold in a single task.
SHARD_BYTES = 32 << 20


def top_matches(
    queries: DataFrame, catalog: DataFrame, top: TopK, excluded: DataFrame | None = None
) -> DataFrame:
    """Find the top-k catalog entries for each query, skipping excluded pairs.

    Columns are resolved by position: `queries` and `catalog` are (id, vector) with unique ids, `excluded`
    is (query id, entry id). Returns `query` and `matches`, an array of (`id`, `score`), best first.
    """
    queries = queries.toDF("query", "features")
    catalog = catalog.toDF("id", "features")
    excluded = None if excluded is None else excluded.toDF("query", "id")
    catalog_bytes = _total_bytes(catalog, "id", top.rank)
    if catalog_bytes <= SHARD_BYTES / 16:
        return _search_broadcast_catalog(queries, catalog, top, excluded)
    query_bytes = _total_bytes(queries, "query", top.rank)
    if min(catalog_bytes, query_bytes) > SHARD_BYTES:
        return _search_with_norm_pruning(queries, catalog, top, excluded)
    if catalog_bytes <= query_bytes:
        return _search_broadcast_catalog(queries, catalog, top, excluded)
    n_shards = partition_count_for_work(
        catalog.sparkSession, catalog_bytes, SHARD_BYTES
    )
    return _search_broadcast_queries(queries, catalog, top, excluded, n_shards)


def search_shards(probes: DataFrame, entries: DataFrame, top: TopK) -> DataFrame:
    """Match each probe (`query`, `features`, `shard`) against the entries (`id`, `features`, `shard`) in its shard.

    Large shards are salted on both sides, probes by `lane` and entries by `part`, and each side is replicated across
    the other's salt values to bound the data per task. Returns partial results for `merge_matches`.
    """
    probe_bytes = _row_bytes("query", top.rank)
    if "excluded" in probes.columns:
        probe_bytes += F.expr("16 * coalesce(array_size(excluded), 0)")
    entry_bytes = _row_bytes("id", top.rank)
    lane_counts = probes.groupBy("shard").agg(
        F.ceil(F.sum(probe_bytes) / SHARD_BYTES).alias("n_lanes")
    )
    part_counts = entries.groupBy("shard").agg(
        F.ceil(F.sum(entry_bytes) / (2 * SHARD_BYTES)).alias("n_parts")
    )
    salt_counts, metrics = materialize_with_metrics(
        lane_counts.join(part_counts, "shard"),
        n_groups=F.expr("sum(n_lanes * n_parts)"),
    )
    n_partitions = partition_count_for_work(
        probes.sparkSession, metrics["n_groups"] or 0, 1
    )

    def salt_and_group(
        rows: DataFrame, key: str, salt_col: str, replica_col: str
    ) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
        salted = join_dimensions(rows, {"shard": salt_counts}).selectExpr(
            *(f"{name} as {name}" for name in rows.columns),
            f"pmod(xxhash64({key}), n_{salt_col}s) as {salt_col}",
            f"explode(sequence(0, n_{replica_col}s - 1)) as {replica_col}",
        )
        group_cols = ["shard", "lane", "part"]
        partitioned = repartition_by_id(
            salted.withColumn("piece", hash_partition_id(n_partitions, *group_cols)),
            "piece",
            n_partitions,
        )
        return partitioned.groupBy("piece", *group_cols)

    groups = salt_and_group(probes, "query", "lane", "part").cogroup(
        salt_and_group(entries, "id", "part", "lane")
    )
    return groups.applyInArrow(
        lambda queries, shard: Shard(shard, top).answer(queries),
        _result_schema(probes, entries),
    )


def merge_matches(partial_matches: DataFrame, top: TopK) -> DataFrame:
    """Merge each query's partial results, at most `k` entries per shard, into its overall top k."""
    sortable = f"transform(matches, m -> struct(-{rounded_sort_key('m.score', top.decimals)} as shortfall, m as entry))"
    merged = f"slice(sort_array(flatten(collect_list({sortable}))), 1, {top.k}).entry"
    return partial_matches.groupBy("query").agg(F.expr(merged).alias("matches"))


def flatten_matches(
    nested: DataFrame, query: str, entry: str, score: str = "score"
) -> DataFrame:
    """Explode `matches` into one row per match, with the given column names and a 1-based `pos`."""
    exploded = nested.select("query", F.posexplode("matches"))
    return exploded.selectExpr("query", "pos + 1", "col.id", "col.score").toDF(
        query, "pos", entry, score
    )


@dataclass(frozen=True)
class _ShardBounds:
    """Pruning bounds for all shards after shard 0; `longest` holds their maximum norms in ascending order."""

    top: TopK
    frame: Frame
    longest: np.ndarray

    def noted(self, queries: pa.Table, results: pa.Table) -> pa.Table:
        """Add each query's score threshold (`bar`), the `n_shards` left to probe and, if any remain, its `features`."""
        n_matches = np.asarray(pc.list_value_length(results["matches"]))
        scores = np.append(
            -np.inf, pc.struct_field(pc.list_flatten(results["matches"]), "score")
        )
        threshold = scores[np.where(n_matches == self.top.k, np.cumsum(n_matches), 0)]
        base, gain, base_error = self.frame.bounds(
            to_matrix(queries["features"], self.top.rank)
        )
        gap = threshold - self.top.tolerance - base - base_error
        min_norm = np.divide(
            gap, gain * (1 + ROUNDING_MARGIN), out=np.zeros_like(gap), where=gain > 0
        )
        n_shards = len(self.longest) - np.searchsorted(self.longest, min_norm)
        features = queries["features"].take(
            pa.array(np.arange(len(queries)), mask=n_shards == 0)
        )
        names = [*results.column_names, "bar", "n_shards", "features"]
        return pa.table([*results.columns, threshold, n_shards, features], names)


def _search_broadcast_catalog(
    queries: DataFrame,
    catalog: DataFrame,
    top: TopK,
    excluded: DataFrame | None,
    bounds: _ShardBounds | None = None,
) -> DataFrame:
    """Broadcast and search a catalog known to fit in one shard, adding shard pruning columns if `bounds` is given."""
    broadcast_catalog = queries.sparkSession.sparkContext.broadcast(catalog.toArrow())
    queries = queries.repartition(compute_bound_partition_count(queries), "query")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(broadcast_catalog.value, top)
        for batch in batches:
            query_table = pa.table(batch)
            results = shard.answer(query_table)
            yield from (
                bounds.noted(query_table, results) if bounds else results
            ).to_batches()

    schema = _result_schema(queries, catalog)
    if bounds:
        schema += f", bar double, n_shards bigint, features {queries.schema['features'].dataType.simpleString()}"
    return _with_excluded(queries, excluded, catalog).mapInArrow(
        search_partition, schema
    )


def _search_broadcast_queries(
    queries: DataFrame,
    catalog: DataFrame,
    top: TopK,
    excluded: DataFrame | None,
    n_shards: int,
) -> DataFrame:
    """Broadcast queries known to fit in one task, search every catalog shard and merge the results."""
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(queries.toArrow())
    entries = _with_excluded(catalog, excluded, queries).withColumn(
        "shard", hash_partition_id(n_shards, "id")
    )
    partial_matches = by_piece(entries, "shard", n_shards).applyInArrow(
        lambda shard: Shard(shard, top).answer(broadcast_queries.value),
        _result_schema(queries, catalog),
    )
    return merge_matches(partial_matches, top)


def _with_excluded(
    rows: DataFrame, excluded: DataFrame | None, small_df: DataFrame
) -> DataFrame:
    """Add each row's `excluded` array of `small_df` keys. The size check on `small_df` also bounds these arrays."""
    if excluded is None:
        return rows
    key = rows.columns[0]
    small_key = small_df.columns[0]
    relevant = excluded.join(
        F.broadcast(small_df.select(small_key)), small_key, "left_semi"
    )
    exclusion_lists = relevant.groupBy(key).agg(
        F.collect_set(small_key).alias("excluded")
    )
    return rows.join(exclusion_lists.hint("merge"), key, "left")


def _search_with_norm_pruning(
    queries: DataFrame, catalog: DataFrame, top: TopK, excluded: DataFrame | None
) -> DataFrame:
    """Search the shard with the largest norms first, then use its scores to prune the remaining shards."""
    frame = _compute_catalog_frame(catalog, top)

    @F.arrow_udf("double")
    def frame_norm(features: pa.Array) -> pa.Array:
        return pa.array(frame.lengths(to_matrix(features, top.rank)))

    with_norms = catalog.withColumns(
        {"bytes": _row_bytes("id", top.rank), "length": frame_norm("features")}
    )
    ranked = add_global_row_number(
        with_norms, [F.desc("length"), "id"], "place", total_of="bytes"
    )
    shard_expr = f"(running_total - bytes) div {SHARD_BYTES} as shard"
    shards = materialize(ranked.selectExpr("id", "features", "length", shard_expr))
    head = shards.filter("shard = 0").select("id", "features")
    tail = shards.filter("shard > 0")

    max_norms = np.sort(
        tail.groupBy("shard").agg(F.max("length").alias("length")).toArrow()["length"]
    )
    first_pass = materialize(
        _search_broadcast_catalog(
            queries, head, top, excluded, _ShardBounds(top, frame, max_norms)
        )
    )
    completed = first_pass.filter("n_shards = 0").select("query", "matches")
    pending = first_pass.filter("n_shards > 0")
    probes = pending.selectExpr(
        "query", "features", "bar", "explode(sequence(1, n_shards)) as shard"
    )
    if excluded is not None:
        dimensions = {
            "query": truly_sized(pending.select("query", "n_shards")),
            "id": tail.select("id", "shard"),
        }
        by_shard = (
            join_dimensions(excluded, dimensions)
            .filter("shard <= n_shards")
            .groupBy("query", "shard")
        )
        exclusion_lists = by_shard.agg(F.collect_set("id").alias("excluded"))
        probes = materialize(probes.join(exclusion_lists, ["query", "shard"], "left"))
    partial_matches = pending.select("query", "matches").unionByName(
        search_shards(probes, tail.drop("length"), top)
    )
    return completed.unionByName(merge_matches(partial_matches, top))


def _compute_catalog_frame(catalog: DataFrame, top: TopK) -> Frame:
    if top.slack:
        return Frame.plain(top.rank)
    # Append a 1 to each vector so that the Gram matrix also holds the vectors' sum and count.
    augmented = catalog.selectExpr(
        "concat(cast(features as array<double>), array(1D)) as features"
    )
    gram = gram_matrix(augmented, top.rank + 1)
    return Frame.around(gram[-1, -1], gram[-1, :-1], gram[:-1, :-1])


def _row_bytes(key: str, rank: int) -> Column:
    return F.expr(f"octet_length(string({key})) + {8 * rank}L")


def _total_bytes(vectors: DataFrame, key: str, rank: int) -> int:
    return vectors.agg(F.sum(_row_bytes(key, rank))).first()[0] or 0


def _result_schema(queries: DataFrame, catalog: DataFrame) -> str:
    query_type = queries.schema["query"].dataType
    id_type = catalog.schema["id"].dataType
    return f"query {query_type.simpleString()}, matches array<struct<id:{id_type.simpleString()},score:double>>"
