"""Connected components and the k-core of the bipartite user-item rating graph."""

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrays import factorize_sorted
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.ranking import top_per_group
from tastegrid.operators.sides import PAIR, SIDES, Side, map_sides_concurrently
from tastegrid.operators.sizing import (
    by_piece,
    partition_count_for_work,
    hash_partition_id,
)
from tastegrid.operators.skew import Salt
from tastegrid.sources.workspace import (
    RollingCheckpointer,
    materialize,
    materialize_with_count,
)

EDGES_PER_PIECE = 1_000_000
# A k-core that has not converged after this many steps is losing long chains, which are then pruned within tasks.
_STEPS_BEFORE_CASCADE_PRUNING = 8


def find_connected_components(pairs: DataFrame) -> dict[Side, DataFrame]:
    """Return every user and item with its `component` and that component's `n_users` and `n_items`.

    Each component is labeled with its smallest item id. `pairs` may contain duplicates.
    """
    edges = pairs.selectExpr(
        "concat('u', user_id) as source", "concat('i', item_id) as target"
    )
    nodes = materialize(find_component_roots(edges, edges.count()))

    def select_nodes(side: Side) -> DataFrame:
        original_id = F.expr("substring(node, 2)").cast(pairs.schema[side.id].dataType)
        return nodes.filter(F.col("node").startswith(side.kind[0])).select(
            original_id.alias(side.id), "root"
        )

    users, items = map(select_nodes, SIDES)
    user_counts = users.groupBy("root").agg(F.count("*").alias("n_users"))
    item_counts = items.groupBy("root").agg(
        F.min("item_id").alias("component"), F.count("*").alias("n_items")
    )
    component_sizes = materialize(user_counts.join(item_counts, "root"))
    return {
        side: join_dimensions(select_nodes(side), {"root": component_sizes}).select(
            side.id, "component", "n_users", "n_items"
        )
        for side in SIDES
    }


def find_component_roots(edges: DataFrame, n_edges: int, depth: int = 0) -> DataFrame:
    """Assign a `root` to every `node` in `source` or `target`. Nodes share a root if and only if they are connected.

    Edges are contracted locally in partitions of bounded size, and the much smaller remaining graph is solved
    recursively. Each level picks roots with a new hash seed, so even a chain shrinks by a constant factor.
    """
    n_partitions = (
        partition_count_for_work(edges.sparkSession, n_edges, EDGES_PER_PIECE)
        if n_edges > EDGES_PER_PIECE / 50
        else 1
    )
    salt = Salt.of(edges, "source")
    hash_columns = {
        f"{endpoint}_draw": F.xxhash64(F.lit(depth), endpoint)
        for endpoint in ("source", "target")
    }
    partitioned = salt.spread(edges).withColumns(
        {
            **hash_columns,
            "piece": hash_partition_id(n_partitions, "source", *salt.columns),
        }
    )
    schema = edges.selectExpr("source as node", "target as root").schema.toNullable()
    local_roots = by_piece(partitioned, "piece", n_partitions).applyInArrow(
        _contract_edges, schema
    )
    if n_partitions == 1:
        return local_roots

    local_roots = materialize(local_roots)
    parents = materialize(
        top_per_group(
            local_roots, ["node"], [F.xxhash64(F.lit(depth), "root"), "root"], 1
        ).drop("pos")
    )
    parent_edges = join_dimensions(
        local_roots,
        {
            "node": parents.toDF("node", "source"),
            "root": parents.toDF("root", "target"),
        },
    )
    remaining = materialize_with_count(
        parent_edges.filter("source != target").select("source", "target").distinct()
    )
    final_roots = materialize(find_component_roots(*remaining, depth + 1)).toDF(
        "root", "final_root"
    )
    return join_dimensions(parents, {"root": final_roots}, "left").selectExpr(
        "node", "coalesce(final_root, root) as root"
    )


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Map each node in one edge partition to the node with the lowest hash in its local component."""
    nodes, endpoint_indices = factorize_sorted(
        pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
    )
    hashes = np.empty(len(nodes), dtype=np.int64)
    hashes[endpoint_indices] = np.concatenate(
        [edges["source_draw"], edges["target_draw"]]
    )
    hash_order = np.argsort(hashes, kind="stable")
    nodes = nodes.take(hash_order)
    source, target = np.argsort(hash_order)[endpoint_indices].reshape(2, -1)
    root = np.arange(len(nodes))
    while np.any(root[source] != root[target]):
        np.minimum.at(
            root,
            np.maximum(root[source], root[target]),
            np.minimum(root[source], root[target]),
        )
        while np.any(root != root[root]):
            root = root[root]
    return pa.table({"node": nodes, "root": nodes.take(root)})


def find_k_core(pairs: DataFrame, min_degree: int) -> DataFrame:
    """Return the largest subset of `pairs` in which every id has degree at least `min_degree`, with both degrees.

    `pairs` must be distinct and materialized. Users and items below the threshold are pruned alternately until
    convergence. The pairs are only scanned: each step counts the edges that the other side loses to the
    newly pruned ids, and rewrites only that side's degrees.
    """
    degrees = map_sides_concurrently(
        pairs.sparkSession,
        lambda side: materialize(
            pairs.groupBy(side.id).agg(F.count("*").alias("degree"))
        ),
    )
    is_low_degree = F.col("degree") < min_degree
    prune_checkpointer = RollingCheckpointer()
    degree_checkpointers = {side: RollingCheckpointer() for side in SIDES}
    for step, side in enumerate(cycle(SIDES)):
        pruned_ids, degrees[side] = degrees[side].filter(is_low_degree).select(
            side.id
        ), degrees[side].filter(~is_low_degree)
        decrements = (
            join_dimensions(
                pairs, {side.id: prune_checkpointer.store(pruned_ids)}, "left_semi"
            )
            .groupBy(side.other.id)
            .count()
        )
        updated = degrees[side.other].join(decrements, side.other.id, "left")
        updated = updated.selectExpr(
            side.other.id, "degree - coalesce(count, 0) as degree"
        )
        degrees[side.other], metrics = degree_checkpointers[side.other].store_measured(
            updated, n_weak=F.count_if(is_low_degree)
        )
        if not metrics["n_weak"]:
            break
        if step >= _STEPS_BEFORE_CASCADE_PRUNING:
            marked = _mark_for_pruning(
                pairs, degrees, side.other, min_degree, step, prune_checkpointer
            )
            degrees[side.other] = degree_checkpointers[side.other].store(marked)
    return join_dimensions(
        pairs,
        {
            side.id: table.toDF(side.id, f"{side.kind}_degree")
            for side, table in degrees.items()
        },
    )


def _mark_for_pruning(
    pairs: DataFrame,
    degrees: dict[Side, DataFrame],
    side: Side,
    min_degree: int,
    seed: int,
    checkpointer: RollingCheckpointer,
) -> DataFrame:
    """Return the degrees of `side`, set to 0 for ids that local pruning of the low-degree subgraph eliminates."""
    low_degree_nodes = {
        endpoint.id: table.filter(f"degree < {3 * min_degree}").selectExpr(
            endpoint.id, f"degree - {min_degree} {endpoint.kind}_spare"
        )
        for endpoint, table in degrees.items()
    }
    edges, metrics = checkpointer.store_measured(
        join_dimensions(pairs.select(*PAIR), low_degree_nodes), n_edges=F.count("*")
    )
    n_partitions = 1 + metrics["n_edges"] // EDGES_PER_PIECE
    partitions = by_piece(
        edges.withColumn(
            "piece", hash_partition_id(n_partitions, F.lit(seed), side.other.id)
        ),
        "piece",
        n_partitions,
    )
    pruned_ids = partitions.applyInArrow(
        lambda partition: _peel_partition(partition, side), edges.select(side.id).schema
    )
    marked = degrees[side].join(
        pruned_ids.distinct().withColumn("is_doomed", F.lit(True)), side.id, "left"
    )
    return marked.selectExpr(side.id, "if(is_doomed, 0, degree) as degree")


def _peel_partition(edges: pa.Table, side: Side) -> pa.Table:
    """Prune one edge partition and return the ids of `side` that lose more edges than their `spare` count allows."""
    node_indices = {
        endpoint: factorize_sorted(edges[endpoint.id])[1] for endpoint in SIDES
    }
    degree_slack = {
        endpoint: np.asarray(edges[f"{endpoint.kind}_spare"]) for endpoint in SIDES
    }
    is_removed = np.zeros(len(edges), dtype=bool)
    while True:
        is_low_degree = {
            endpoint: np.bincount(indices, is_removed)[indices] > degree_slack[endpoint]
            for endpoint, indices in node_indices.items()
        }
        was_removed, is_removed = (
            is_removed,
            is_low_degree[side] | is_low_degree[side.other],
        )
        if np.array_equal(was_removed, is_removed):
            return pa.table(
                {side.id: edges[side.id].filter(is_low_degree[side]).unique()}
            )
