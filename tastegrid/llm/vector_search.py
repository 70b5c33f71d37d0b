"""Approximate nearest-neighbour search by cosine similarity over balanced posting lists (Chen et al. 2021).

Centroids are fitted on a bounded sample and kept in memory as a graph. Each vector is assigned to the posting list of
its nearest centroid, and replicated to a few more if it lies near a boundary. A query traverses the graph and probes
the lists whose centroids are nearly as close as the nearest one, so the number of probes adapts to the query.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrays import (
    flatten_lists,
    list_parent_indices,
    positions_in_runs,
    concat_ranges,
    run_starts,
    to_lists,
    to_matrix,
)
from tastegrid.functions.hashing import uniform
from tastegrid.llm.centroids import CentroidGraph, normalize_rows
from tastegrid.llm.words import mix, truncate_hashes
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.ranking import top_per_group
from tastegrid.operators.sizing import repartition_by_id, partition_count_for_work
from tastegrid.sources.workspace import (
    materialize,
    materialize_with_count,
    summary_table,
)

# Target shard size. A task holds one shard's postings in memory while streaming that shard's queries.
SHARD_BYTES = 16 << 20
_SCORES_PER_STEP = 1 << 16
_VECTORS_PER_BATCH = 256
_MIN_SAMPLES_PER_LIST = 8
# 128-bit digest used to detect duplicate embeddings.
_EMBEDDING_DIGEST_SQL = "unhex(lpad(hex(xxhash64(0, embedding)), 16, '0') || lpad(hex(xxhash64(1, embedding)), 16, '0'))"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. Centroids are fitted on the vectors with the smallest id hashes, up to `sample_bytes`.

    `list_size` is the target posting list size before replication; lists exceed it when the sample cannot support more
    centroids. The probe ratio is calibrated so that trial queries on the sample reach a recall@10 of `target_recall`.
    """

    sample_bytes: int = 16 << 20
    list_size: int = 64
    max_replicas: int = 4
    target_recall: float = 0.99


@dataclass(frozen=True)
class VectorIndex:
    """A centroid graph and materialized `postings` (`vec_id`, `embedding`, `lists`, `digest`) for all valid vectors."""

    width: int
    graph: CentroidGraph | None
    postings: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Build an index from the `vec_id` and `embedding` columns. Other columns are ignored; the input may be empty.

        Rows are dropped if the id is null, or the vector is null, all zeros, contains a null or non-finite value, or
        does not have the most common dimension. For duplicate ids, the smallest vector is kept.
        """
        width_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("width"))
            .count()
        )
        most_common = width_counts.orderBy(F.desc("count"), "width").first()
        if most_common is None:
            return cls(0, None, _filter_valid_vectors(vectors))
        width = most_common.width
        deduplicated, n_rows = materialize_with_count(
            _deduplicate_vectors(vectors, width)
        )

        sample_size = max(1, settings.sample_bytes // (4 * width))
        sample_key = F.expr(uniform("vec_id")) * n_rows
        sampled = (
            deduplicated.filter(sample_key < 2 * sample_size + 100)
            .orderBy(sample_key)
            .limit(sample_size)
            .toArrow()
        )
        sample = normalize_rows(to_matrix(sampled["embedding"], width)).astype(
            np.float32
        )
        n_lists = max(
            1, min(n_rows // settings.list_size, len(sample) // _MIN_SAMPLES_PER_LIST)
        )
        graph = CentroidGraph.fit(sample, n_lists, settings.max_replicas).calibrated(
            sample, 10, settings.target_recall
        )

        def assign_posting_lists(
            batch: pa.RecordBatch, unit_vectors: np.ndarray
        ) -> pa.RecordBatch:
            list_ids = graph.lists_of(unit_vectors)
            assigned = list_ids >= 0
            return batch.append_column(
                "lists",
                to_lists(
                    pa.array(list_ids[assigned], pa.int32()), assigned.sum(axis=1)
                ),
            )

        postings = _map_vectors(
            deduplicated, width, assign_posting_lists, "lists array<int>"
        )
        return cls(
            width,
            graph,
            materialize(postings.withColumn("digest", F.expr(_EMBEDDING_DIGEST_SQL))),
        )

    def search(self, queries: DataFrame, k: int, exhaustive: bool = False) -> DataFrame:
        """Return the top `k` neighbours per query (`vec_id`, `embedding`) as `query_id`, `rank`, `vec_id` and `score`.

        The score is the double-precision cosine similarity of the original vectors; ties go to the smaller id.
        Self-matches are excluded, and queries that `build` would drop return no rows. `exhaustive` probes every list.
        """
        graph, width = self.graph, self.width
        if graph is None:
            return _rank_results(
                summary_table(queries.sparkSession, [], _RESULT_SCHEMA), k
            )
        graph = replace(graph, probe_ratio=np.inf) if exhaustive else graph
        # Duplicate vectors tie, so only their `k` smallest ids can rank. Keep one extra in case one is a self-match.
        candidates = _limit_duplicate_postings(self.postings, k + 1)
        layout = _Layout.of(candidates, len(graph.centroids), width)

        def route_queries(
            batch: pa.RecordBatch, unit_vectors: np.ndarray
        ) -> pa.RecordBatch:
            return layout.place_queries(
                batch, *graph.probes(unit_vectors, is_long=layout.sizes > k)
            )

        routing_schema = "shard int, lists array<int>"
        postings = _map_vectors(
            candidates,
            width,
            lambda batch, _: layout.place_postings(batch),
            routing_schema,
        )
        probes = _map_vectors(
            _deduplicate_vectors(queries, width), width, route_queries, routing_schema
        )
        combined = postings.withColumn("is_query", F.lit(False)).union(
            probes.withColumn("is_query", F.lit(True))
        )
        sharded = repartition_by_id(
            combined, "shard", layout.n_shards
        ).sortWithinPartitions("shard", "is_query")
        return _rank_results(
            sharded.mapInArrow(
                lambda batches: _search_shards(batches, width, k), _RESULT_SCHEMA
            ),
            k,
        )

    def measured_recall(self, queries: DataFrame, k: int) -> float | None:
        """Return the recall@k of `search`, or None if there are no true neighbours. Runs a brute-force search."""
        retrieved = self.search(queries, k).select(
            "query_id", "vec_id", F.lit(1).alias("is_found")
        )
        ground_truth = self.search(queries, k, exhaustive=True).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(F.avg(F.coalesce("is_found", F.lit(0)))).first()[0]


@dataclass(frozen=True)
class _Layout:
    """A shard layout that concatenates the posting lists and splits them into equal-sized shards.

    This mitigates skew: an oversized list, such as a dense cluster of similar vectors, spans several shards.
    """

    firsts: np.ndarray
    sizes: np.ndarray
    n_shards: int
    shard_size: int

    @classmethod
    def of(cls, postings: DataFrame, n_lists: int, width: int) -> "_Layout":
        list_counts = (
            postings.selectExpr("explode(lists) as list")
            .groupBy("list")
            .count()
            .toArrow()
        )
        sizes = np.zeros(n_lists, np.int64)
        sizes[np.asarray(list_counts["list"])] = list_counts["count"]
        n_shards = partition_count_for_work(
            postings.sparkSession, sizes.sum() * width * 8, SHARD_BYTES
        )
        return cls(
            np.cumsum(sizes) - sizes, sizes, n_shards, math.ceil(sizes.sum() / n_shards)
        )

    def place_postings(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Assign each posting to one of its list's shards by hashing its id."""
        rows = list_parent_indices(batch["lists"])
        list_ids = flatten_lists(batch["lists"])
        id_hashes = truncate_hashes(mix(np.asarray(batch["vec_id"]).view(np.uint64)))
        shards = (
            self.firsts[list_ids] + id_hashes[rows] % self.sizes[list_ids]
        ) // self.shard_size
        return self._by_shard(batch, rows, list_ids, shards)

    def place_queries(
        self, batch: pa.RecordBatch, rows: np.ndarray, list_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Replicate each query to every shard of the lists it probes."""
        first_shards = self.firsts[list_ids] // self.shard_size
        counts = (
            (self.firsts[list_ids] + self.sizes[list_ids] - 1) // self.shard_size
            - first_shards
            + 1
        )
        return self._by_shard(
            batch,
            np.repeat(rows, counts),
            np.repeat(list_ids, counts),
            concat_ranges(first_shards, counts),
        )

    def _by_shard(
        self,
        batch: pa.RecordBatch,
        rows: np.ndarray,
        list_ids: np.ndarray,
        shards: np.ndarray,
    ):
        """Return one row per vector and `shard`, with the vector's list ids for that shard in `lists`."""
        order = np.lexsort((shards, rows))
        starts = run_starts((rows * self.n_shards + shards)[order])
        routed = batch.select(["vec_id", "embedding"]).take(rows[order[starts]])
        shard_lists = to_lists(
            pa.array(list_ids[order], pa.int32()), np.diff(starts, append=len(order))
        )
        routed = routed.append_column(
            "shard", pa.array(shards[order[starts]], pa.int32())
        )
        return routed.append_column("lists", shard_lists)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return vectors.selectExpr("bigint(vec_id) as vec_id", "embedding").filter(
        f"vec_id is not null and {is_finite} and exists(embedding, x -> x != 0)"
    )


def _deduplicate_vectors(vectors: DataFrame, width: int) -> DataFrame:
    return top_per_group(
        _filter_valid_vectors(vectors).filter(F.size("embedding") == width),
        ["vec_id"],
        ["embedding"],
        1,
    ).drop("pos")


def _limit_duplicate_postings(postings: DataFrame, max_copies: int) -> DataFrame:
    """Keep the postings with the `max_copies` smallest ids per distinct vector. Only digests and ids are ranked."""
    ranked = top_per_group(
        postings.select("digest", "vec_id"), ["digest"], ["vec_id"], max_copies + 1
    )
    cutoffs = materialize(
        ranked.filter(F.col("pos") > max_copies).selectExpr(
            "digest", "vec_id as first_spare"
        )
    )
    with_cutoffs = join_dimensions(postings, {"digest": cutoffs}, "left")
    return with_cutoffs.filter("first_spare is null or vec_id < first_spare").drop(
        "digest", "first_spare"
    )


def _map_vectors(
    vectors: DataFrame, width: int, transform: Callable, added_schema: str
) -> DataFrame:
    """Apply `transform` to small batches and their unit vectors, producing `vec_id`, `embedding` and `added_schema`."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                chunk = batch[start : start + _VECTORS_PER_BATCH]
                yield transform(
                    chunk, normalize_rows(to_matrix(chunk["embedding"], width))
                )

    base_schema = vectors.select("vec_id", "embedding").schema.toNullable()
    return vectors.mapInArrow(map_batches, f"{base_schema.toDDL()}, {added_schema}")


def _rank_results(matches: DataFrame, k: int) -> DataFrame:
    top_k = top_per_group(
        matches.distinct(), ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _search_shards(
    batches: Iterator[pa.RecordBatch], width: int, k: int
) -> Iterator[pa.RecordBatch]:
    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = 2 * np.asarray(batch["shard"], np.int64) + np.asarray(
                batch["is_query"]
            )
            starts = run_starts(keys)
            yield from (
                (keys[start], batch[start:end])
                for start, end in zip(starts, [*starts[1:], len(keys)])
            )

    shard, postings = None, None
    for key, chunks in groupby(split_by_key(), key=lambda pair: pair[0]):
        if key % 2 == 0:
            shard, postings = key // 2, _Listed.of(
                pa.concat_batches([chunk for _, chunk in chunks]), width
            )
        elif key // 2 == shard:
            yield from (
                _top_k_in_shard(_Listed.of(chunk, width), postings, k)
                for _, chunk in chunks
            )


@dataclass(frozen=True)
class _Listed:
    """Vectors with their ids and L2 norms, and a mapping from posting list id to row indices."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    rows_of: dict[int, np.ndarray]

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int) -> "_Listed":
        list_ids = flatten_lists(batch["lists"])
        vectors = to_matrix(batch["embedding"], width)
        order = np.argsort(list_ids)
        starts = run_starts(list_ids[order])
        rows_by_list = dict(
            zip(
                list_ids[order][starts],
                np.split(list_parent_indices(batch["lists"])[order], starts[1:]),
            )
        )
        return cls(
            np.asarray(batch["vec_id"]),
            vectors,
            np.sqrt((vectors * vectors).sum(axis=1)),
            rows_by_list,
        )

    def units(self, rows: np.ndarray) -> np.ndarray:
        return self.vectors[rows] / self.lengths[rows, None]


def _top_k_in_shard(queries: _Listed, postings: _Listed, k: int) -> pa.RecordBatch:
    """Select top-k candidates by matrix multiplication, then rescore them pairwise so identical vectors tie exactly."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    thresholds = np.full(len(queries.ids), -2.0)
    for list_id in queries.rows_of.keys() & postings.rows_of.keys():
        posting_rows = postings.rows_of[list_id]
        query_rows = queries.rows_of[list_id]
        unit_vectors = postings.units(posting_rows)
        step = max(1, _SCORES_PER_STEP // len(posting_rows))
        for rows in np.split(query_rows, range(step, len(query_rows), step)):
            approx_scores = np.where(
                queries.ids[rows, None] == postings.ids[posting_rows],
                -np.inf,
                queries.units(rows) @ unit_vectors.T,
            )
            if len(posting_rows) >= k:
                thresholds[rows] = np.maximum(
                    thresholds[rows], np.partition(approx_scores, -k)[:, -k] - 1e-9
                )
            query_idx, posting_idx = np.nonzero(approx_scores >= thresholds[rows, None])
            query_idx = rows[query_idx]
            posting_idx = posting_rows[posting_idx]
            dot_products = (
                queries.vectors[query_idx] * postings.vectors[posting_idx]
            ).sum(axis=1)
            scores = dot_products / (
                queries.lengths[query_idx] * postings.lengths[posting_idx]
            )
            matches.append(
                _top(queries.ids[query_idx], postings.ids[posting_idx], scores, k)
            )
    return pa.record_batch(
        list(_top(*map(np.concatenate, zip(*matches)), k)),
        ["query_id", "vec_id", "score"],
    )


def _top(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Keep the `k` highest-scoring distinct ids for each query."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[np.union1d(run_starts(query_ids[order]), run_starts(ids[order]))]
    order = order[positions_in_runs(query_ids[order]) < k]
    return query_ids[order], ids[order], scores[order]
