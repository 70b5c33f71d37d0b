"""Nearest-neighbor search by cosine similarity within one table of vectors (id, features)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.vectors import divide_by_scalar, norm
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.ranking import top_per_group
from tastegrid.operators.scoring import TopK
from tastegrid.operators.search import merge_matches, search_shards, top_matches
from tastegrid.sources.workspace import materialize, materialize_with_count

MIN_VECTORS_PER_CELL = 1024


def normalize_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Scale vectors to unit norm, returning `id` and `features`. Zero vectors have no direction and are dropped."""
    nonzero = (
        vectors.toDF("id", "features")
        .withColumn("length", norm("features", rank))
        .filter("length > 0")
    )
    return nonzero.select(
        "id", divide_by_scalar("features", "length", rank).alias("features")
    )


def nearest_neighbors(vectors: DataFrame, rank: int, k: int) -> DataFrame:
    """Return each vector's exact `k` nearest neighbors in the `top_matches` format, comparing scores to 9 decimals."""
    normalized = normalize_vectors(vectors, rank)
    return _drop_self_matches(
        top_matches(normalized, normalized, TopK(k + 1, rank, decimals=9)), k
    )


def approx_nearest_neighbors(
    vectors: DataFrame, rank: int, k: int, n_probes: int = 6
) -> DataFrame:
    """Return each vector's approximate `k` nearest neighbors in O(n^1.5) rather than O(n^2).

    Uses an inverted file (IVF) index: up to sqrt(n) vectors are sampled as centers, each vector is assigned
    to the cell of its nearest center, and each query probes the `n_probes` nearest cells.
    """
    # Duplicate vectors share one query, and only their smallest ids can be returned, so they cannot skew a cell.
    fingerprint = "concat(xxhash64(features), ':', hash(features)) as fingerprint"
    normalized = materialize(
        normalize_vectors(vectors, rank).selectExpr("*", fingerprint)
    )
    candidates, n_candidates = materialize_with_count(
        top_per_group(normalized, ["fingerprint"], ["id"], k + 1, position="copy_no")
    )
    n_cells = 1 + min(math.isqrt(n_candidates), n_candidates // MIN_VECTORS_PER_CELL)
    centers = (
        candidates.filter("copy_no = 1")
        .orderBy(F.xxhash64("id"), "id")
        .limit(n_cells)
        .select("id", "features")
    )

    nearest_cells = top_matches(
        candidates.select("id", "features"), centers, TopK(max(n_probes, k + 1), rank)
    )
    assignments = materialize(
        nearest_cells.selectExpr("query as id", "matches.id as cells").join(
            candidates, "id"
        )
    )
    entries = assignments.selectExpr("id", "features", "cells[0] as shard")
    probes = assignments.filter("copy_no = 1").selectExpr(
        "fingerprint as query", "features", "explode(cells) as shard"
    )
    top = TopK(k + 1, rank)
    matches = materialize(merge_matches(search_shards(probes, entries, top), top)).toDF(
        "fingerprint", "matches"
    )
    return _drop_self_matches(
        join_dimensions(normalized, {"fingerprint": matches}).withColumnRenamed(
            "id", "query"
        ),
        k,
    )


def _drop_self_matches(matches: DataFrame, k: int) -> DataFrame:
    return matches.selectExpr(
        "query",
        f"slice(filter(matches, entry -> entry.id != query), 1, {k}) as matches",
    )
