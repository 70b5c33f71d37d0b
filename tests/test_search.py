"""Tests comparing exact and approximate top-k vector search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.operators import search, similarity
from tastegrid.operators.scoring import Shard, TopK
from tastegrid.plans.serving import (
    approx_similar_users,
    approx_top_products,
    user_taste_segments,
)
from tests.helpers import assert_same_rows, brute_force_top_k, group_by_key, vectors
from tests.samples import write_folder


def random_vectors(seed: int, count: int) -> dict:
    """Generate vectors with widely varying norms, including a zero vector and many duplicates."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(count, 10)) * rng.lognormal(size=(count, 1))
    matrix[count // 2 :] = matrix[rng.integers(0, 1 + count // 20, count - count // 2)]
    matrix[:1] = 0
    return dict(zip(rng.permutation(count).tolist(), matrix))


def as_table(id_column: str, vectors_by_id: dict) -> pa.Table:
    schema = pa.schema({id_column: pa.int64(), "features": pa.list_(pa.float64())})
    return pa.table([list(vectors_by_id), list(vectors_by_id.values())], schema=schema)


def random_pairs(queries: dict, entries: dict) -> list[tuple]:
    """Sample about 10% of the (query, entry) pairs, plus every pair for query 1."""
    rng = np.random.default_rng(0)
    return [
        (query, entry)
        for query in queries
        for entry in entries
        if query == 1 or rng.random() < 0.1
    ]


@pytest.mark.parametrize(
    "n_queries, n_entries, k",
    [(1100, 601, 3), (3, 2000, 20), (7, 2, 3), (4, 0, 1), (0, 5, 1)],
)
def test_shard_returns_top_k_and_breaks_ties_by_id(n_queries, n_entries, k):
    queries = random_vectors(1, n_queries)
    entries = random_vectors(2, n_entries)
    excluded = random_pairs(queries, entries)
    excluded_by_query = group_by_key(excluded)
    query_table = as_table("query", queries)
    query_table = query_table.append_column(
        "excluded",
        pa.array([excluded_by_query[query] for query in queries], pa.list_(pa.int64())),
    )

    results = (
        Shard(as_table("id", entries), TopK(k, 10)).answer(query_table).to_pylist()
    )
    actual = [
        (row["query"], pos, *match.values())
        for row in results
        for pos, match in enumerate(row["matches"], 1)
    ]
    assert_same_rows(actual, brute_force_top_k(queries, entries, k, excluded))


@pytest.mark.parametrize("n_queries, n_entries", [(300, 40), (40, 300), (300, 300)])
def test_search_is_exact_when_either_table_exceeds_shard_size(
    spark, monkeypatch, n_queries, n_entries
):
    monkeypatch.setattr(search, "SHARD_BYTES", 5000)
    queries = random_vectors(3, n_queries)
    entries = random_vectors(4, n_entries)
    excluded = random_pairs(queries, entries)
    tables = spark.createDataFrame(as_table("query", queries)), spark.createDataFrame(
        as_table("id", entries)
    )
    actual = search.top_matches(*tables, TopK(4, 10), spark.createDataFrame(excluded))
    assert actual.count() == n_queries
    assert_same_rows(
        search.flatten_matches(actual, "query", "id"),
        brute_force_top_k(queries, entries, 4, excluded),
    )


def check_matches_and_get_precision(
    rows: list, queries: dict, entries: dict, k: int, skip_self: bool = False
) -> float:
    """Assert that each query has k distinct, sorted and correctly scored matches, and return precision@k."""
    matrix = np.array(list(entries.values()))
    matches_by_query = group_by_key((row[0], row) for row in sorted(rows))
    assert matches_by_query.keys() == queries.keys()
    n_hits = 0
    for query, matches in matches_by_query.items():
        _, ranks, ids, scores = zip(*matches)
        assert (
            ranks == tuple(range(1, k + 1))
            and len(set(ids) - ({query} if skip_self else set())) == k
        )
        assert matches == sorted(matches, key=lambda row: (-row[3], row[2]))
        np.testing.assert_allclose(
            scores, [queries[query] @ entries[entry] for entry in ids], atol=1e-9
        )
        n_hits += sum(
            score >= np.sort(matrix @ queries[query])[-k - skip_self] - 1e-6
            for score in scores
        )
    return n_hits / len(rows)


def test_approx_search_has_high_precision(spark, typical_dir):
    users = vectors(typical_dir, "user_factors")
    products = vectors(typical_dir, "product_factors")
    assert (
        check_matches_and_get_precision(
            approx_top_products(spark, typical_dir).collect(), users, products, 3
        )
        >= 0.95
    )


def test_approx_search_finds_niche_product_for_outlier_users(spark, tmp_path):
    rng = np.random.default_rng(1)
    niche = [0.0] * 9 + [1.0]
    users = [(key, [*rng.uniform(0, 1, 9), 0.0]) for key in range(6000)] + [
        (-1, niche),
        (-2, niche),
    ]
    products = [(key, [*rng.uniform(1, 2, 9), 0.5]) for key in range(600)] + [
        (9999, niche)
    ]
    top_products = approx_top_products(
        spark, write_folder(tmp_path, user_factors=users, product_factors=products)
    )
    assert_same_rows(
        top_products.filter("product_id = 9999"),
        [(-1, 1, 9999, 1.0), (-2, 1, 9999, 1.0)],
    )


def test_approx_search_handles_zero_vectors_and_ties(spark, awkward_dir):
    users = vectors(awkward_dir, "user_factors")
    products = vectors(awkward_dir, "product_factors")
    assert_same_rows(
        approx_top_products(spark, awkward_dir), brute_force_top_k(users, products)
    )


def load_unit_user_vectors(data_dir: str) -> dict:
    return {
        user: row / np.linalg.norm(row)
        for user, row in vectors(data_dir, "user_factors").items()
        if row.any()
    }


def test_similar_users_has_high_precision_when_probing_few_cells(
    spark, typical_dir, monkeypatch
):
    monkeypatch.setattr(similarity, "MIN_VECTORS_PER_CELL", 1)
    rows = approx_similar_users(spark, typical_dir).collect()
    unit_vectors = load_unit_user_vectors(typical_dir)
    assert (
        0.9
        <= check_matches_and_get_precision(
            rows, unit_vectors, unit_vectors, 5, skip_self=True
        )
        < 1
    )


def test_similar_users_handles_duplicate_vectors(spark, tmp_path, at_any_size):
    data_dir = write_folder(
        tmp_path,
        user_factors=[
            (key, row.tolist()) for key, row in random_vectors(5, 60).items()
        ],
    )
    rows = approx_similar_users(spark, data_dir).collect()
    unit_vectors = load_unit_user_vectors(data_dir)
    assert (
        check_matches_and_get_precision(
            rows, unit_vectors, unit_vectors, 5, skip_self=True
        )
        == 1
    )


def check_segments(spark, data_dir: str, n_segments: int) -> float:
    """Assert the clustering invariants and return the fraction of unexplained variance."""
    users = vectors(data_dir, "user_factors")
    products = vectors(data_dir, "product_factors")
    rows = sorted(user_taste_segments(spark, data_dir).collect())
    members = group_by_key((row.segment_no, users[row.user_id]) for row in rows)
    assert [row.user_id for row in rows] == sorted(users) and list(members) == list(
        range(n_segments)
    )

    centroids = {segment: np.mean(group, axis=0) for segment, group in members.items()}
    top_products = {
        segment: product
        for segment, _, product, _ in brute_force_top_k(centroids, products, 1)
    }
    assert all(row.top_product_id == top_products.get(row.segment_no) for row in rows)
    points = np.array([users[row.user_id] for row in rows])
    distances = np.linalg.norm(
        points[:, None] - np.array(list(centroids.values())), axis=2
    )
    assigned_distances = distances[
        np.arange(len(rows)), [row.segment_no for row in rows]
    ]
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    return np.square(assigned_distances).mean() / points.var(axis=0).sum()


def test_segments_explain_user_factor_variance(spark, typical_dir):
    assert check_segments(spark, typical_dir, 8) < 0.8


def test_few_distinct_vectors_get_one_segment_each(spark, tmp_path):
    users = [(user, [1.0] * 10) for user in range(500)] + [
        (500 + step, [1 + 1e-6 * step] * 10) for step in (1, 2)
    ]
    assert (
        check_segments(
            spark, write_folder(tmp_path, user_factors=[*users, (-1, [1e6] * 10)]), 4
        )
        < 1e-9
    )
