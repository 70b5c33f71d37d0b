"""Compare the rating history's connected components, k-core, SVD and sketch estimates with reference results."""

from collections import Counter

import numpy as np
import pytest

from tastegrid.plans import profiles
from tastegrid.plans.monitoring import approx_error_quantiles
from tastegrid.sources.models import ModelRegistry
from tests.helpers import (
    assert_same_rows,
    complete_shop_ratings,
    collect_factors,
    group_by_key,
    usable_history,
    vectors,
)
from tests.samples import read_table, write_folder


def pair_means(data_dir: str) -> dict:
    ratings_by_pair = group_by_key(
        ((user, item), rating) for user, item, rating in usable_history(data_dir)
    )
    return {pair: float(np.mean(values)) for pair, values in ratings_by_pair.items()}


def reference_connected_components(data_dir: str) -> list[tuple]:
    component_by_node = {}
    for user, item, _ in read_table(data_dir, "cleaned_ratings"):
        if user is not None and item is not None:
            endpoints = [("user", user), ("item", item)]
            merged = frozenset(endpoints).union(
                *(component_by_node.get(endpoint, ()) for endpoint in endpoints)
            )
            component_by_node |= dict.fromkeys(merged, merged)
    members = {
        component: group_by_key(component) for component in component_by_node.values()
    }
    return [
        (
            *node,
            min(members[component]["item"]),
            len(members[component]["user"]),
            len(members[component]["item"]),
        )
        for node, component in component_by_node.items()
    ]


def reference_k_core(data_dir: str) -> list[tuple]:
    edges = pair_means(data_dir)
    while True:
        user_degrees, item_degrees = Counter(user for user, _ in edges), Counter(
            item for _, item in edges
        )
        remaining_edges = {
            (user, item): rating
            for (user, item), rating in edges.items()
            if min(user_degrees[user], item_degrees[item]) >= 5
        }
        if remaining_edges == edges:
            return [
                (user, item, rating, user_degrees[user], item_degrees[item])
                for (user, item), rating in edges.items()
            ]
        edges = remaining_edges


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write a graph with a long banded subgraph attached to a dense block, plus a long disconnected path.

    K-core peeling removes the band progressively, starting from its unattached end.
    """
    band_edges = [
        (f"u{user}", f"i{user + offset}", "3")
        for user in range(200)
        for offset in range(5)
    ]
    block_edges = [
        (f"b{user}", f"i{200 + item}", "4") for user in range(6) for item in range(6)
    ]
    path_edges = [
        (f"p{user:03}", f"q{user + offset:03}", "5")
        for user in range(150)
        for offset in range(2)
    ]
    return write_folder(
        tmp_path_factory.mktemp("chain"),
        cleaned_ratings=band_edges + block_edges + path_edges,
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "chain_dir"])
def test_connected_components_match_reference(spark, request, at_any_size, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        profiles.rating_graph_components(spark, data_dir),
        reference_connected_components(data_dir),
    )


@pytest.mark.parametrize("folder", ["small_dir", "chain_dir"])
def test_k_core_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        profiles.rating_graph_core(spark, data_dir), reference_k_core(data_dir)
    )


def test_k_core_handles_edge_case_rows(spark, awkward_dir, at_any_size):
    assert_same_rows(
        profiles.rating_graph_core(spark, awkward_dir), reference_k_core(awkward_dir)
    )


def check_singular_triplets(spark, data_dir: str, output_dir, n_values: int) -> None:
    rows = sorted(profiles.truncated_svd(spark, data_dir, str(output_dir)).collect())
    users, items = collect_factors(
        ModelRegistry(spark, f"{output_dir}/singular_vectors").load()
    )
    mean_ratings = pair_means(data_dir)
    matrix = np.array(
        [[mean_ratings.get((user, item), 0.0) for item in items] for user in users]
    )
    assert (set(users), set(items)) == tuple(map(set, zip(*mean_ratings)))

    exact_values = np.linalg.svd(matrix, compute_uv=False)[:n_values]
    expected = np.column_stack(
        [
            np.arange(n_values) + 1,
            exact_values,
            exact_values**2 / np.square(matrix).sum(),
        ]
    )
    np.testing.assert_allclose(rows, expected, rtol=1e-4)
    left = np.array(list(users.values()))
    right = np.array(list(items.values()))
    np.testing.assert_allclose(
        [left.T @ left, right.T @ right], [np.eye(n_values)] * 2, atol=1e-4
    )
    np.testing.assert_allclose(matrix @ right / exact_values, left, atol=5e-3)


def test_svd_handles_edge_case_rows(spark, awkward_dir, tmp_path, at_any_size):
    check_singular_triplets(spark, awkward_dir, tmp_path, 10)


def test_svd_handles_widely_separated_and_repeated_singular_values(spark, tmp_path):
    history = [
        ("big", "big", "100000"),
        ("a", "a", "3"),
        ("b", "b", "3"),
        ("zero", "zero", "0"),
    ]
    history += [(user, f"wide{item}", "1") for user in "xy" for item in range(90)]
    check_singular_triplets(
        spark, write_folder(tmp_path, cleaned_ratings=history), tmp_path, 4
    )


def test_svd_handles_clustered_singular_values(spark, tmp_path):
    rng = np.random.default_rng(0)
    history = [
        (f"u{user}", f"i{item}", "4")
        for item in range(900)
        for user in rng.choice(300, 5, replace=False)
    ]
    check_singular_triplets(
        spark, write_folder(tmp_path, cleaned_ratings=history), tmp_path, 10
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "typical_dir"])
class TestSketches:
    @pytest.fixture
    def data_dir(self, request, folder):
        return request.getfixturevalue(folder)

    def test_cardinality_estimates(self, spark, data_dir):
        history = [
            row[:2]
            for row in read_table(data_dir, "cleaned_ratings")
            if None not in row[:2]
        ]
        feed = [
            row[1:3]
            for row in read_table(data_dir, "rating_feed")
            if None not in row[1:3]
        ]
        estimates = {
            row.source: row
            for row in profiles.approx_matrix_size(spark, data_dir).collect()
        }
        for source, pairs in {
            "history": history,
            "feed": feed,
            "both": history + feed,
        }.items():
            assert estimates[source].n_rows == len(pairs)
            assert estimates[source][2:] == pytest.approx(
                [len(set(ids)) for ids in (*zip(*pairs), pairs)], rel=0.05
            )

    def test_frequent_items(self, spark, data_dir):
        counts = Counter(
            item
            for _, item, _ in read_table(data_dir, "cleaned_ratings")
            if item is not None
        )
        rows = profiles.approx_frequent_items(spark, data_dir).collect()
        total = counts.total()
        required, allowed = (
            {item for item in counts if counts[item] >= support * total}
            for support in (0.002, 0.001)
        )
        assert required <= {row.asin for row in rows} <= allowed
        assert all(
            row.n_total == total
            and abs(row.approx_rows - counts[row.asin]) <= total / 1000
            for row in rows
        )

    def test_error_percentiles(self, spark, data_dir):
        users = vectors(data_dir, "user_factors")
        products = vectors(data_dir, "product_factors")
        known_ratings = [
            row
            for row in complete_shop_ratings(data_dir)
            if row[0] in users and row[1] in products
        ]
        errors = np.array(
            [
                rating - users[user] @ products[product]
                for user, product, rating in known_ratings
            ]
        )
        rows = sorted(approx_error_quantiles(spark, data_dir).collect())
        assert [row[:2] for row in rows] == [
            (pct, len(errors)) for pct in (1, 5, 25, 50, 75, 95, 99)
        ]
        for pct, _, value in rows:
            assert (
                100 * np.mean(errors < value - 1e-9) - 0.5
                <= pct
                <= 100 * np.mean(errors <= value + 1e-9) + 0.5
            )
