"""Top-k search must prune most of the catalog, even when vector norms are similar or scores are tied."""

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.operators import scoring
from tastegrid.operators.scoring import Shard, TopK
from tests.helpers import assert_same_rows, brute_force_top_k, group_by_key
from tests.test_search import as_table


def generate_similar_vectors(seed: int, count: int) -> dict:
    """Generate similar-norm vectors around a common direction, like factors trained on positive ratings."""
    noise = np.random.default_rng(seed).normal(size=(count, 10)) / 4
    return dict(enumerate(1 + noise - noise.mean(axis=1, keepdims=True)))


def generate_gaussian_vectors(seed: int, count: int) -> dict:
    return dict(enumerate(np.random.default_rng(seed).normal(size=(count, 10))))


@pytest.fixture
def admitted(monkeypatch):
    """Record how many candidates each search step merges into the top-k results."""
    counts, original_admit = [], Shard._admit

    def spy_admit(shard, top_k, vectors, query_indices, entry_indices):
        counts.append(len(query_indices))
        original_admit(shard, top_k, vectors, query_indices, entry_indices)

    monkeypatch.setattr(Shard, "_admit", spy_admit)
    return counts


def check_top_k(queries: dict, entries: dict, excluded: list[tuple]) -> None:
    excluded_by_query = group_by_key(excluded)
    excluded_ids = pa.array(
        [excluded_by_query.get(query) for query in queries], pa.list_(pa.int64())
    )
    query_table = as_table("query", queries).append_column("excluded", excluded_ids)
    results = (
        Shard(as_table("id", entries), TopK(3, 10)).answer(query_table).to_pylist()
    )
    actual = [
        (row["query"], pos, *match.values())
        for row in results
        for pos, match in enumerate(row["matches"], 1)
    ]
    assert_same_rows(actual, brute_force_top_k(queries, entries, 3, excluded))


def test_search_prunes_most_vectors_with_similar_norms(monkeypatch, admitted):
    monkeypatch.setattr(scoring, "_SCORES_PER_STEP", 1000)
    check_top_k(
        generate_gaussian_vectors(1, 5), generate_similar_vectors(2, 40_000), []
    )
    assert len(admitted) * 1000 < 5 * 40_000 / 2


def test_ties_from_zero_and_duplicate_vectors_consider_only_smallest_ids(admitted):
    entries = generate_similar_vectors(3, 1000) | {
        key: np.zeros(10) for key in range(1000, 5000)
    }
    queries = {0: np.zeros(10), 1: np.zeros(10), 2: -np.ones(10), 3: -np.ones(10)}
    check_top_k(
        queries,
        entries,
        [(1, 0), (1, 2), (3, 4999), *((3, key) for key in range(1000, 1010))],
    )
    assert sum(admitted) < 100
