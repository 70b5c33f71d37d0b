import numpy as np
import pytest

from tastegrid.llm import queries, vector_search
from tastegrid.llm.centroids import CentroidGraph, normalize_rows
from tastegrid.llm.vector_search import IndexSettings, VectorIndex
from tests.llm.corpora import create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, score string"


def generate_clustered_vectors(n_rows, dim=16):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(40, dim))
    return (
        centers[rng.integers(40, size=n_rows)] + 0.4 * rng.normal(size=(n_rows, dim))
    ).astype(np.float32)


def compute_recall(result, vectors, k=5):
    """Return recall@k, also asserting that ranks and scores are correct. `vectors[i]` must have ID `i`."""
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    n_hits = 0
    query_ids = range(0, len(vectors), 50)
    assert {row.query_id for row in result} == set(query_ids)
    for query_id in query_ids:
        neighbors = sorted(
            (row for row in result if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        assert [row.rank for row in neighbors] == list(range(1, k + 1))
        assert [row.score for row in neighbors] == pytest.approx(
            [scores[row.vec_id] for row in neighbors], abs=1e-12
        )
        scores[query_id] = -2
        n_hits += len(
            {row.vec_id for row in neighbors}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return n_hits / (k * len(query_ids))


def test_recall_on_the_embeddings_table(spark, typical_dir):
    vectors = (
        queries.read_table(spark, typical_dir, "embeddings").orderBy("vec_id").collect()
    )
    result = queries.nearest_vectors(spark, typical_dir).collect()
    assert compute_recall(result, np.array([row.embedding for row in vectors])) >= 0.9


def test_recall_with_sampled_fit_skewed_vectors_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_BYTES", 40_000)
    vectors = generate_clustered_vectors(6000)
    vectors[::3] = vectors[0]
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [1.0] * 15,
        *([value] + [1.0] * 15 for value in (None, np.nan, np.inf, -np.inf)),
    ]
    rows += [
        *rows[:60],
        (None, rows[1][1]),
        *((10_000 + 50 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)

    index = VectorIndex.build(embeddings_df, IndexSettings(sample_bytes=2000 * 64))
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    result = index.search(queries_df, 5).collect()
    assert index.postings.count() == len(vectors)
    assert [row.vec_id for row in sorted(result) if row.query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]
    assert (
        0.95
        <= compute_recall(result, vectors)
        == pytest.approx(index.measured_recall(queries_df, 5))
    )


def test_prunes_duplicate_vectors_that_cannot_rank_in_top_k(spark, monkeypatch):
    vectors = generate_clustered_vectors(3000)
    vectors[1000:] = vectors[1000]
    embeddings_df = create_df(
        spark,
        [(n, vector.tolist()) for n, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    posting_counts = []
    build_layout = vector_search._Layout.of

    def spy_build_layout(postings_df, *sizes):
        posting_counts.append(postings_df.count())
        return build_layout(postings_df, *sizes)

    monkeypatch.setattr(vector_search._Layout, "of", spy_build_layout)
    result = (
        VectorIndex.build(embeddings_df)
        .search(embeddings_df.filter("vec_id % 50 = 0"), 5, exhaustive=True)
        .collect()
    )
    assert posting_counts == [1006] and compute_recall(result, vectors) == 1


def test_clustered_vectors_yield_balanced_posting_lists_and_few_probes():
    unit_vectors = normalize_rows(generate_clustered_vectors(20_000))
    graph = CentroidGraph.fit(unit_vectors, 300, max_replicas=4).calibrated(
        unit_vectors, 10, 0.99
    )
    list_ids = graph.lists_of(unit_vectors)
    list_sizes = np.bincount(list_ids[list_ids >= 0])
    assert (
        len(unit_vectors) < list_sizes.sum()
        and list_sizes.max() < 2.5 * list_sizes.mean()
    )
    query_indices, probed_list_ids = graph.probes(unit_vectors[-500:])
    assert len(probed_list_ids) / 500 < 0.05 * len(list_sizes)
    assert (
        np.mean(
            [
                list_ids[-500 + i, 0] in probed_list_ids[query_indices == i]
                for i in range(500)
            ]
        )
        > 0.99
    )


def test_probing_expands_to_nearest_long_posting_list():
    centroids = normalize_rows(
        np.array([[1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [-1.0, 0.0]])
    )
    graph = CentroidGraph(
        centroids, np.tile(np.arange(4), (4, 1)), max_replicas=1, probe_ratio=1.1
    )
    assert graph.probes(centroids[:1])[1].tolist() == [0]
    assert graph.probes(centroids[:1], is_long=np.array([False, False, True, True]))[
        1
    ].tolist() == [0, 1, 2]


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, n_rows):
    embeddings_df = create_df(
        spark,
        [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 2.0])][:n_rows],
        EMBEDDINGS_SCHEMA,
    )
    result = VectorIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 0"), 5
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(map(tuple, result.collect())) == (
        [(0, 1, 2, 0.0), (0, 2, 1, -1.0)] if n_rows == 3 else []
    )
