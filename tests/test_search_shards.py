"""When a catalog is too large for one task, search must prune shards instead of probing all of them per query."""

from tastegrid.operators import search
from tastegrid.operators.scoring import TopK
from tests.helpers import assert_same_rows, brute_force_top_k
from tests.test_search import as_table
from tests.test_search_bounds import generate_similar_vectors, generate_gaussian_vectors


def test_search_prunes_shards_when_vector_norms_are_similar(spark, monkeypatch):
    probes_per_shard = []
    original_search_shards = search.search_shards

    def search_shards_spy(probes_df, entries_df, top_k):
        probes_per_shard.append(
            probes_df.count() / entries_df.select("shard").distinct().count()
        )
        return original_search_shards(probes_df, entries_df, top_k)

    monkeypatch.setattr(search, "search_shards", search_shards_spy)
    monkeypatch.setattr(search, "SHARD_BYTES", 100_000)
    queries = generate_gaussian_vectors(4, 10)
    entries = generate_similar_vectors(5, 20_000)
    input_dfs = spark.createDataFrame(
        as_table("query", queries)
    ), spark.createDataFrame(as_table("id", entries))
    matches_df = search._search_with_norm_pruning(
        *input_dfs, TopK(3, 10, decimals=9), None
    )
    assert_same_rows(
        search.flatten_matches(matches_df, "query", "id"),
        brute_force_top_k(queries, entries, 3),
    )
    assert probes_per_shard[0] < len(queries) / 2
