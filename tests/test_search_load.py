"""Data materialized by a sharded search must scale with the query count, not the number of shards probed."""

from tastegrid.operators import search
from tastegrid.operators.scoring import TopK
from tests.helpers import assert_same_rows, brute_force_top_k
from tests.test_search import as_table
from tests.test_search_bounds import generate_similar_vectors, generate_gaussian_vectors


def test_query_is_materialized_once_regardless_of_shards_probed(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = search.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(search, "materialize", materialize_spy)
    monkeypatch.setattr(search, "SHARD_BYTES", 700)
    queries = generate_gaussian_vectors(4, 10)
    entries = generate_similar_vectors(5, 100)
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
    assert sum(df.count() for df in materialized_dfs if "query" in df.columns) == len(
        queries
    )
