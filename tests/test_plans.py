"""Physical plan checks that guard against scalability regressions."""

import re

import pytest
from tastegrid.plans import all_queries
from tastegrid.sources import tables


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        all_queries()[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("split_by_pair_hash", 0),
        ("split_random", 0),
        ("ratings_indexed", 0),
        ("predict_ratings", 0),
        ("item_average_rating", 1),
        ("pair_mean_ratings", 1),
        ("rating_files_schema", 1),
        ("saved_model_rmse", 1),
    ],
)
def test_relational_queries_have_expected_shuffles_and_no_python_udfs(
    plan_of, name, n_shuffles
):
    operators = re.findall(r"^\(\d+\) (\w+)", plan_of(name), re.MULTILINE)
    assert operators.count("Exchange") == n_shuffles
    assert not [
        operator for operator in operators if re.search("Python|Arrow|Pandas", operator)
    ]


def test_sampling_scans_and_shuffles_input_once(
    spark, awkward_dir, monkeypatch, capsys
):
    monkeypatch.setattr("tastegrid.operators.splitting.ROWS_PER_RUN", 50)
    sampled_df = all_queries()["split_sample_except"](spark, awkward_dir)
    sampled_df.collect()
    sampled_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == final_plan.count("ReusedExchange") == 1
    assert not re.search("Python|Arrow|Pandas", final_plan)


def test_short_dot_products_use_whole_stage_codegen(plan_of):
    assert "lambdafunction" not in plan_of("predict_ratings")


def test_scans_prune_columns_and_push_down_filters(plan_of):
    assert "ReadSchema: struct<asin:string,rating:string>" in plan_of(
        "item_average_rating"
    )
    plan = plan_of("top_unseen_products")
    assert (
        "ReadSchema: struct<user_id:bigint,product_id:bigint>" in plan
        and "IsNotNull(product_id)" in plan
    )


@pytest.mark.parametrize(
    "name", ["top_unseen_products", "product_audiences", "similar_products"]
)
def test_searches_avoid_cross_joins(plan_of, at_any_size, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", plan_of(name)
    )
