"""When neither factor table can be broadcast, ratings must not be shuffled with user vectors attached."""

from tastegrid.operators.model import FactorModel
from tests.helpers import assert_same_rows


def test_ratings_are_shuffled_with_item_vectors_only(spark, as_if_huge, capsys):
    users = spark.range(9).selectExpr(
        "id as user_id", "array(float(id), 1F) as features"
    )
    items = spark.range(3).selectExpr(
        "id as item_id", "array(1F, float(id)) as features"
    )
    ratings = spark.range(10).selectExpr(
        "id as user_id", "id % 3 as item_id", "1 + id % 5 as rating"
    )
    predictions = FactorModel(users, items, 2).predict(ratings)
    predictions.explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert [node for node in shuffles if "rating#" in node and "item_vector#" in node]
    assert not [
        node for node in shuffles if "rating#" in node and "user_vector#" in node
    ]
    assert_same_rows(
        predictions,
        [(user, user % 3, 1 + user % 5, float(user + user % 3)) for user in range(9)],
    )
