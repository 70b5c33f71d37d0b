"""Small test cases with hand-computed results, independent of the reference SQL for the same queries."""

import math
import random

from tastegrid.plans import loading, monitoring, serving
from tests.helpers import assert_same_rows
from tests.samples import write_folder

# Item x is rated by three users, y by two of those users, and z by one of them plus a fourth user.
HISTORY = [
    (user, item, None)
    for item, users in {"x": "abc", "y": "abb", "z": "cd"}.items()
    for user in users
]


def pad_vectors(vectors: dict) -> list[tuple]:
    return [(key, [*vector, *[0.0] * 8]) for key, vector in vectors.items()]


def test_saved_model_ranking_metrics(spark, tmp_path):
    users = pad_vectors({1: (1.0, 0.0), 2: (1.0, 0.0), 3: (1.0, 0.0)})
    products = pad_vectors({n: (-n, 0.0) for n in range(1, 6)})
    # Products rank 1, 2, 3, 4, 5 for every user in the model. Relevant products: 2 and 99 (unknown) for user 1, 4 for user 2.
    ratings = [(1, 2, 5), (1, 2, 4), (1, 99, 4), (2, 4, 4), (3, 1, 3), (8, 1, 5)]
    data_dir = write_folder(
        tmp_path, ratings=ratings, user_factors=users, product_factors=products
    )
    user1_ndcg = 1 / math.log2(3) / (1 + 1 / math.log2(3))
    user2_ndcg = 1 / math.log2(5)
    expected = [
        (3, 2, 1 / 6, 1 / 4, 1 / 2, user1_ndcg / 2),
        (10, 2, 1 / 10, 3 / 4, 1.0, (user1_ndcg + user2_ndcg) / 2),
    ]
    assert_same_rows(monitoring.saved_model_ranking_metrics(spark, data_dir), expected)


def test_recommendation_reasons(spark, tmp_path):
    products = pad_vectors({1: (2.0, 0.0), 2: (1.0, 1.0), 3: (0.0, 1.0), 4: (5.0, 0.0)})
    ratings = [(7, 2, 4), (7, 3, 5), (7, 4, 3)]
    data_dir = write_folder(
        tmp_path,
        ratings=ratings,
        user_factors=pad_vectors({7: (1.0, 0.0)}),
        product_factors=products,
    )
    # Product 4 has cosine similarity 1 with product 1, but its rating is too low to count as liked.
    assert_same_rows(
        serving.recommendation_reasons(spark, data_dir), [(7, 1, 1, 2, math.sqrt(0.5))]
    )


def test_rating_files_schema(spark, tmp_path):
    csv_lines = ["userId,productId,rating", '2147483648,"7",4.5\r', "1,,4", "too,few"]
    data_dir = write_folder(
        tmp_path,
        rating_lines=[
            ("a", line_number, line) for line_number, line in enumerate(csv_lines, 1)
        ],
    )
    expected = [
        ("a", 1, "bigint", 2, 0),
        ("a", 2, "int", 1, 1),
        ("a", 3, "double", 2, 0),
    ]
    assert_same_rows(loading.rating_files_schema(spark, data_dir), expected)
