"""Tagging hot keys must not shuffle the ratings when the keys can be broadcast."""

import pytest

from tastegrid.operators import sweeps
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("are_many", [False, True])
def test_hot_keys_are_broadcast_unless_over_limit(
    spark, as_if_huge, monkeypatch, capsys, are_many
):
    if are_many:
        monkeypatch.setattr(sweeps, "_MAX_BROADCAST_IDS", 0)
    cells = spark.range(60).selectExpr(
        "least(id, 40) as user_id", "greatest(id, 29) as item_id"
    )
    with_counts = sweeps._with_hot_key_counts(cells, 60, 12).select(
        "user_id", "item_id", "user_heat", "item_heat"
    )
    with_counts.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == are_many
    assert_same_rows(
        with_counts,
        [
            (min(n, 40), max(n, 29), 20.0 * (n >= 40), 30.0 * (n <= 29))
            for n in range(60)
        ],
    )
