"""A factor model: one vector per user and per item, whose dot product predicts a rating."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tastegrid.functions.vectors import dot
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.sides import ITEM, SIDES, USER, Side
from tastegrid.operators.sizing import is_broadcastable

DEFAULT_RANK = 10


@dataclass(frozen=True)
class FactorModel:
    """Factor tables `users` (`user_id`, `features`) and `items` (`item_id`, `features`). Fitting adds `n_ratings`."""

    users: DataFrame
    items: DataFrame
    rank: int

    @property
    def factors(self) -> dict[Side, DataFrame]:
        """The user and item factor tables, keyed by side."""
        return {USER: self.users, ITEM: self.items}

    def vectors(self, side: Side) -> DataFrame:
        """Return the ids of `side` with their `user_vector` or `item_vector`."""
        return self.factors[side].selectExpr(side.id, f"features as {side.kind}_vector")

    def with_vectors(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add `user_vector` and `item_vector`. Rows with an unknown id are dropped, or get nulls if `keep_unknown`."""
        # The first vector joined is shuffled by the second join, where only repeated values compress. Items repeat more often.
        join_order = SIDES if is_broadcastable(self.vectors(ITEM)) else (ITEM, USER)
        return join_dimensions(
            pairs,
            {side.id: self.vectors(side) for side in join_order},
            "left" if keep_unknown else "inner",
        )

    def prediction(self) -> Column:
        """Return the unclamped predicted rating for a row with both vectors."""
        return dot("user_vector", "item_vector", self.rank)

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add `prediction`. Rows with an unknown id are dropped, or get a null prediction if `keep_unknown`."""
        return self.with_vectors(pairs, keep_unknown).select(
            *pairs.columns, self.prediction().alias("prediction")
        )
