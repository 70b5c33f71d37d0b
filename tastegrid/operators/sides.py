"""An abstraction over the user and item sides of a rating, so that both can share the same code."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastegrid.session import Outcome, map_concurrently


@dataclass(frozen=True)
class Side:
    """The user or item side of a rating, with its column names."""

    kind: str

    @property
    def id(self) -> str:
        """The name of the original id column."""
        return f"{self.kind}_id"

    @property
    def index(self) -> str:
        """The name of the dense index column that encodes the id."""
        return f"{self.kind}_index"

    @property
    def other(self) -> "Side":
        """The opposite side."""
        return ITEM if self == USER else USER


USER = Side("user")
ITEM = Side("item")
SIDES = (USER, ITEM)
PAIR = [USER.id, ITEM.id]


def map_sides_concurrently(
    spark: SparkSession, action: Callable[[Side], Outcome]
) -> dict[Side, Outcome]:
    """Run `action` concurrently for users and items, and return the results keyed by side."""
    return dict(zip(SIDES, map_concurrently(spark, action, SIDES)))


def union_sides(
    tables: Mapping[Side, DataFrame], id_col: str = "raw_id", item_kind: str = ITEM.kind
) -> DataFrame:
    """Union the user and item tables with a `kind` discriminator column, renaming any dense index to `id_index`."""

    def label_side(side: Side, kind: str) -> DataFrame:
        renamed = tables[side].withColumnsRenamed(
            {side.id: id_col, side.index: "id_index"}
        )
        return renamed.selectExpr(f"'{kind}' as kind", "*")

    return label_side(USER, USER.kind).unionByName(label_side(ITEM, item_kind))
