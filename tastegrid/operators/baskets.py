"""Salted join of rows to all of their user's items, in groups whose size does not grow with user activity.

A user's items are hash-bucketed into *baskets* of bounded size. Each basket has its own join key, which avoids skew by
spreading the work for a very active user across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEMS_PER_BASKET = 256


def beside_baskets(rows: DataFrame, items: DataFrame, *fields: str) -> DataFrame:
    """Join each row to every `basket` of its user, an array of structs holding the given `fields` of `items`.

    The first field must be the item id. Both DataFrames need `user_id` and `n_items`, the user's row count in `items`.
    """
    n_baskets = f"ceil(n_items / {ITEMS_PER_BASKET})"
    salted_items = items.selectExpr(
        "*", f"pmod(xxhash64({fields[0]}), {n_baskets}) as basket_no"
    )
    baskets = salted_items.groupBy("user_id", "basket_no").agg(
        F.collect_list(F.struct(*fields)).alias("basket")
    )
    replicated_rows = rows.selectExpr(
        "*", f"explode(sequence(0L, {n_baskets} - 1)) as basket_no"
    )
    return replicated_rows.join(baskets.hint("merge"), ["user_id", "basket_no"]).drop(
        "basket_no"
    )
