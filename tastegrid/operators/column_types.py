"""Schema inference: find the narrowest type that fits every value of a string column, so that casting is lossless."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.parsing import DECIMAL, INTEGER, fully_matches

_TYPES_BY_WIDTH = ("int", "bigint", "double", "string")


def type_width(field: Column) -> Column:
    """Return the index of the first of int, bigint, double and string that fits the field, or null if it is empty."""
    int_width = (
        F.when(field.try_cast("int").isNotNull(), 0)
        .when(field.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        F.when(fully_matches(field, INTEGER), int_width)
        .when(fully_matches(field, DECIMAL), 2)
        .when(field != "", 3)
    )


def widest_type(width: Column) -> Column:
    """Aggregate a column's `type_width` into its `inferred_type`, defaulting to string if it has no values."""
    return F.coalesce(
        F.get(F.lit(list(_TYPES_BY_WIDTH)), F.max(width)), F.lit("string")
    ).alias("inferred_type")


def describe_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each string column: position, name, inferred type, and non-empty, empty and non-numeric counts."""
    widths = _rename_by_position(raw_df)
    widths = widths.select(
        *(type_width(F.col(name)).alias(name) for name in widths.columns)
    )
    profiles = (
        F.struct(
            F.lit(position + 1).alias("column_no"),
            F.lit(name).alias("column_name"),
            widest_type(widths[position]),
            F.count(widths[position]).alias("n_values"),
            F.count_if(widths[position].isNull()).alias("n_empty"),
            F.count_if(widths[position] == _TYPES_BY_WIDTH.index("string")).alias(
                "n_text"
            ),
        )
        for position, name in enumerate(raw_df.columns)
    )
    return widths.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def cast_columns(raw_df: DataFrame, types: list[str]) -> DataFrame:
    """Cast string columns to the types inferred by `describe_columns`. Only empty numeric fields become null."""
    df = _rename_by_position(raw_df)
    return df.select(
        *(F.col(name).try_cast(dtype) for name, dtype in zip(df.columns, types))
    ).toDF(*raw_df.columns)


def _rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position, since headers may contain dots, backticks or other special characters."""
    return df.toDF(*(f"_{position}" for position in range(len(df.columns))))
