"""Parsing the lines of uploaded `userId,productId,rating` files.

Lines are parsed one by one, so an open quote spoils one line rather than the rest of its file, and a
huge file is spread over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.parsing import (
    DECIMAL,
    fully_matches,
    strip_quotes,
    strip_carriage_return,
)
from tastegrid.operators.column_types import type_width, widest_type

# Up to 18 digits always fit in a 64-bit integer.
_ID_PATTERN = "-?[0-9]{1,18}"
_FIELDS = {
    "user_id": (_ID_PATTERN, "bigint"),
    "product_id": (_ID_PATTERN, "bigint"),
    "rating": (DECIMAL, "double"),
}


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add `_line` and the three fields as strings; fields are null for headers and lines with the wrong field count."""
    stripped = lines.withColumn("_line", strip_carriage_return(F.col("line_text")))
    tokenized = stripped.withColumn("_parts", F.split("_line", ",", len(_FIELDS) + 1))
    is_record = (F.col("line_no") > 1) & (F.size("_parts") == len(_FIELDS))
    return tokenized.withColumns(
        {
            name: F.when(is_record, strip_quotes(F.get("_parts", position)))
            for position, name in enumerate(_FIELDS)
        }
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into a `status` (ok, blank, malformed, incomplete) and, if ok, its numeric fields."""
    well_formed = F.lit(True)
    has_empty_field = F.lit(False)
    for name, (pattern, _) in _FIELDS.items():
        well_formed &= fully_matches(F.col(name), f"({pattern})?")
        has_empty_field |= F.col(name) == ""
    status = (
        F.when(F.trim("_line") == "", "blank")
        .when(well_formed, F.when(has_empty_field, "incomplete").otherwise("ok"))
        .otherwise("malformed")
    )
    typed_fields = (
        F.when(F.col("status") == "ok", F.col(name).try_cast(data_type)).alias(name)
        for name, (_, data_type) in _FIELDS.items()
    )
    records = _with_fields(lines.filter(F.col("line_no") > 1)).withColumn(
        "status", status
    )
    return records.select("file_name", "line_no", "status", *typed_fields, "line_text")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its empty and non-empty values."""
    column_stats = (
        F.struct(
            F.lit(column_no).alias("column_no"),
            widest_type(type_width(F.col(name))),
            F.count_if(F.col(name) != "").alias("n_values"),
            F.count_if(F.col(name) == "").alias("n_empty"),
        )
        for column_no, name in enumerate(_FIELDS, start=1)
    )
    per_file = (
        _with_fields(lines)
        .groupBy("file_name")
        .agg(F.array(*column_stats).alias("columns"))
    )
    return per_file.select("file_name", F.inline("columns"))
