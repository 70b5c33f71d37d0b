"""Column helpers for sorting, filtering and formatting text spans, such as detected PII or secrets.

A span is a struct with `start`, `end` (zero-based code point offsets, end exclusive) and `kind`.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, then by the position of their kind in `kinds`."""
    kind_order = F.array(*map(F.lit, kinds)).cast("array<string>")

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            F.array_position(kind_order, span["kind"]),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in `kinds`."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
