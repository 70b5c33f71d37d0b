"""Strict string parsing. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = "-?[0-9]+"
DECIMAL = "-?[0-9]+([.][0-9]+)?"


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_numeric_rating(text: Column) -> Column:
    """Check whether the string is a plain decimal number, optionally padded with spaces."""
    return fully_matches(text, f" *{DECIMAL} *")


def parse_rating(text: Column) -> Column:
    """Parse a rating as a double, or null if malformed. A plain cast would also accept `NaN`, `Infinity` and `1e9`."""
    return F.when(is_numeric_rating(text), text.try_cast("double"))


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def strip_quotes(field: Column) -> Column:
    """Remove one pair of enclosing double quotes, if present."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.substring(field, 2, F.length(field) - 2)).otherwise(
        field
    )
