"""Aggregates, ratios and array predicates shared by the reports."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_multiply, when


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``, returning 0 instead of null."""
    value_col = col(column) if isinstance(column, str) else column
    return coalesce(
        F.sum(value_col if where is None else when(where, value_col)), lit(0)
    )


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``100 * part / whole``, rounded half up to two decimals; null if ``whole`` is 0."""
    return F.round(try_divide(try_multiply(part, lit(100.0)), whole), 2)


def text_array(values: Iterable[str]) -> Column:
    """A constant ``array<string>``, typed as such even when it is empty."""
    return lit(list(values)).cast("array<string>")


def contains_only(column: str, value: str) -> Column:
    """Check whether ``value`` is the single element of an array column."""
    return col(column) == text_array([value])
