"""Strict CSV record parsing, used to identify why a record is invalid.

``from_csv`` accepts ``+5`` as a number and repairs unclosed quotes, so it cannot identify which
lines to quarantine.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

_BALANCED_QUOTES = r'\A[^"]*(?:"[^"]*"[^"]*)*+\z'
_FIELD_AND_COMMA = r'\G([^,"]*(?:"[^"]*"[^,"]*)*+),'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; null if it is null or has an unclosed quote."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_BALANCED_QUOTES), quote_aware_fields
    )


def unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes; null if the field is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unquoted)
        .otherwise(field)
    )


def parse_integer_field(text: Column, data_type: str) -> Column:
    """Cast digits with an optional minus sign to ``data_type``; null on other input or overflow."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))
