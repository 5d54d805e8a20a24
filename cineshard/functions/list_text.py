"""Serialize and parse the list format used in fragment files, such as ``['A', "O'B"]``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json

_QUOTED_ITEM = r"""
    CASE WHEN contains(item, "'") AND NOT contains(item, '"')
         THEN concat('"', replace(item, '\\', '\\\\'), '"')
         ELSE concat("'", replace(replace(item, '\\', '\\\\'), "'", "\\'"), "'")
    END
"""


def to_list_text(column: str) -> Column:
    """An ``array<string>`` column as text.

    Items are in single quotes, or in double quotes if that saves an escape. Only backslashes and
    the enclosing quote are escaped.
    """
    quoted = f"transform(`{column}`, item -> {_QUOTED_ITEM})"
    return expr(f"concat('[', array_join({quoted}, ', '), ']')")


def from_list_text(column: str) -> Column:
    """Parse the output of :func:`to_list_text`, which leaves tabs and line breaks unescaped."""
    return from_json(column, "array<string>", {"allowUnquotedControlChars": "true"})
