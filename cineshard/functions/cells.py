r"""Parsers for the semi-structured text cells in the raw tables.

A *list cell* is ``['Drama', "O'Bex", 1995]``; a *record cell* is ``[{'id': 7, 'name': None}]``.
Both are JSON, except that strings may be single-quoted, ``\'`` is a valid escape and nulls in
records are written as ``None``. A cell that does not fully match its format is *malformed*. A
cell's *items* are its strings or record names, excluding null, empty and placeholder entries.

``from_json`` is more permissive than these formats (trailing text, floats, nesting), so cells are
validated by regex and ``from_json`` only decodes them. All repeated groups are possessive, so Java
matches them iteratively rather than recursively and long cells cannot overflow the stack.

Nearly all cells are *plain*: consistently spaced, with no escapes. A fast path extracts their items
directly by regex, which is two to three times faster than JSON decoding.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from cineshard.domain import DIRECTOR_JOB, MISSING_ITEM
from cineshard.functions.measures import text_array

_SPACE = r"[ \t\r\n]*"
_INTEGER = r"-?(?:0|[1-9][0-9]*)"
_ESCAPE = r"""\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4})"""


def _quoted_string_pattern(quote: str) -> str:
    text = rf"[^{quote}\\\x00-\x1f]*"
    return f"{quote}{text}(?:{_ESCAPE}{text})*+{quote}"


def _comma_separated_pattern(element: str) -> str:
    return f"{element}{_SPACE}(?:,{_SPACE}{element}{_SPACE})*+"


def _full_cell_pattern(content: str) -> str:
    return rf"\A{_SPACE}\[{_SPACE}{content}\]{_SPACE}\z"


_STRING = "(?:" + _quoted_string_pattern("'") + "|" + _quoted_string_pattern('"') + ")"
_ENTRIES = _comma_separated_pattern(f"(?:{_STRING}|{_INTEGER})")
_LIST_CELL = _full_cell_pattern(f"(?:{_ENTRIES})?+")

_BLANK = r"""(?:'(?:-|\\u002[dD])?'|"(?:-|\\u002[dD])?")"""
_LIST_CELL_WITH_ITEMS = _full_cell_pattern(
    f"(?:{_BLANK}{_SPACE},{_SPACE})*+(?!{_BLANK}){_ENTRIES}"
)

_PAIRS = _comma_separated_pattern(
    f"{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|{_INTEGER}|None)"
)
_RECORDS = _comma_separated_pattern(rf"\{{{_SPACE}(?:{_PAIRS})?+\}}")
_RECORD_CELL = _full_cell_pattern(f"(?:{_RECORDS})?+")
_UP_TO_BARE_NONE = rf"""\G((?:[^'"N]+|{_STRING})*+)None"""

# Strings of two or more characters cannot be empty or the placeholder.
_PLAIN_ITEM = r"""(?:'[^'\\\x00-\x1f]{2,}'|"[^"\\\x00-\x1f]{2,}")"""
_PLAIN_LIST_CELL = rf"\A\[{_PLAIN_ITEM}(?:, ?{_PLAIN_ITEM})*+\]\z"
_ITEM_OF_PLAIN_CELL = r"""['"]((?<=')[^']*|[^"]*)['"]"""

# Disallow colons in strings so that "'name': " and ": None" cannot match inside a value.
_PLAIN_PAIR = (
    r"""'\w*': (?:'[^':\\\x00-\x1f]*'|[1-9][0-9]*|0|None|"[^":\\\x00-\x1f]*")"""
)
_PLAIN_RECORD_CELL = rf"\A\[\{{{_PLAIN_PAIR}(?:(?:, |\}}, \{{){_PLAIN_PAIR})*+\}}\]\z"
_NAME_OF_PLAIN_CELL = r"""'name': ['"]?((?<=')[^']*|(?<=")[^"]*|[0-9]+)"""


def parse_list(cell: Column) -> Column:
    """Parse all entries of a list cell as strings; null if the cell is null or malformed."""
    return from_json(when(cell.rlike(_LIST_CELL), cell), "array<string>")


def parse_records(cell: Column, keys: Sequence[str]) -> Column:
    """Parse a record cell into structs with string fields ``keys``; null if null or malformed."""
    as_json = when(
        cell.rlike(_PLAIN_RECORD_CELL), replace(cell, lit(": None"), lit(": null"))
    ).when(cell.rlike(_RECORD_CELL), regexp_replace(cell, _UP_TO_BARE_NONE, "$1null"))
    fields = ", ".join(f"`{key}`: string" for key in keys)
    return from_json(as_json, f"array<struct<{fields}>>")


def has_none_value(cell: Column) -> Column:
    """Check whether a well-formed record cell contains an unquoted ``None``."""
    return cell.rlike(_UP_TO_BARE_NONE)


def director_names(cell: Column) -> Column:
    """Extract the names of crew members whose job is exactly Director, including blank names."""
    crew = parse_records(cell, ("job", "name"))
    return F.filter(crew, lambda member: member["job"] == DIRECTOR_JOB)["name"]


def _remove_blanks(names: Column) -> Column:
    return F.filter(names, lambda name: ~name.isin("", MISSING_ITEM))


def list_items(cell: Column) -> Column:
    """Extract the items from a list cell; null if the cell is null or malformed."""
    return (
        when(cell == "[]", text_array([]))
        .when(
            cell.rlike(_PLAIN_LIST_CELL),
            regexp_extract_all(cell, lit(_ITEM_OF_PLAIN_CELL)),
        )
        .otherwise(_remove_blanks(parse_list(cell)))
    )


def record_items(cell: Column) -> Column:
    """Extract the items from a record cell; null if the cell is null or malformed."""
    plain_names = regexp_extract_all(cell, lit(_NAME_OF_PLAIN_CELL))
    return _remove_blanks(
        when(cell == "[]", text_array([]))
        .when(cell.rlike(_PLAIN_RECORD_CELL), plain_names)
        .otherwise(parse_records(cell, ("name",))["name"])
    )


def director_items(cell: Column) -> Column:
    """Extract non-blank director names from a crew cell; null if the cell is null or malformed."""
    return _remove_blanks(director_names(cell))


def list_has_items(cell: Column) -> Column:
    """Check whether a list cell has any items without decoding it; null if null or malformed."""
    return (
        when(cell == "[]", False)
        .when(cell.rlike(_LIST_CELL_WITH_ITEMS), True)
        .when(cell.rlike(_LIST_CELL), False)
    )


def records_have_items(cell: Column) -> Column:
    """Check whether a record cell has any items; null if the cell is null or malformed."""
    return array_size(record_items(cell)) > 0
