"""Lossy legacy cleaning rules that reproduce results from before a migration to this library.

Cells are treated as plain text: names have spaces removed or are split on commas, and lists are
never empty. Use them only to match historical results; :mod:`cineshard.functions.cells` keeps
names intact.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    length,
    lit,
    replace,
    split,
    when,
)

from cineshard.domain import MISSING_ITEM
from cineshard.functions.cells import director_names, has_none_value, parse_records
from cineshard.functions.scalars import parse_digits


def _strip_list_syntax(cell: Column) -> Column:
    """Remove a cell's first and last characters, spaces and single quotes."""
    inner = cell.substr(lit(2), length(cell) - 2)
    return replace(replace(inner, lit(" ")), lit("'"))


def _normalize_cities(cell: Column) -> Column:
    return replace(_strip_list_syntax(cell), lit("TelAviv"), lit("Tel Aviv"))


def _quote_none_literals(cell: Column) -> Column:
    """Quote every ``None``, even inside a name, where doing so usually breaks parsing."""
    return replace(cell, lit("None"), lit("'None'"))


def _split_on_commas(text: Column, if_null: str = MISSING_ITEM) -> Column:
    return split(coalesce(text, lit(if_null)), ",")


def _split_names(names: Column) -> Column:
    return _split_on_commas(array_join(names, ","))


def wishes(cell: Column) -> Column:
    """Parse a request's list by removing spaces and single quotes and splitting on commas."""
    return _split_on_commas(_strip_list_syntax(cell))


def wished_cities(cell: Column) -> Column:
    """Parse requested cities like :func:`wishes`, but restore the space in "Tel Aviv"."""
    return _split_on_commas(_normalize_cities(cell))


def from_year(cell: Column) -> Column:
    """Parse the first element of a request's year cell; null unless it is 1 to 9 digits."""
    return parse_digits(get(wishes(cell), 0), 1, 9, "int")


def actors(cell: Column) -> Column:
    """Extract cast names, split on commas. A name containing 'None' invalidates the whole cell."""
    return _split_names(parse_records(_quote_none_literals(cell), ["name"])["name"])


def directors(cell: Column) -> Column:
    """Extract director names from a crew cell using the same rules as :func:`actors`."""
    return _split_names(director_names(_quote_none_literals(cell)))


def movie_names(cell: Column) -> Column:
    """Extract a movie's record names, split on commas. Any ``None`` value invalidates the cell."""
    is_parseable = (cell != "[]") & ~has_none_value(cell)
    return _split_names(when(is_parseable, parse_records(cell, ["name"])["name"]))


def showing_cities(cell: Column) -> Column:
    """Parse screening cities like :func:`wished_cities`, but return ``['[]']`` for a null cell."""
    return _split_on_commas(_normalize_cities(cell), if_null="[]")
