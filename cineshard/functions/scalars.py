"""Parse years, amounts and free text from raw cells. Invalid input never raises an error."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_substr, substring, when

from cineshard.domain import MISSING_TEXT, UNDATED_YEAR
from cineshard.functions.cells import list_items

_SINGLE_YEAR_PATTERN = r"(?<=\A\[)[1-9][0-9]{3}(?=\]\z)"


def parse_digits(
    text: Column, min_digits: int, max_digits: int, data_type: str
) -> Column:
    """Cast a string of ``min_digits`` to ``max_digits`` digits 0-9 to ``data_type``, else null."""
    return regexp_substr(text, lit(rf"\A[0-9]{{{min_digits},{max_digits}}}\z")).cast(
        data_type
    )


def _parse_year(text: Column) -> Column:
    return parse_digits(text, 4, 4, "int")


def release_year(date: Column) -> Column:
    """Extract the year of a ``YYYY-MM-DD`` or ``D/M/YYYY`` date, defaulting to ``UNDATED_YEAR``."""
    digits = when(date.contains("-"), substring(date, 1, 4)).otherwise(
        substring(date, -4, 4)
    )
    return coalesce(_parse_year(digits), lit(UNDATED_YEAR))


def from_year(cell: Column) -> Column:
    """Parse a request's minimum release year from the cell's first item; null if not a year."""
    fast_path_year = regexp_substr(cell, lit(_SINGLE_YEAR_PATTERN)).cast("int")
    return coalesce(fast_path_year, _parse_year(get(list_items(cell), 0)))


def whole_amount(text: Column) -> Column:
    """Parse an unsigned integer of up to 18 digits, which always fits in 64 bits; else null."""
    return parse_digits(text, 1, 18, "bigint")


def text_or_placeholder(text: Column) -> Column:
    """Replace null or empty strings with the ``MISSING_TEXT`` placeholder."""
    return when(text != "", text).otherwise(MISSING_TEXT)
