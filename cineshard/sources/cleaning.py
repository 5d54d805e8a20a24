"""Cleaning rules that derive clean columns from raw columns."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_remove, array_size, coalesce, col, nullif

from cineshard.domain import MISSING_ITEM
from cineshard.functions import cells, legacy, scalars
from cineshard.functions.measures import text_array
from cineshard.operators.shaping import evaluate_once, repartition_for_parallelism
from cineshard.operators.totals import deduplicate_with_counts
from cineshard.sources.schemas import CLEAN, LIST, list_columns


@dataclass(frozen=True)
class CleaningRule:
    """A transformation that derives a clean column from the raw column ``source``.

    ``has_items`` is an optional fast path to check for a non-empty list without cleaning it.
    """

    source: str
    clean: Callable[[Column], Column]
    has_items: Callable[[Column], Column] | None = None

    @property
    def value(self) -> Column:
        return self.clean(col(self.source))


RuleSet = Mapping[str, Mapping[str, CleaningRule]]


@lru_cache(maxsize=256)
def _get_cached_expression(rule: CleaningRule, spark: SparkSession) -> Column:
    """Return a rule's expression, cached per session because building it takes many JVM calls."""
    return rule.value


def _or_placeholder(items: Column) -> Column:
    return coalesce(items, text_array([MISSING_ITEM]))


def _wishes(cell: Column) -> Column:
    return _or_placeholder(cells.list_items(cell))


def _parse_actors(cell: Column) -> Column:
    return _or_placeholder(cells.record_items(cell))


def _parse_directors(cell: Column) -> Column:
    return _or_placeholder(cells.director_items(cell))


def _parse_names_or_placeholder(cell: Column) -> Column:
    return _or_placeholder(nullif(cells.record_items(cell), text_array([])))


def _parse_showing_cities(cell: Column) -> Column:
    return coalesce(cells.list_items(cell), text_array([]))


# Columns without a rule are already clean in the source data.
RULES: RuleSet = {
    "credits": {
        "actors": CleaningRule("cast_list", _parse_actors),
        "directors": CleaningRule("crew_list", _parse_directors),
    },
    "queries": {
        **{
            name: CleaningRule(name, _wishes, cells.list_has_items)
            for name in list_columns("queries")
        },
        "from_year": CleaningRule("from_realese_date", scalars.from_year),
    },
    "movies": {
        "genres": CleaningRule("genres", _parse_names_or_placeholder),
        "overview": CleaningRule("overview", scalars.text_or_placeholder),
        "production_companies": CleaningRule(
            "production_companies", _parse_names_or_placeholder
        ),
        "production_countries": CleaningRule(
            "production_countries", _parse_names_or_placeholder
        ),
        "release_year": CleaningRule("release_date", scalars.release_year),
        "revenue": CleaningRule("revenue", scalars.whole_amount),
        "spoken_languages": CleaningRule(
            "spoken_languages", _parse_names_or_placeholder
        ),
        "tagline": CleaningRule("tagline", scalars.text_or_placeholder),
        "title": CleaningRule("title", scalars.text_or_placeholder),
        "cities": CleaningRule("cities", _parse_showing_cities),
    },
}

# Rules using the legacy, lossy list parsing, for matching pre-migration tables and files.
LEGACY_RULES: RuleSet = {
    "credits": {
        "actors": CleaningRule("cast_list", legacy.actors),
        "directors": CleaningRule("crew_list", legacy.directors),
    },
    "queries": {
        **{name: CleaningRule(name, legacy.wishes) for name in list_columns("queries")},
        "cities": CleaningRule("cities", legacy.wished_cities),
        "from_year": CleaningRule("from_realese_date", legacy.from_year),
    },
    "movies": {
        **RULES["movies"],
        **{
            name: CleaningRule(name, legacy.movie_names)
            for name in list_columns("movies")
        },
        "cities": CleaningRule("cities", legacy.showing_cities),
    },
}


@dataclass(frozen=True)
class StoredTable:
    """One of the five source tables, accessed through its clean schema.

    ``rules`` derive the clean columns from the stored ``rows``; an already clean table has none.
    """

    name: str
    rows: DataFrame
    rules: Mapping[str, CleaningRule]
    counts_placeholders: bool = False

    def source(self, field: str) -> str:
        """Return the name of the stored column that ``field`` is derived from."""
        return self.rules[field].source if field in self.rules else field

    def usage_flags(self, fields: Sequence[str]) -> dict[str, Column]:
        """Build a ``uses_FIELD`` flag per list field, true where the stored row has any items."""
        return {f"uses_{field}": self._has_items(field) for field in fields}

    def clean(self) -> DataFrame:
        """Return the full clean table, with one row per stored row."""
        return self.select(list(CLEAN[self.name]), placeholders=True)

    def select(self, fields: Sequence[str], placeholders: bool = False) -> DataFrame:
        """Select clean columns. Placeholder list items are dropped unless ``placeholders`` is set."""
        needs_parsing = any(self._is_parsed_list(field) for field in fields)
        df = repartition_for_parallelism(self.rows) if needs_parsing else self.rows
        return self.decode(df, fields, placeholders=placeholders)

    def value_counts(self, field: str, weight: str) -> DataFrame:
        """Return clean ``field`` for each distinct stored value, with row counts in ``weight``."""
        counts = deduplicate_with_counts(self.rows.select(self.source(field)), weight)
        return self.decode(counts, [field], keep=[weight])

    def decode(
        self,
        df: DataFrame,
        fields: Sequence[str],
        keep: Sequence[str] = (),
        placeholders: bool = False,
    ) -> DataFrame:
        """Derive clean ``fields`` from their source columns in ``df``, passing ``keep`` through.

        Group by a source column before decoding to parse each distinct value only once.
        """
        placeholders |= self.counts_placeholders
        exprs = {
            field: self._value(field, placeholders).alias(field) for field in fields
        }
        expensive_exprs = [
            exprs[field] for field in fields if self._is_parsed_list(field)
        ]
        cheap_exprs = [
            exprs[field] for field in fields if not self._is_parsed_list(field)
        ]
        return evaluate_once(df, [*keep, *cheap_exprs], expensive_exprs).select(
            *keep, *fields
        )

    def _has_items(self, field: str) -> Column:
        rule = self.rules.get(field)
        if rule and rule.has_items:
            return rule.has_items(col(rule.source)).eqNullSafe(True)
        return array_size(self._value(field, placeholders=False)) > 0

    def _is_parsed_list(self, field: str) -> bool:
        return CLEAN[self.name][field] == LIST and field in self.rules

    def _value(self, field: str, placeholders: bool) -> Column:
        rule = self.rules.get(field)
        expr = (
            _get_cached_expression(rule, self.rows.sparkSession) if rule else col(field)
        )
        if CLEAN[self.name][field] == LIST and not placeholders:
            return array_remove(expr, MISSING_ITEM)
        return expr
