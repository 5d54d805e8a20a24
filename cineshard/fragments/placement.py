"""Fragment definitions and the rules that assign base rows to them.

Each site stores movies without English in fragment 1 and movies with English in fragment 2.
The optional fragment 3 lists the directors of all movies that meet the site's minimum release year,
regardless of city. The rules are literals in the query plan, so row placement needs no join.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import astuple, dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    map_from_arrays,
    sha2,
    struct,
    to_json,
    transform,
    when,
)

from cineshard.domain import ENGLISH, Site
from cineshard.functions.list_text import to_list_text
from cineshard.functions.measures import text_array
from cineshard.operators.shaping import constant_rows, constant_structs
from cineshard.operators.totals import union_and_sum
from cineshard.sources.schemas import RAW, list_columns
from cineshard.sources.tables import Tables
from cineshard.views.catalogue import base_rows

WITHOUT_ENGLISH, WITH_ENGLISH, DIRECTOR_TABLE = FRAGMENT_NUMBERS = (1, 2, 3)

FRAGMENT_KEY = {"site": "string", "fragment": "int"}

# All possible fragment file columns. Lists are serialized as strings; release_date holds the year.
FILE_COLUMNS = {
    "movie_id": "bigint",
    "genres": "string",
    "production_companies": "string",
    "production_countries": "string",
    "release_date": "int",
    "spoken_languages": "string",
    "cities": "string",
    "actors": "string",
    "director": "string",
}
# Maps file column names to clean table column names where they differ.
CLEAN_NAMES = {"release_date": "release_year", "director": "directors"}


def site_folder(site: Site) -> str:
    return f"site={quote(site.name, safe=' ')}"


@dataclass(frozen=True)
class Fragment:
    site: Site
    number: int

    @property
    def key(self) -> tuple[str, int]:
        return self.site.name, self.number

    @property
    def name(self) -> str:
        return f"fragment={self.number}"

    @property
    def folder(self) -> str:
        return f"{site_folder(self.site)}/{self.name}"

    @property
    def columns(self) -> tuple[str, ...]:
        if self.number == DIRECTOR_TABLE:
            return "movie_id", "director"
        include_column = {
            "actors": self.site.keeps_actors,
            "director": self.site.keeps_director,
        }
        return tuple(name for name in FILE_COLUMNS if include_column.get(name, True))


def get_fragments(sites: Iterable[Site]) -> list[Fragment]:
    return [
        Fragment(site, number)
        for site in sites
        for number in FRAGMENT_NUMBERS
        if number != DIRECTOR_TABLE or site.director_table
    ]


def get_all_sites(tables: Tables) -> DataFrame:
    """Return one row per ``site`` so that reports can include sites with no data."""
    return constant_rows(
        tables.spark, {"site": "string"}, [(site.name,) for site in tables.sites]
    )


def site_rules(sites: Sequence[Site]) -> Column:
    """Return all site configurations as an array of structs with the site_rules schema."""
    return constant_structs(RAW["site_rules"], map(astuple, sites))


def site_rule(sites: Sequence[Site]) -> Column:
    """Look up the :func:`site_rules` entry for each row's ``site``."""
    names = text_array(site.name for site in sites)
    return map_from_arrays(names, site_rules(sites))[col("site")]


def fragment_index(fragments: Iterable[Fragment]) -> Column:
    """Return the 1-based index of a row's ``site`` and ``fragment`` in ``fragments``, else 0."""
    names = text_array(
        f"{fragment.number} {fragment.site.name}" for fragment in fragments
    )
    return array_position(names, concat_ws(" ", "fragment", "site"))


def _meets_min_year(site: Site) -> Column:
    return col("release_year") >= site.min_year


def _is_shown_in_site_cities(site: Site) -> Column:
    return arrays_overlap("cities", text_array(site.cities))


def screening_site_names(sites: Sequence[Site]) -> Column:
    """Return the names of the sites that cover at least one city where the movie is shown."""
    names = (when(_is_shown_in_site_cities(site), site.name) for site in sites)
    return array_compact(array(*names))


def storage_site_names(sites: Sequence[Site]) -> Column:
    """Return the names of the sites that store a movie with credits in fragment 1 or 2."""
    names = (
        when(_meets_min_year(site) & _is_shown_in_site_cities(site), site.name)
        for site in sites
    )
    return array_compact(array(*names))


def target_fragments(sites: Sequence[Site]) -> Column:
    """Return the ``site`` and ``fragment`` of every target fragment for a movie with credits."""
    has_english = array_contains("spoken_languages", ENGLISH)
    fragment_col = (
        when(has_english, WITH_ENGLISH).otherwise(WITHOUT_ENGLISH).alias("fragment")
    )
    movie_targets = transform(
        storage_site_names(sites), lambda name: struct(name.alias("site"), fragment_col)
    )
    director_targets = (
        when(
            _meets_min_year(site),
            struct(lit(site.name).alias("site"), lit(DIRECTOR_TABLE).alias("fragment")),
        )
        for site in sites
        if site.director_table
    )
    return array_compact(concat(movie_targets, array(*director_targets)))


def file_value(name: str) -> Column:
    """Derive a file column from the corresponding clean column of a base row."""
    source = CLEAN_NAMES.get(name, name)
    return (
        to_list_text(source) if FILE_COLUMNS[name] == "string" else col(source)
    ).alias(name)


def mask_excluded_columns(df: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Select the fragment key and file columns, nulling those that a row's fragment excludes."""
    fragments = get_fragments(sites)
    masked_cols = []
    for name in FILE_COLUMNS:
        excluded_from = [
            fragment for fragment in fragments if name not in fragment.columns
        ]
        is_included = fragment_index(excluded_from) == 0 if excluded_from else lit(True)
        masked_cols.append(when(is_included, col(name)).alias(name))
    return df.select(*FRAGMENT_KEY, *masked_cols)


def build_fragment_rows(
    tables: Tables, store: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Build the rows each site should store, with ``site``, ``fragment`` and the file columns.

    Columns excluded from a fragment are null. Callers that reuse the result can pass ``store`` to
    materialize the cleaned and joined rows before they are exploded into one row per fragment.
    """
    sites = tables.sites
    year_filter = col("release_year") >= min(site.min_year for site in sites)
    df = base_rows(
        tables, "release_year", *list_columns("movies"), where=year_filter
    ).select(
        target_fragments(sites).alias("destinations"), *map(file_value, FILE_COLUMNS)
    )
    if store:
        df = store(df)
    return mask_excluded_columns(
        df.select(inline("destinations"), *FILE_COLUMNS), sites
    )


def count_copies(**versions: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct fragment row in each DataFrame in ``versions``.

    Rows are grouped by ``site``, ``fragment``, ``movie_id`` and a SHA-256 ``digest`` of their
    values to avoid shuffling long strings.
    """
    digest = sha2(to_json(struct(*FILE_COLUMNS)), 256).alias("digest")
    hashed_dfs = [
        df.select(*FRAGMENT_KEY, "movie_id", digest, lit(1).alias(version))
        for version, df in versions.items()
    ]
    return union_and_sum(hashed_dfs, [*FRAGMENT_KEY, "movie_id", "digest"])
