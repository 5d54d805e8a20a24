"""Fragment design optimizer that balances storage cost against remote requests.

Each site chooses a minimum year, a set of cities and which actor and director data to store. Its
choice does not affect the cost of other sites. The tables are read once and aggregated by year and
city set, and the search runs on those aggregates.

For each city set, every year and combination of people flags is evaluated. City sets are explored
by local search, starting from the empty set, the full set and the site's current set. Each step
adds all the cities of one request or removes one city. The search stops when no step lowers the
cost of any site.
"""

from collections.abc import Collection, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_size,
    broadcast,
    col,
    count,
    explode,
    expr,
    inline,
    octet_length,
    sort_array,
    struct,
    when,
)

from cineshard.domain import CITIES, ENGLISH
from cineshard.fragments.placement import site_rule
from cineshard.functions.list_text import to_list_text
from cineshard.functions.measures import text_array
from cineshard.operators.shaping import constant_rows, constant_structs
from cineshard.operators.skew import salted_join
from cineshard.operators.thresholds import reverse_cumulative_sum
from cineshard.operators.totals import union_and_sum, stack, with_group_total
from cineshard.plans.design.routing import count_requests_by_routing_key
from cineshard.session import run_concurrently
from cineshard.sources.schemas import list_columns
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import frees_scratch, materialize

# Per-row overhead in bytes (ID, year and separators) for fragments 1 and 2, and for fragment 3.
ROW_BYTES = 20
DIRECTOR_ROW_BYTES = 10

_PEOPLE_FLAGS = ("keeps_actors", "keeps_director", "director_table")

# Request categories, by whether they filter on actors, directors, both or neither.
_REQUEST_KINDS = {
    "ask_nobody": "NOT uses_actors AND NOT uses_director",
    "ask_actors": "uses_actors AND NOT uses_director",
    "ask_director": "NOT uses_actors AND uses_director",
    "ask_both": "uses_actors AND uses_director",
}
# Storage metrics that cover only movies shown in a site's cities, and those that cover all cities.
_PER_CITY_METRICS = (
    "fragment_1_rows",
    "fragment_2_rows",
    "movie_bytes",
    "actor_bytes",
    "director_bytes",
)
_ALL_CITY_METRICS = ("table_rows", "table_bytes")

_DESIGN_METRICS = (
    "fragment_1_rows",
    "fragment_2_rows",
    "fragment_3_rows",
    "stored_bytes",
    "requests",
    "remote_requests",
)


def _city_set(column: str, cities: Sequence[str]) -> Column:
    """Return the sorted intersection of an array column and ``cities``."""
    return sort_array(array_intersect(column, text_array(cities)))


def _text_bytes(column: str) -> Column:
    return octet_length(to_list_text(column))


def _aggregate_supply(tables: Tables, cities: Sequence[str]) -> DataFrame:
    """Aggregate base row counts and byte sizes by release ``year`` and ``city_set``."""
    credits = (
        tables.credits("actors", "directors")
        .groupBy("movie_id")
        .agg(
            count("*").alias("rows"),
            F.sum(_text_bytes("actors")).alias("actor_bytes"),
            F.sum(_text_bytes("directors")).alias("director_bytes"),
        )
    )
    array_cols = list_columns("movies")
    movies = tables.movies("release_year", *array_cols)
    is_english = array_contains("spoken_languages", ENGLISH)
    row_count = col("rows")
    sizes = salted_join(movies, credits, "movie_id", hot_in=tables.movies()).select(
        col("release_year").alias("year"),
        _city_set("cities", cities).alias("city_set"),
        when(~is_english, row_count).alias("fragment_1_rows"),
        when(is_english, row_count).alias("fragment_2_rows"),
        (row_count * (ROW_BYTES + sum(map(_text_bytes, array_cols)))).alias(
            "movie_bytes"
        ),
        "actor_bytes",
        "director_bytes",
        row_count.alias("table_rows"),
        (row_count * DIRECTOR_ROW_BYTES + col("director_bytes")).alias("table_bytes"),
    )
    return union_and_sum([sizes], ["year", "city_set"])


def _aggregate_demand(tables: Tables, cities: Sequence[str]) -> DataFrame:
    """Count requests by ``site``, start ``year`` and ``city_set`` (null if no set covers them)."""
    unknown_city_count = array_size(array_except("cities", text_array(cities)))
    is_coverable = (array_size("cities") > 0) & (unknown_city_count == 0)
    requests_by_kind = count_requests_by_routing_key(tables).select(
        "site",
        col("from_year").alias("year"),
        when(is_coverable, _city_set("cities", cities)).alias("city_set"),
        col("requests").alias("asked"),
        *(
            expr(f"if({condition}, requests, 0) AS {kind}")
            for kind, condition in _REQUEST_KINDS.items()
        ),
    )
    return union_and_sum([requests_by_kind], ["site", "year", "city_set"])


def _candidate_city_sets(
    tables: Tables, seeds: Collection[tuple], demand: DataFrame
) -> DataFrame:
    """Return ``chosen`` city sets per ``site``: its current set, its seeds and their neighbors."""
    schema = {"site": "string", "chosen": "array<string>"}
    seed_sets = constant_rows(tables.spark, schema, seeds)
    current_sets = constant_rows(
        tables.spark, schema, [(s.name, s.cities) for s in tables.sites]
    )
    requested_sets = demand.select("site", "city_set").dropna()
    supersets = requested_sets.join(broadcast(seed_sets), "site").selectExpr(
        "site", "chosen || city_set"
    )
    subsets = seed_sets.selectExpr(
        "site", "chosen", "explode(chosen) AS city"
    ).selectExpr("site", "array_remove(chosen, city)")
    candidates = seed_sets.union(current_sets).union(supersets).union(subsets)
    normalized_set = sort_array(array_distinct("chosen"))
    return materialize(candidates.withColumn("chosen", normalized_set).distinct())


def _build_row_filter_options(
    tables: Tables, supply: DataFrame, demand: DataFrame, city_sets: DataFrame
) -> DataFrame:
    """Compute the totals covered by each ``site``, minimum ``year`` and ``chosen`` city set."""
    sites = tables.sites
    current_years = constant_rows(
        tables.spark,
        {"site": "string", "year": "int"},
        [(s.name, s.min_year) for s in sites],
    )
    site_supply = supply.withColumn(
        "site", explode(text_array(site.name for site in sites))
    )
    totals = stack([site_supply, demand, current_years])
    per_year = salted_join(
        totals, city_sets, "site", hot_in_right=city_sets
    ).selectExpr(
        "site",
        "chosen",
        "year",
        "asked",
        *_ALL_CITY_METRICS,
        *(
            f"if(arrays_overlap(city_set, chosen), {metric}, 0) AS {metric}"
            for metric in _PER_CITY_METRICS
        ),
        *(
            f"if(array_size(array_except(city_set, chosen)) = 0, {kind}, 0) AS {kind}"
            for kind in _REQUEST_KINDS
        ),
    )
    yearly_totals = with_group_total(
        union_and_sum([per_year], ["site", "chosen", "year"]),
        "asked",
        ["site", "chosen"],
        "requests",
    )
    cumulative_sums = {
        metric: reverse_cumulative_sum(metric, "year", by=["site", "chosen"])
        for metric in (*_PER_CITY_METRICS, *_ALL_CITY_METRICS, *_REQUEST_KINDS)
    }
    return yearly_totals.withColumns(cumulative_sums).filter("year IS NOT NULL")


def _with_people_options(row_options: DataFrame) -> DataFrame:
    """Expand each row filter option by every people flag combination and compute its metrics."""
    flag_combinations = product((False, True), repeat=len(_PEOPLE_FLAGS))
    flags = constant_structs(dict.fromkeys(_PEOPLE_FLAGS, "boolean"), flag_combinations)
    keeps_actors, keeps_director, has_director_table = map(col, _PEOPLE_FLAGS)

    def value_or_zero(condition: Column, metric: str) -> Column:
        return when(condition, col(metric)).otherwise(0)

    stored_bytes = (
        col("movie_bytes")
        + value_or_zero(keeps_actors, "actor_bytes")
        + value_or_zero(keeps_director, "director_bytes")
        + value_or_zero(has_director_table, "table_bytes")
    )
    local_requests = (
        col("ask_nobody")
        + value_or_zero(keeps_actors, "ask_actors")
        + value_or_zero(keeps_director | has_director_table, "ask_director")
        + value_or_zero(
            keeps_actors & (keeps_director | has_director_table), "ask_both"
        )
    )
    return row_options.select("*", inline(flags)).withColumns(
        {
            "fragment_3_rows": value_or_zero(has_director_table, "table_rows"),
            "stored_bytes": stored_bytes,
            "remote_requests": col("requests") - local_requests,
        }
    )


def _select_cheapest_options(options: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Return each site's lowest-cost option along with the cost of its current ``rule``."""
    is_current = col("chosen") == _city_set("rule.cities", cities)
    is_current &= col("year") == col("rule.min_year")
    for flag in _PEOPLE_FLAGS:
        is_current &= col(flag) == col("rule")[flag]
    # Structs compare field by field, so cost ties go to the option that stores the least.
    tie_breakers = (array_size("chosen"), "chosen", (-col("year")).alias("age"))
    option = struct("cost", *_PEOPLE_FLAGS, *tie_breakers, *_DESIGN_METRICS)
    best = options.groupBy("site", "rule.home_location").agg(
        F.min(option).alias("best"),
        F.max(when(is_current, col("cost"))).alias("current_cost"),
    )
    return best.select(
        "site",
        "home_location",
        (-col("best.age")).alias("min_year"),
        col("best.chosen").alias("cities"),
        *(f"best.{name}" for name in (*_PEOPLE_FLAGS, *_DESIGN_METRICS, "cost")),
        "current_cost",
    )


@frees_scratch
def optimize_fragment_design(
    spark: SparkSession, data: Data, *, remote_weight: float = 2.0
) -> DataFrame:
    """Return each site's lowest-cost settings, their metrics and the cost of its current settings.

    A site's cost is the fraction of the full catalogue's bytes that it stores, plus
    ``remote_weight`` times its remote requests divided by the average requests per site. At the
    default weight, an average site serving nothing locally costs as much as two full replicas. A
    request is remote if it has any of the coverage gaps reported by ``route_requests``.

    The first seven columns match the site_rules schema, so the result can be deployed directly.
    """
    tables = Tables.open(spark, data)
    cities = sorted({*CITIES, *(city for site in tables.sites for city in site.cities)})
    supply, demand = run_concurrently(
        spark,
        lambda aggregate: materialize(aggregate(tables, cities)),
        (_aggregate_supply, _aggregate_demand),
    )
    catalogue_bytes = (
        supply.selectExpr("sum(movie_bytes + actor_bytes + director_bytes)").first()[0]
        or 1
    )
    average_load = (demand.selectExpr("sum(asked)").first()[0] or 1) / len(tables.sites)
    storage_cost = col("stored_bytes") / catalogue_bytes
    traffic_cost = col("remote_requests") / average_load
    scoring_cols = {
        "cost": storage_cost + remote_weight * traffic_cost,
        "rule": site_rule(tables.sites),
    }
    seeds = {
        (s.name, tuple(seed)) for s in tables.sites for seed in ((), s.cities, cities)
    }
    while True:
        options = _build_row_filter_options(
            tables, supply, demand, _candidate_city_sets(tables, seeds, demand)
        )
        best = materialize(
            _select_cheapest_options(
                _with_people_options(options).withColumns(scoring_cols), cities
            )
        )
        best_city_sets = {(row.site, tuple(row.cities)) for row in best.collect()}
        if best_city_sets <= seeds:
            return best
        seeds = best_city_sets
