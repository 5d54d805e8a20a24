"""Per-site data requirements derived from the search log."""

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    when,
)

from cineshard.domain import CITIES
from cineshard.fragments.placement import get_all_sites
from cineshard.functions.measures import total
from cineshard.operators.components import connected_components
from cineshard.operators.itemsets import frequent_itemsets
from cineshard.operators.totals import union_and_sum, stack
from cineshard.plans.design.routing import count_requests_by_routing_key
from cineshard.sources.schemas import list_columns
from cineshard.sources.tables import Data, Tables
from cineshard.views.audience import requests_by_location, requests_by_site


def derive_site_needs(
    spark: SparkSession, data: Data, *, remote_pct: int = 4
) -> DataFrame:
    """Return the years, cities and actor/director columns that each site's users request.

    A site needs the actors or director column if more than ``remote_pct`` percent of its requests
    use it. Otherwise, those requests can be forwarded to another site.
    """
    tables = Tables.open(spark, data)
    requested_cities = [
        when(bool_or(array_contains("cities", city)), city) for city in sorted(CITIES)
    ]
    site_demand = (
        stack([count_requests_by_routing_key(tables), get_all_sites(tables)])
        .groupBy("site")
        .agg(
            total("requests").alias("requests"),
            F.min("from_year").alias("earliest_year"),
            array_compact(array(*requested_cities)).alias("asked_cities"),
            total("requests", where=col("uses_actors")).alias("actor_requests"),
            total("requests", where=col("uses_director")).alias("director_requests"),
        )
    )
    return site_demand.withColumns(
        {
            "needs_actors": 100 * col("actor_requests") > remote_pct * col("requests"),
            "needs_director": 100 * col("director_requests")
            > remote_pct * col("requests"),
        }
    )


def request_field_affinity(spark: SparkSession, data: Data) -> DataFrame:
    """Count the requests per location that use each field and each pair of fields.

    Columns that are queried together are best stored together.
    """
    fields = sorted(list_columns("queries"))
    pairs_sql = ", ".join(
        f"struct('{a}' AS field_a, '{b}' AS field_b, uses_{a} AND uses_{b} AS uses_both)"
        for a, b in combinations_with_replacement(fields, 2)
    )
    group_cols = ["user_location", "field_a", "field_b"]
    usage = (
        requests_by_location(Tables.open(spark, data), uses=fields)
        .selectExpr("user_location", f"inline(array({pairs_sql}))", "requests")
        .selectExpr(
            *group_cols, "if(uses_both, requests, 0) AS requests_using", "requests"
        )
    )
    return union_and_sum([usage], group_cols)


def disjoint_genre_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Find the connected components of genres that are requested together, per location.

    Each group is named after its first genre. No request spans two groups, so each group could be
    stored as a separate fragment.
    """
    edges = (
        requests_by_location(Tables.open(spark, data), "genres")
        .selectExpr(
            "user_location", "array_min(genres) AS first", "explode(genres) AS genre"
        )
        .selectExpr(
            "struct(user_location, first AS genre) AS source",
            "struct(user_location, genre) AS target",
        )
    )
    return connected_components(edges).selectExpr(
        "node.user_location",
        "node.genre",
        "component.genre AS group_name",
        "CAST(size AS int) AS group_size",
    )


def frequent_request_patterns(
    spark: SparkSession, data: Data, *, min_share: Fraction = Fraction(5, 100)
) -> DataFrame:
    """Find frequent itemsets of genre, language and city filters in each site's requests."""
    tables = Tables.open(spark, data)
    fields = ("genres", "lang", "cities")
    conditions = ", ".join(
        f"transform({field}, item -> '{field}=' || item)" for field in fields
    )
    baskets = requests_by_site(tables, *fields).selectExpr(
        "site", f"concat({conditions}) AS items", "requests"
    )
    return frequent_itemsets(
        baskets, "site", "items", "requests", min_share
    ).selectExpr(
        "site",
        "array_join(items, '|') AS pattern",
        "array_size(items) AS conditions",
        "requests",
    )
