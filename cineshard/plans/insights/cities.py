"""Requested cities and ticket purchases by user location."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_set,
    explode_outer,
    sort_array,
    try_divide,
)

from cineshard.domain import CITIES, LOCATIONS, NEAREST_CINEMA_CITY
from cineshard.functions.measures import percent, text_array, total
from cineshard.operators.shaping import constant_rows
from cineshard.operators.totals import union_and_sum, stack, with_group_total
from cineshard.views.rollups import Rollups, Source

_MATRIX_KEY_SCHEMA = {"user_location": "string", "city": "string"}


def _city_column_name(city: str) -> str:
    return city.lower().replace(" ", "_")


def includes_home_city(nearest: Mapping[str, str] = NEAREST_CINEMA_CITY) -> Column:
    """Check whether ``cities`` contains ``user_location`` or its ``nearest`` cinema city."""
    has_home_city = array_contains("cities", col("user_location"))
    for location, city in nearest.items():
        has_home_city |= (col("user_location") == location) & array_contains(
            "cities", city
        )
    return has_home_city


def requests_per_location(spark: SparkSession, data: Source) -> DataFrame:
    """Count requests per user location."""
    return Rollups.of(spark, data).requests()


def own_city_request_rate(
    spark: SparkSession,
    data: Source,
    *,
    nearest: Mapping[str, str] = NEAREST_CINEMA_CITY
) -> DataFrame:
    """Return the count and percentage of requests that include the user's home city."""
    requests = Rollups.of(spark, data).wishes("cities")
    totals = requests.agg(
        total("requests").alias("requests"),
        total("requests", where=includes_home_city(nearest)).alias("own_city_requests"),
    )
    return totals.withColumn("own_city_pct", percent("own_city_requests", "requests"))


def cities_never_requested(spark: SparkSession, data: Source) -> DataFrame:
    """List each location's requested cities and the cinema cities it never requests.

    A site does not need to store movies that are shown only in never-requested cities.
    """
    requests = Rollups.of(spark, data).wishes("cities")
    city_mentions = requests.select(
        "user_location", explode_outer("cities").alias("city")
    )
    requested_cities = city_mentions.groupBy("user_location").agg(
        sort_array(collect_set("city")).alias("asked")
    )
    return requested_cities.withColumn(
        "never_asked", array_except(text_array(sorted(CITIES)), "asked")
    )


def city_presence_matrix(spark: SparkSession, data: Source) -> DataFrame:
    """Build a location-by-city matrix: 1 if any user in the location requested the city, else 0."""
    requests = Rollups.of(spark, data).wishes("cities")
    return requests.groupBy("user_location").agg(
        *(
            F.max(array_contains("cities", city))
            .cast("int")
            .alias(_city_column_name(city))
            for city in CITIES
        )
    )


def filter_known_locations(purchases: DataFrame) -> DataFrame:
    """Keep rows whose ``user_location`` and ``city`` exactly match the chain's known values."""
    return purchases.filter(
        col("user_location").isin(*LOCATIONS) & col("city").isin(*CITIES)
    )


def purchase_matrix(rollups: Rollups) -> DataFrame:
    """Sum ``purchases`` and ``tickets`` for every known ``user_location`` and cinema ``city``."""
    all_pairs = constant_rows(
        rollups.tables.spark, _MATRIX_KEY_SCHEMA, product(LOCATIONS, CITIES)
    )
    purchases = filter_known_locations(rollups.purchases())
    # At most 50 rows remain, so coalesce to one partition to avoid further shuffles.
    return union_and_sum(
        [stack([purchases, all_pairs]).coalesce(1)], list(_MATRIX_KEY_SCHEMA)
    )


def with_city_shares(tickets: DataFrame) -> DataFrame:
    """Add each city's ``share`` of the total ``tickets`` for its user location."""
    return with_group_total(tickets, "tickets", ["user_location"], "whole").select(
        "user_location",
        "city",
        "tickets",
        try_divide("tickets", "whole").alias("share"),
    )


def ticket_matrix(spark: SparkSession, data: Source) -> DataFrame:
    """Build a location-by-city matrix of tickets net of refunds, with a total per location."""
    city_totals = [
        total("tickets", col("city") == city).alias(_city_column_name(city))
        for city in CITIES
    ]
    purchases_by_location = purchase_matrix(Rollups.of(spark, data)).groupBy(
        "user_location"
    )
    return purchases_by_location.agg(*city_totals, total("tickets").alias("total"))


def ticket_city_shares(spark: SparkSession, data: Source) -> DataFrame:
    """Return each cinema city's share of tickets per user location."""
    return with_city_shares(purchase_matrix(Rollups.of(spark, data)))
