"""Demand for actors and directors, used to decide which sites need those columns.

Each name in a request counts as one mention; a request without names is one mention of 'None'.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_remove,
    asc,
    col,
    desc,
    desc_nulls_last,
    when,
)

from cineshard.domain import MISSING_ITEM, NO_PREFERENCE
from cineshard.functions.measures import percent
from cineshard.operators import arrays
from cineshard.operators.ranking import top_per_group, with_row_numbers
from cineshard.operators.totals import with_group_total
from cineshard.views.rollups import Rollups, Source

# Names with at most this many mentions in a location are treated as noise.
MENTION_NOISE_THRESHOLD = 10


def _frequent_names(rollups: Rollups, field: str, more_than: int) -> DataFrame:
    """Count ``mentions`` of each frequent ``name`` in ``field`` per ``user_location``.

    An extra null-name row per location holds its total ``requests``, avoiding a second pass.
    """
    requests = rollups.wishes(field).withColumnRenamed("requests", "mentions")
    names = array_prepend(arrays.fill_empty_items(field, NO_PREFERENCE), None)
    counts = arrays.count_items(
        requests, names, "mentions", "name", by=["user_location"]
    )
    is_total = col("name").isNull()
    frequent_names = counts.filter(is_total | (col("mentions") > more_than))
    return frequent_names.withColumn("requests", when(is_total, col("mentions")))


def _mention_sort_order() -> list[Column]:
    return [desc_nulls_last("requests"), desc("mentions"), asc("name")]


def distinct_actor_count(spark: SparkSession, data: Source) -> DataFrame:
    """Return the exact number of distinct actors in the credits."""
    casts = Rollups.of(spark, data).tables.credits("actors")
    cleaned_casts = casts.withColumn("actors", array_remove("actors", MISSING_ITEM))
    return arrays.count_distinct_items(cleaned_casts, "actors")


def frequent_actors_by_location(
    spark: SparkSession, data: Source, *, more_than: int = MENTION_NOISE_THRESHOLD
) -> DataFrame:
    """Rank each location's frequently requested actors by mentions, with its request total."""
    name_counts = _frequent_names(Rollups.of(spark, data), "actors", more_than)
    ranked = with_row_numbers(
        name_counts, ["user_location"], _mention_sort_order(), group_totals=["requests"]
    )
    return ranked.filter("name IS NOT NULL").selectExpr(
        "user_location", "name AS actor", "mentions", "requests", "place - 1 AS place"
    )


def top_directors_by_location(
    spark: SparkSession,
    data: Source,
    *,
    places: int = 5,
    more_than: int = MENTION_NOISE_THRESHOLD
) -> DataFrame:
    """Return each location's most requested directors, with its request total."""
    name_counts = _frequent_names(Rollups.of(spark, data), "director", more_than)
    top_names = top_per_group(
        name_counts, ["user_location"], _mention_sort_order(), places + 1
    )
    ranked = with_group_total(top_names, "requests", ["user_location"], "requests")
    return ranked.filter("name IS NOT NULL").selectExpr(
        "user_location",
        "place - 1 AS place",
        "name AS director",
        "mentions",
        "requests",
    )


def top_director_versus_rest(
    spark: SparkSession, data: Source, *, more_than: int = MENTION_NOISE_THRESHOLD
) -> DataFrame:
    """Return the request share of each location's top director, often 'None' (no preference)."""
    top_pct = percent("mentions", "requests")
    return top_directors_by_location(spark, data, places=1, more_than=more_than).select(
        "user_location",
        col("director").alias("top_director"),
        "mentions",
        "requests",
        top_pct.alias("top_pct"),
        F.round(100 - top_pct, 2).alias("rest_pct"),
    )
