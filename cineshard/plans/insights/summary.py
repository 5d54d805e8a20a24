"""Summary of key metrics, with one row per user location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, struct, when

from cineshard.domain import ENGLISH
from cineshard.functions.measures import contains_only, total
from cineshard.operators.totals import stack
from cineshard.plans.insights.cities import includes_home_city
from cineshard.views.rollups import Rollups, Source


def _sum_requests_where(field: str | None, condition: Column | bool = True) -> Column:
    return total("requests", where=col("field").eqNullSafe(field) & condition)


def location_summary(spark: SparkSession, data: Source) -> DataFrame:
    """Summarise search behaviour and ticket purchases for each location with requests."""
    rollups = Rollups.of(spark, data)
    count_exprs = {
        "requests": _sum_requests_where(None),
        "own_city": _sum_requests_where("cities", includes_home_city()),
        "no_actor": _sum_requests_where(None, ~col("uses_actors")),
        "no_director": _sum_requests_where(None, ~col("uses_director")),
        "english_only": _sum_requests_where("lang", contains_only("lang", ENGLISH)),
        "tickets": total("tickets"),
    }
    request_rollup = rollups.habits().withColumn("genre", explode_outer("genres"))
    genre_totals = (
        stack([request_rollup, rollups.purchases()])
        .groupBy("user_location", "genre")
        .agg(
            _sum_requests_where("genres").alias("mentions"),
            F.min("from_year").alias("from_year"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    genre_sort_key = when(col("genre").isNotNull(), struct(-col("mentions"), "genre"))
    requests, own_city, *other_counts = (
        total(name).alias(name) for name in count_exprs
    )
    summary = genre_totals.groupBy("user_location").agg(
        requests,
        own_city,
        F.min("from_year").alias("earliest_year"),
        F.min(genre_sort_key)["genre"].alias("top_genre"),
        *other_counts,
    )
    return summary.filter("requests > 0")
