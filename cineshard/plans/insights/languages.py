"""Demand for English, which motivates storing English and non-English movies separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains

from cineshard.domain import ENGLISH
from cineshard.functions.measures import contains_only, percent, total
from cineshard.operators.arrays import length_histogram
from cineshard.views.rollups import Rollups, Source


def english_request_share(spark: SparkSession, data: Source) -> DataFrame:
    """Return counts and percentages of English-only requests and requests that include English."""
    requests = Rollups.of(spark, data).requested_languages()
    totals = requests.agg(
        total("requests").alias("requests"),
        total("requests", where=contains_only("lang", ENGLISH)).alias("english_only"),
        total("requests", where=array_contains("lang", ENGLISH)).alias("with_english"),
    )
    return totals.withColumns(
        {
            f"{column}_pct": percent(column, "requests")
            for column in ("english_only", "with_english")
        }
    )


def request_language_histogram(spark: SparkSession, data: Source) -> DataFrame:
    """Count requests by number of requested languages."""
    requests = Rollups.of(spark, data).requested_languages()
    return length_histogram(requests, "lang", "requests", "language_count")


def movies_without_english(spark: SparkSession, data: Source) -> DataFrame:
    """Return the count and percentage of movie rows without English as a spoken language."""
    movies = Rollups.of(spark, data).tables.stored("movies")
    language_counts = movies.value_counts("spoken_languages", weight="movies")
    is_non_english = ~array_contains("spoken_languages", ENGLISH)
    totals = language_counts.agg(
        total("movies").alias("movies"),
        total("movies", where=is_non_english).alias("without_english"),
    )
    return totals.withColumn(
        "without_english_pct", percent("without_english", "movies")
    )


def english_only_by_location(spark: SparkSession, data: Source) -> DataFrame:
    """Return the count and percentage of English-only requests per location."""
    requests = Rollups.of(spark, data).wishes("lang")
    totals = requests.groupBy("user_location").agg(
        total("requests").alias("requests"),
        total("requests", where=contains_only("lang", ENGLISH)).alias("english_only"),
    )
    return totals.withColumn("english_only_pct", percent("english_only", "requests"))
