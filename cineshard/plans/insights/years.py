"""Earliest requested release years, and how much of the catalogue predates them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.operators.ranking import rows_at_minimum
from cineshard.operators.thresholds import with_threshold_counts
from cineshard.views.rollups import Rollups, Source


def earliest_requested_year(spark: SparkSession, data: Source) -> DataFrame:
    """Return the earliest requested release year per location, or null if none was specified."""
    requests = Rollups.of(spark, data).wishes("from_year")
    return requests.groupBy("user_location").agg(
        F.min("from_year").alias("earliest_year")
    )


def oldest_movies(spark: SparkSession, data: Source) -> DataFrame:
    """Return the movie rows with the earliest release year in the catalogue."""
    movies = Rollups.of(spark, data).tables.movies("title", "release_year")
    return rows_at_minimum(movies, "release_year")


def movies_before_requested_years(spark: SparkSession, data: Source) -> DataFrame:
    """Count movie rows released before, and in or after, each location's earliest requested year."""
    earliest_years = earliest_requested_year(spark, data).filter(
        "earliest_year IS NOT NULL"
    )
    movies = Rollups.of(spark, data).tables.movies("release_year")
    counts = with_threshold_counts(
        earliest_years, "earliest_year", movies, "release_year"
    )
    return counts.withColumnsRenamed(
        {"below": "movies_before", "reaching": "movies_in_range"}
    )
