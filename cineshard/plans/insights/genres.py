"""Genre distributions in requests and movies, used to assess fragmentation by genre.

Duplicate genres count towards a list's length, and an empty list has length 0.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_remove, array_size, col

from cineshard.domain import MISSING_ITEM, NO_PREFERENCE
from cineshard.functions.measures import percent
from cineshard.operators import arrays
from cineshard.operators.ranking import top_overall, with_row_numbers
from cineshard.operators.totals import union_and_sum
from cineshard.views.rollups import Rollups, Source

# (location, genre) pairs for locations with a clear genre preference.
FAVOURITES = (
    ("Kibuts Gesher", "Documentary"),
    ("Kibuts Gesher", "Family"),
    ("Tel Aviv", "Action"),
    ("Haifa", "Drama"),
)
FAVOURITE_GENRES = tuple(genre for _, genre in FAVOURITES)


def _movie_genres(spark: SparkSession, data: Source) -> DataFrame:
    return Rollups.of(spark, data).movie_genres()


def _movie_genres_without_placeholder(spark: SparkSession, data: Source) -> DataFrame:
    """Remove the placeholder so it is not counted as a distinct genre, even under legacy rules."""
    return _movie_genres(spark, data).withColumn(
        "genres", array_remove("genres", MISSING_ITEM)
    )


def _requested_genres(spark: SparkSession, data: Source) -> DataFrame:
    return Rollups.of(spark, data).wishes("genres")


def distinct_genre_count(spark: SparkSession, data: Source) -> DataFrame:
    """Count the distinct genres in the catalogue."""
    return arrays.count_distinct_items(
        _movie_genres_without_placeholder(spark, data), "genres"
    )


def genre_share_by_location(spark: SparkSession, data: Source) -> DataFrame:
    """Return each genre's mention count and share per location, numbered alphabetically.

    A request without genres counts as one mention of 'None', which is last in every location.
    """
    mentions = arrays.count_items(
        _requested_genres(spark, data).withColumnRenamed("requests", "mentions"),
        arrays.fill_empty_items("genres", NO_PREFERENCE),
        "mentions",
        "genre",
        by=["user_location"],
        always=NO_PREFERENCE,
    )
    ranked = with_row_numbers(
        mentions.withColumn("whole", col("mentions")),
        ["user_location"],
        [col("genre") == NO_PREFERENCE, "genre"],
        group_totals=["whole"],
    )
    pct = percent("mentions", "whole").alias("pct")
    return ranked.select("user_location", "genre", "mentions", pct, "place")


def movie_genre_histogram(spark: SparkSession, data: Source) -> DataFrame:
    """Count movie rows by number of genres."""
    return arrays.length_histogram(
        _movie_genres(spark, data), "genres", "movies", "genre_count"
    )


def request_genre_histogram(spark: SparkSession, data: Source) -> DataFrame:
    """Count each location's requests by number of requested genres."""
    requests = _requested_genres(spark, data)
    return arrays.length_histogram(
        requests, "genres", "requests", "genre_count", by=["user_location"]
    )


def movie_genre_crosstab(
    spark: SparkSession,
    data: Source,
    *,
    genres: Sequence[str] = FAVOURITE_GENRES,
    lengths: Sequence[int] = (1, 2),
) -> DataFrame:
    """Cross-tabulate movies by favourite genre and genre count; ``pct`` is relative to all movies."""
    cells = list(product(genres, lengths))
    return arrays.membership_crosstab(
        _movie_genres(spark, data), "genres", "movies", cells
    ).select(
        col("length").alias("genre_count"),
        col("item").alias("genre"),
        col("of_length").alias("movies_of_count"),
        col("with_item").alias("movies"),
        percent("with_item", "whole").alias("pct"),
    )


def request_genre_crosstab(
    spark: SparkSession,
    data: Source,
    *,
    favourites: Sequence[tuple[str, str]] = FAVOURITES,
    lengths: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Cross-tabulate each location's requests by favourite genre and genre count.

    ``pct`` is relative to all requests from the location.
    """
    cells = [
        (location, genre, length)
        for location, genre in favourites
        for length in lengths
    ]
    crosstab = arrays.membership_crosstab(
        _requested_genres(spark, data),
        "genres",
        "requests",
        cells,
        by=["user_location"],
    )
    return crosstab.select(
        "user_location",
        col("item").alias("genre"),
        col("length").alias("genre_count"),
        col("of_length").alias("requests_of_count"),
        col("with_item").alias("requests"),
        percent("with_item", "whole").alias("pct"),
    )


def top_single_genres(
    spark: SparkSession, data: Source, *, places: int = 3
) -> DataFrame:
    """Return the most common genres among single-genre movies."""
    single_genre_movies = _movie_genres(spark, data).filter(array_size("genres") == 1)
    counts = arrays.count_items(single_genre_movies, "genres", "movies", "genre")
    return top_overall(counts, "movies", "genre", places)


def genres_paired_with_drama(
    spark: SparkSession, data: Source, *, genre: str = "Drama"
) -> DataFrame:
    """Count the genres that co-occur with ``genre`` in two-genre movies, and all distinct genres.

    The closer the two counts are, the harder it is to store the genre separately.
    """
    co_occurrences = arrays.summarise_co_occurrences(
        _movie_genres_without_placeholder(spark, data),
        "genres",
        "movies",
        genre,
        length=2,
    )
    return co_occurrences.toDF("movies", "paired_genres", "all_genres")


def drama_triple_genres(
    spark: SparkSession, data: Source, *, location: str = "Haifa", genre: str = "Drama"
) -> DataFrame:
    """Count the distinct genres in a location's three-genre requests that include ``genre``."""
    location_requests = _requested_genres(spark, data).filter(
        col("user_location") == location
    )
    co_occurrences = arrays.summarise_co_occurrences(
        location_requests, "genres", "requests", genre, length=3
    )
    return co_occurrences.select("requests", col("companions").alias("genres"))


def frequent_genre_pairs(
    spark: SparkSession,
    data: Source,
    *,
    location: str = "Tel Aviv",
    more_than: int = 800,
    containing: str | None = None,
) -> DataFrame:
    """Count a location's two-genre requests by ordered pair, keeping counts above ``more_than``."""
    condition = (col("user_location") == location) & (array_size("genres") == 2)
    if containing is not None:
        condition &= array_contains("genres", containing)
    pairs = (
        _requested_genres(spark, data)
        .filter(condition)
        .selectExpr(
            "get(genres, 0) AS first_genre",
            "get(genres, 1) AS second_genre",
            "requests",
        )
    )
    return union_and_sum([pairs], ["first_genre", "second_genre"]).filter(
        col("requests") > more_than
    )
