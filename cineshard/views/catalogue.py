"""Views of movies with their genres and credits."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode

from cineshard.operators.skew import salted_join
from cineshard.operators.totals import deduplicate_with_counts
from cineshard.sources.tables import Tables


def movie_genres(tables: Tables) -> DataFrame:
    """Return the distinct ``movie_id`` and ``genre`` pairs in the catalogue."""
    movies = tables.movies("genres").filter("movie_id IS NOT NULL")
    return movies.select("movie_id", explode("genres").alias("genre")).distinct()


def movie_actor_pairs(tables: Tables) -> DataFrame:
    """Return the distinct ``movie_id`` and ``actor`` pairs in the credits."""
    credits = tables.credits("actors").filter("movie_id IS NOT NULL")
    return credits.select("movie_id", explode("actors").alias("actor")).distinct()


def credit_counts(tables: Tables) -> DataFrame:
    """Return the number of ``credit_rows`` for each ``movie_id`` in the credits."""
    return deduplicate_with_counts(
        tables.credits().filter("movie_id IS NOT NULL"), "credit_rows"
    )


def credited_movies(tables: Tables, *fields: str) -> DataFrame:
    """Return movie rows that have credits, with the count of matching credits in ``base_rows``."""
    counts = credit_counts(tables).withColumnRenamed("credit_rows", "base_rows")
    return salted_join(
        tables.movies(*fields), counts, "movie_id", hot_in=tables.movies()
    )


def base_rows(
    tables: Tables, *movie_fields: str, where: Column | None = None
) -> DataFrame:
    """Join the movies matching ``where`` to their credits, adding ``actors`` and ``directors``.

    The result is meant to be written out, so its arrays keep the clean tables' placeholders.
    """
    movies = tables.stored("movies").select(
        ["movie_id", *movie_fields], placeholders=True
    )
    if where is not None:
        movies = movies.filter(where)
    credits = tables.stored("credits").clean().withColumnRenamed("id", "movie_id")
    return salted_join(
        movies,
        credits,
        "movie_id",
        hot_in=tables.movies(),
        hot_in_right=tables.credits(),
    )


def restrict_to_movies(tables: Tables, movies: DataFrame) -> Tables:
    """Restrict the tables to the given raw ``movies`` rows, so only their credits are parsed."""
    movie_ids = movies.selectExpr("movie_id AS id").distinct()
    credits = salted_join(tables.raw("credits"), movie_ids, "id", "left_semi")
    return replace(
        tables.replacing(movies=movies, credits=credits), design=tables.sites
    )
