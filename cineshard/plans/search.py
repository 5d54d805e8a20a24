"""Queries that replay the search log against the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    least,
    lit,
    struct,
)

from cineshard.operators.matching import match_counts_by, with_match_counts
from cineshard.operators.shaping import repartition_for_parallelism
from cineshard.operators.skew import salted_join
from cineshard.operators.totals import union_and_sum, deduplicate_with_counts
from cineshard.sources.schemas import list_columns
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import materialize

# Maps each request field to the column it searches, ordered from most to least selective.
SEARCHED_COLUMNS = {
    "director": "directors",
    "production_company": "production_companies",
    "actors": "actors",
    "genres": "genres",
    "country": "production_countries",
    "lang": "spoken_languages",
    "cities": "cities",
}

# Low-cardinality fields: a few dozen common values, each matching a large share of the movies.
BROAD_FIELDS = ("genres", "country", "lang", "cities")

# Skew threshold: ids with more rows than this in both movies and credits skip the row-level join.
CROWDED_ROWS = 500

_LATEST_YEAR = 9999


def _to_weighted_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate movies or credits, with counts in ``weight`` and request field column names."""
    renames = {column: field for field, column in SEARCHED_COLUMNS.items()}
    return deduplicate_with_counts(rows, "weight").withColumnsRenamed(
        {**renames, "release_year": "level"}
    )


def _find_skewed_ids(tables: Tables) -> DataFrame:
    id_dfs = [
        tables.movies().selectExpr("movie_id", "1 AS movies"),
        tables.credits().selectExpr("movie_id", "1 AS credits"),
    ]
    counts = union_and_sum(id_dfs, ["movie_id"]).dropna()
    return materialize(
        counts.filter(least("movies", "credits") > CROWDED_ROWS).select("movie_id")
    )


def _paired(tables: Tables, movies: DataFrame, credits: DataFrame) -> DataFrame:
    base_rows = salted_join(
        movies,
        credits.withColumnRenamed("weight", "credit_rows"),
        "movie_id",
        hot_in=tables.movies(),
        hot_in_right=tables.credits(),
    )
    weighted = base_rows.withColumn("weight", col("weight") * col("credit_rows"))
    return repartition_for_parallelism(
        weighted, sized_like=tables.stored("credits").rows
    )


def _count_matches_factorized(
    criteria: DataFrame, movies: DataFrame, credits: DataFrame
) -> DataFrame:
    """Count matches for each row of ``criteria``, which must be distinct.

    Multiplies the movies and credits match counts per movie id to avoid a many-to-many join.
    """

    def count_matches(df: DataFrame, count_col: str) -> DataFrame:
        fields = [field for field in SEARCHED_COLUMNS if field in df.columns]
        searches = criteria.select(
            "wishes", *(f"wishes.{name}" for name in ("level", *fields))
        )
        counts = match_counts_by(searches, df, fields, "movie_id")
        return counts.withColumnRenamed("matches", count_col)

    any_year_credits = credits.withColumn("level", lit(_LATEST_YEAR))
    joined = count_matches(movies, "movies").join(
        count_matches(any_year_credits, "credits"), ["wishes", "movie_id"]
    )
    return joined.groupBy("wishes").agg(expr("sum(movies * credits) AS more"))


def answer_requests(spark: SparkSession, data: Data) -> DataFrame:
    """Count requests, zero-result requests and total matching base rows per user.

    A base row (movies joined to credits) matches if it contains at least one requested item for
    every populated request field and was released in or after the request's ``from_year``.
    """
    tables = Tables.open(spark, data)
    movies = _to_weighted_rows(tables.movies("release_year", *list_columns("movies")))
    credits = _to_weighted_rows(tables.credits(*list_columns("credits")))
    searches = tables.requests("from_year", *SEARCHED_COLUMNS).selectExpr(
        "user_id", "coalesce(from_year, 0) AS level", *SEARCHED_COLUMNS
    )
    skewed_ids = _find_skewed_ids(tables)
    fields = list(SEARCHED_COLUMNS)
    base_rows = _paired(
        tables, salted_join(movies, skewed_ids, "movie_id", "left_anti"), credits
    )
    if skewed_ids.isEmpty():
        match_counts = with_match_counts(
            searches, base_rows, fields, broad=BROAD_FIELDS
        )
    else:
        searches = searches.withColumn("wishes", struct("level", *fields))
        partial_counts = materialize(
            with_match_counts(searches, base_rows, fields, broad=BROAD_FIELDS)
        )
        skewed_dfs = (
            salted_join(df, skewed_ids, "movie_id", "left_semi")
            for df in (movies, credits)
        )
        skewed_counts = _count_matches_factorized(
            partial_counts.select("wishes").distinct(), *skewed_dfs
        )
        match_counts = salted_join(
            partial_counts, skewed_counts, "wishes", "left"
        ).selectExpr("user_id", "matches + zeroifnull(more) AS matches")
    return match_counts.groupBy("user_id").agg(
        count("*").alias("requests"),
        count_if(col("matches") == 0).alias("unanswered"),
        F.sum("matches").alias("matches"),
    )


def _explode_names_by_role(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Explode each row's distinct actors and directors to ``keep``, ``credit_role``, ``name``."""
    unpivoted = rows.unpivot(keep, ["actor", "director"], "credit_role", "names")
    return unpivoted.select(
        *keep, "credit_role", explode(array_distinct("names")).alias("name")
    )


def requested_people_not_credited(spark: SparkSession, data: Data) -> DataFrame:
    """Return the requested actors and directors who are never credited in that role."""
    tables = Tables.open(spark, data)
    join_keys = ["credit_role", "name"]
    requests = tables.requests("actors", "director").toDF(
        "user_id", "actor", "director"
    )
    credits = tables.credits("actors", "directors").toDF(
        "movie_id", "actor", "director"
    )
    request_counts = (
        _explode_names_by_role(requests, ["user_id"])
        .groupBy(*join_keys)
        .agg(count("*").alias("requests"), count_distinct("user_id").alias("users"))
    )
    return request_counts.join(
        _explode_names_by_role(credits, []).distinct(), join_keys, "left_anti"
    )
