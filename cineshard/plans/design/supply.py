"""Compare a design's data placement with user search demand and ticket sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    col,
    collect_set,
    explode,
    explode_outer,
    sort_array,
    when,
)

from cineshard.domain import CITIES, ENGLISH
from cineshard.fragments.placement import (
    get_all_sites,
    screening_site_names,
    storage_site_names,
)
from cineshard.functions.measures import text_array, total
from cineshard.operators.arrays import count_items
from cineshard.operators.thresholds import reverse_cumulative_sum
from cineshard.operators.totals import (
    union_and_sum,
    deduplicate_with_counts,
    stack,
    with_group_total,
)
from cineshard.sources.tables import Data, Tables
from cineshard.views.audience import purchases_by_site, requests_by_site
from cineshard.views.catalogue import credit_counts, credited_movies, movie_genres


def movie_replication(spark: SparkSession, data: Data) -> DataFrame:
    """Return the sites that store a replica of each movie, or the reason it is not stored."""
    tables = Tables.open(spark, data)
    candidate_sites = (
        tables.movies("release_year", "cities")
        .filter("movie_id IS NOT NULL")
        .withColumn("site", explode_outer(storage_site_names(tables.sites)))
        .groupBy("movie_id")
        .agg(
            collect_set("site").alias("wanted_at"),
            F.max("release_year").alias("latest_year"),
        )
    )
    has_credits = col("credit_rows").isNotNull()
    sites = when(has_credits, sort_array("wanted_at")).otherwise(text_array([]))
    reason = (
        when(~has_credits, "no_credits")
        .when(
            col("latest_year") < min(site.min_year for site in tables.sites), "too_old"
        )
        .when(array_size("wanted_at") == 0, "not_shown")
    )
    return candidate_sites.join(credit_counts(tables), "movie_id", "left").select(
        "movie_id",
        sites.alias("sites"),
        array_size(sites).alias("copies"),
        reason.alias("reason"),
    )


def minterm_fragment_sizes(spark: SparkSession, data: Data) -> DataFrame:
    """Count rows and tickets sold per minterm of the year, language and city predicates.

    Every fragment of the default design is a union of these minterm fragments.
    """
    tables = Tables.open(spark, data)
    year = col("release_year")
    minterm_columns = {
        "year_band": when(year < 1990, "before_1990")
        .when(year < 2010, "1990_to_2009")
        .otherwise("from_2010"),
        "english": array_contains("spoken_languages", ENGLISH),
        "shown_in": array_join(
            array_intersect(text_array(sorted(CITIES)), "cities"), ","
        ),
    }
    movies = tables.movies("release_year", "spoken_languages", "cities").withColumns(
        minterm_columns
    )
    ticket_sales = tables.tickets.groupBy("movie_id").agg(
        F.sum("number_of_tickets").alias("sold")
    )
    demand = (
        deduplicate_with_counts(
            movies.select("movie_id", *minterm_columns), "movie_rows"
        )
        .join(ticket_sales, "movie_id", "left")
        .selectExpr(*minterm_columns, "movie_rows", "movie_rows * sold AS tickets")
    )
    return union_and_sum([demand], list(minterm_columns))


def year_cutoff_tradeoff(spark: SparkSession, data: Data) -> DataFrame:
    """Count the rows stored and requests covered per site, using each requested year as a cutoff."""
    tables = Tables.open(spark, data)
    requests = requests_by_site(tables, "from_year").selectExpr(
        "site", "from_year AS cutoff", "requests AS asked"
    )
    screened_movies = credited_movies(tables, "release_year", "cities").select(
        explode(screening_site_names(tables.sites)).alias("site"),
        col("release_year").alias("cutoff"),
        "base_rows",
    )
    cutoff_totals = union_and_sum(
        [requests, screened_movies], ["site", "cutoff"]
    ).withColumns(
        {
            "stored_rows": reverse_cumulative_sum("base_rows", "cutoff", by=["site"]),
            "covered_requests": reverse_cumulative_sum("asked", "cutoff", by=["site"]),
        }
    )
    return (
        with_group_total(cutoff_totals, "asked", ["site"], "requests")
        .filter("asked > 0 AND cutoff IS NOT NULL")
        .select("site", "cutoff", "stored_rows", "covered_requests", "requests")
    )


def ticket_locality(spark: SparkSession, data: Data) -> DataFrame:
    """Count the tickets each site's users bought for movies stored locally, remotely or nowhere."""
    tables = Tables.open(spark, data)
    purchases = purchases_by_site(tables, "movie_id")
    stored_movies = (
        movie_replication(spark, tables)
        .filter("copies > 0")
        .select("movie_id", "sites")
    )
    is_local = array_contains("sites", col("site"))
    return (
        stack(
            [purchases.join(stored_movies, "movie_id", "left"), get_all_sites(tables)]
        )
        .groupBy("site")
        .agg(
            total("purchases").alias("purchases"),
            total("tickets", where=is_local).alias("local_tickets"),
            total("tickets", where=~is_local).alias("remote_tickets"),
            total("tickets", where=col("sites").isNull()).alias("unstored_tickets"),
        )
    )


def genre_demand_supply_sales(spark: SparkSession, data: Data) -> DataFrame:
    """Count requests, stored movies and purchases per site and genre."""
    tables = Tables.open(spark, data)
    requests = requests_by_site(tables, "genres")
    demand = count_items(
        requests, array_distinct("genres"), "requests", "genre", by=["site"]
    )
    supply = (
        tables.movies("release_year", "cities", "genres")
        .withColumn("site", explode(storage_site_names(tables.sites)))
        .select("movie_id", "site", explode("genres").alias("genre"))
        .distinct()
        .join(credit_counts(tables), "movie_id")
        .selectExpr("site", "genre", "1 AS stored_movies")
    )
    sales = (
        purchases_by_site(tables, "movie_id")
        .join(movie_genres(tables), "movie_id")
        .select("site", "genre", "purchases")
    )
    return union_and_sum([demand, supply, sales], ["site", "genre"])
