"""The analysis stage: every insight table in one job."""

from pyspark.sql import DataFrame, SparkSession

from cineshard.plans.insights import cities, genres, languages, people, years
from cineshard.plans.insights.summary import location_summary
from cineshard.session import run_concurrently
from cineshard.sources.output import OutputFolder
from cineshard.sources.tables import Data, Tables
from cineshard.views.rollups import MaterializedRollups

# Each insight is stored as TOPIC/NAME, under the name of its query.
INSIGHTS = {
    "summary": (location_summary,),
    "people": (
        people.frequent_actors_by_location,
        people.top_directors_by_location,
        people.top_director_versus_rest,
        people.distinct_actor_count,
    ),
    "cities": (
        cities.requests_per_location,
        cities.own_city_request_rate,
        cities.cities_never_requested,
        cities.city_presence_matrix,
        cities.ticket_matrix,
        cities.ticket_city_shares,
    ),
    "years": (
        years.earliest_requested_year,
        years.oldest_movies,
        years.movies_before_requested_years,
    ),
    "genres": (
        genres.distinct_genre_count,
        genres.genre_share_by_location,
        genres.movie_genre_histogram,
        genres.movie_genre_crosstab,
        genres.top_single_genres,
        genres.genres_paired_with_drama,
        genres.request_genre_histogram,
        genres.request_genre_crosstab,
        genres.frequent_genre_pairs,
        genres.drama_triple_genres,
    ),
    "languages": (
        languages.english_request_share,
        languages.request_language_histogram,
        languages.movies_without_english,
        languages.english_only_by_location,
    ),
}


def insights_report(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Store all insight tables in ``output_dir`` and return the summary per user location.

    Requests and purchases are read, joined with users and cleaned once for all the insights.
    """
    rollups = MaterializedRollups(Tables.open(spark, data))
    queries = {
        f"{topic}/{query.__name__}": query
        for topic, group in INSIGHTS.items()
        for query in group
    }
    output = OutputFolder.given_or_new(spark, output_dir, "insights")
    with output.commit() as draft:

        def write(name: str) -> None:
            queries[name](spark, rollups).write.parquet(draft.path(name))

        run_concurrently(spark, write, queries)
    return spark.read.parquet(output.path("summary/location_summary"))
