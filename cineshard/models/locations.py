"""Predict user locations from search behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cineshard.domain import LOCATIONS
from cineshard.models import classifier
from cineshard.operators.shaping import repartition_for_parallelism
from cineshard.operators.skew import salted_join
from cineshard.operators.totals import deduplicate_with_counts
from cineshard.sources.output import OutputFolder
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import materialize
from cineshard.views.audience import distinct_user_locations

_NUM_FEATURES = 1 << 12

# Feature tokens for a search request. Cities are excluded to avoid target leakage. Actor and
# director names are too high-cardinality to learn, so only their presence is used.
_TOKENS_SQL = """
    concat(
        genres,
        lang,
        array(
            concat('genres: ', array_size(genres)),
            concat('languages: ', array_size(lang)),
            concat('actors: ', uses_actors),
            concat('director: ', uses_director),
            concat_ws(': ', 'from', from_year)
        )
    ) AS tokens
"""


def _tokenize_requests(tables: Tables, users: DataFrame) -> DataFrame:
    """Return the columns of ``users`` and the ``tokens`` for each of their requests."""
    queries = tables.stored("queries")
    flags = queries.usage_flags(["actors", "director"])
    user_requests = salted_join(
        repartition_for_parallelism(queries.rows), users, "user_id", hot_in=queries.rows
    )
    decoded = queries.decode(
        user_requests.withColumns(flags),
        ["genres", "lang", "from_year"],
        keep=[*users.columns, *flags],
    )
    return decoded.selectExpr(*users.columns, _TOKENS_SQL)


def _get_search_users(tables: Tables) -> DataFrame:
    """Return each search user's ``requests`` count and ``known_location``, if unique and valid."""
    known_locations = (
        distinct_user_locations(tables)
        .groupBy("user_id")
        .agg(
            count("*").alias("locations"),
            F.max("user_location").alias("known_location"),
        )
        .filter((col("locations") == 1) & col("known_location").isin(*LOCATIONS))
        .drop("locations")
    )
    request_counts = deduplicate_with_counts(
        tables.requests().filter("user_id IS NOT NULL"), "requests"
    )
    return request_counts.join(known_locations, "user_id", "left")


def predict_request_location(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Predict a location for every search user who is not in the training set.

    This covers users whose location is missing, unrecognised or conflicting, and a 20% holdout of
    the rest, whose ``known_location`` can be used to measure accuracy. Training users are weighted
    equally, so a shared account cannot bias the model. Without training data, no model is saved
    and every user defaults to the first location.
    """
    tables = Tables.open(spark, data)
    search_users = materialize(_get_search_users(tables))
    is_training = col("known_location").isNotNull() & ~classifier.is_held_out("user_id")
    training_locations = (
        search_users.filter(is_training).select("known_location").distinct().collect()
    )
    if not training_locations:
        default_location = lit(LOCATIONS[0]).alias("predicted_location")
        return search_users.select("user_id", "known_location", default_location)

    examples = _tokenize_requests(tables, search_users.filter(is_training)).selectExpr(
        "tokens", "known_location AS label", "1 / requests AS weight"
    )
    model = classifier.train(
        examples, sorted(location for (location,) in training_locations), _NUM_FEATURES
    )
    with OutputFolder.given_or_new(
        spark, output_dir, "location-model"
    ).commit() as staging:
        model.save(staging.path("location_model"))
    predictions = classifier.predict(
        model,
        _tokenize_requests(tables, search_users.filter(~is_training)),
        ["user_id", "known_location"],
    )
    return predictions.withColumnRenamed("predicted", "predicted_location")
