"""Predict a movie's genre from its overview, so that genre searches can find it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    sort_array,
)

from cineshard.functions.measures import text_array
from cineshard.models.classifier import is_held_out
from cineshard.operators.skew import salted_join
from cineshard.operators.totals import union_and_sum
from cineshard.sources.output import OutputFolder
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import materialize
from cineshard.views.catalogue import movie_genres

_SMOOTHING = 0.1

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _tokenize_overviews(tables: Tables) -> DataFrame:
    """Return ``movie_id``, ``known_genres`` and ``tokens`` for each distinct overview of a movie."""
    overviews = tables.movie_texts("overview").dropna()
    genres = (
        movie_genres(tables)
        .groupBy("movie_id")
        .agg(collect_list("genre").alias("genres"))
    )
    words = regexp_extract_all(lower("overview"), lit(_WORD_PATTERN), 0)
    return salted_join(
        overviews.distinct(), genres, "movie_id", "left", hot_in=overviews
    ).select(
        "movie_id",
        coalesce(sort_array("genres"), text_array([])).alias("known_genres"),
        array_distinct(words).alias("tokens"),
    )


def _train_naive_bayes(examples: DataFrame) -> dict[str, DataFrame]:
    """Train Naive Bayes as two log-space tables, so it scales to any number of genres and words.

    ``genres`` has each genre's log ``prior`` and the log-probability of an ``unseen`` word.
    ``words`` has the ``gain`` over that baseline for each observed ``token`` and ``genre`` pair.
    """
    genre_tokens = examples.selectExpr("genre", "explode(tokens) AS token", "weight")
    counts = materialize(union_and_sum([genre_tokens], ["genre", "token"]))
    vocab_size = counts.select("token").distinct().count() + 1
    smoothed_total = expr("sum(weight * array_size(tokens))") + _SMOOTHING * vocab_size
    gain = log1p(col("weight") / _SMOOTHING)
    return {
        "genres": examples.groupBy("genre").agg(
            log(F.sum("weight")).alias("prior"),
            log(_SMOOTHING / smoothed_total).alias("unseen"),
        ),
        "words": counts.select("token", "genre", gain.alias("gain")),
    }


def _predict_genres(
    overviews: DataFrame, genres: DataFrame, words: DataFrame
) -> DataFrame:
    """Return the most likely genre per ``movie_id``, among those seen with any of its words."""
    tokens = overviews.selectExpr("movie_id", "explode(tokens) AS token")
    gains = union_and_sum(
        [salted_join(tokens, words, "token").drop("token")], ["movie_id", "genre"]
    )
    lengths = overviews.groupBy("movie_id").agg(
        expr("sum(array_size(tokens)) AS length")
    )
    scored = salted_join(materialize(gains.join(lengths, "movie_id")), genres, "genre")
    prediction_sql = (
        "max_by(genre, (prior + length * unseen + gain, genre)) AS predicted_genre"
    )
    return scored.groupBy("movie_id").agg(expr(prediction_sql))


def predict_missing_genres(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Predict a genre for every movie that has an overview and is not in the training set.

    This covers movies without genres and a 20% holdout of the rest, whose ``known_genres`` can be
    used to measure accuracy. An overview with no known words falls back to the most common genre.
    Without training data the prediction is null. The model is saved under ``genre_model``.
    """
    overviews = materialize(_tokenize_overviews(Tables.open(spark, data)))
    is_training = (array_size("known_genres") > 0) & ~is_held_out("movie_id")
    examples = overviews.filter(is_training).selectExpr(
        "tokens",
        "explode(known_genres) AS genre",
        "1 / array_size(known_genres) AS weight",
    )
    output = OutputFolder.given_or_new(spark, output_dir, "genre-model")
    model = _train_naive_bayes(examples)
    with output.commit() as staging:
        for name, table in model.items():
            table.write.parquet(f"{staging.path('genre_model')}/{name}")
    genres, words = (
        output.read(f"genre_model/{name}", dict(model[name].dtypes)) for name in model
    )

    inference_df = overviews.filter(~is_training)
    most_common_genre = lit(
        genres.selectExpr("max_by(genre, (prior, genre))").first()[0]
    )
    return (
        inference_df.select("movie_id", "known_genres")
        .distinct()
        .join(_predict_genres(inference_df, genres, words), "movie_id", "left")
        .withColumn("predicted_genre", coalesce("predicted_genre", most_common_genre))
    )
