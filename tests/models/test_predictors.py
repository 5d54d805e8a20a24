from collections import Counter

from pyspark.ml import PipelineModel

from cineshard.domain import LOCATIONS
from cineshard.models.genres import predict_missing_genres
from cineshard.models.locations import predict_request_location
from tests.support import bag, make_record_cell, sql, write_tables

SEARCHER_LOCATIONS_SQL = """
    SELECT user_id, if(len(homes) = 1 AND homes[1] IN (FROM known_locations), homes[1], NULL)
    FROM (SELECT DISTINCT user_id FROM queries WHERE user_id IS NOT NULL)
    LEFT JOIN (SELECT user_id, list(DISTINCT user_location) AS homes FROM users GROUP BY user_id)
        USING (user_id)
"""
DESCRIBED_MOVIES_SQL = """
    SELECT movie_id, list_sort(list_distinct(flatten(list(genres))))
    FROM movie_items SEMI JOIN (FROM movies WHERE overview IS NOT NULL) USING (movie_id)
    GROUP BY movie_id
"""


def exclude_training_rows(rows):
    return bag((key, label) for key, label in rows if not label or key % 5 == 0)


def test_location_accuracy_on_held_out_users(spark, sample_dir, tmp_path):
    rows = predict_request_location(spark, sample_dir, str(tmp_path)).collect()
    is_correct = [
        row.predicted_location == row.known_location
        for row in rows
        if row.known_location
    ]
    assert sum(is_correct) >= 0.75 * len(is_correct) > 100
    saved_model = PipelineModel.load(f"{tmp_path}/location_model")
    assert saved_model.stages[-1].getLabels() == sorted(LOCATIONS)


def test_predicts_location_for_all_non_training_users(large_spark, odd_dir):
    rows = predict_request_location(large_spark, odd_dir).collect()
    assert bag(row[:2] for row in rows) == exclude_training_rows(
        sql(odd_dir, SEARCHER_LOCATIONS_SQL)
    )
    assert {row.predicted_location for row in rows} <= set(LOCATIONS)


def test_no_label_leakage_from_cities_or_held_out_locations(spark, tmp_path):
    def make_queries(user_id, genre, city):
        return [
            {"user_id": user_id, "genres": f"['{genre}']", "cities": str([city] * 9)}
        ]

    training_queries = make_queries(1, "Drama", "Haifa") + make_queries(
        2, "Action", "Eilat"
    )
    data_dir = write_tables(
        tmp_path,
        users=[(1, "Haifa"), (2, "Eilat"), (5, "Eilat")],
        queries=training_queries + make_queries(5, "Drama", "Eilat") * 9,
    )
    assert bag(predict_request_location(spark, data_dir)) == bag(
        [(5, "Eilat", "Haifa")]
    )


def test_genre_model_beats_most_frequent_baseline(spark, sample_dir, tmp_path):
    training_genres = [
        genres
        for movie_id, genres in sql(sample_dir, DESCRIBED_MOVIES_SQL)
        if movie_id % 5
    ]
    [(baseline_genre, _)] = Counter(
        genre for genres in training_genres for genre in genres
    ).most_common(1)
    rows = predict_missing_genres(spark, sample_dir, str(tmp_path)).collect()
    hits = sum(row.predicted_genre in row.known_genres for row in rows)
    assert hits > sum(baseline_genre in row.known_genres for row in rows)
    saved_genres = spark.read.parquet(f"{tmp_path}/genre_model/genres").collect()
    assert {row.genre for row in saved_genres} == {
        genre for genres in training_genres for genre in genres
    }


def test_predicts_rarest_of_many_genres(spark, tmp_path):
    genres = [*range(150), *range(150), 150]
    movies = [
        {
            "movie_id": 5 * i + 1,
            "overview": f"a tale{genre}",
            "genres": make_record_cell(f"G{genre}"),
        }
        for i, genre in enumerate(genres)
    ]
    data_dir = write_tables(
        tmp_path, movies=[*movies, {"movie_id": 5, "overview": "A tale150"}]
    )
    assert bag(predict_missing_genres(spark, data_dir)) == bag([(5, [], "G150")])


def test_predicts_genre_for_all_non_training_movies(large_spark, odd_dir):
    movies = sql(odd_dir, DESCRIBED_MOVIES_SQL)
    training_genres = {
        genre for movie_id, genres in movies if movie_id % 5 for genre in genres
    }
    rows = predict_missing_genres(large_spark, odd_dir).collect()
    assert bag(row[:2] for row in rows) == exclude_training_rows(movies)
    assert {row.predicted_genre for row in rows} <= training_genres


def test_empty_training_set_falls_back_to_defaults(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        users=[(5, "Eilat")],
        queries=[{"user_id": 5}],
        movies=[{"movie_id": 5, "overview": "", "genres": make_record_cell("Drama")}],
    )
    assert bag(predict_request_location(spark, data_dir)) == bag(
        [(5, "Eilat", LOCATIONS[0])]
    )
    assert bag(predict_missing_genres(spark, data_dir)) == bag([(5, ["Drama"], None)])
