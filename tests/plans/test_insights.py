"""Test insight queries on a small synthetic dataset against hand-computed results."""

import pytest

from cineshard.plans.insights import cities, genres, people, years
from cineshard.plans.insights.summary import location_summary
from cineshard.plans.sales import location_city_independence
from tests.support import bag, make_record_cell, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    base_request = {
        "user_id": 1,
        "cities": "['Tiberias']",
        "from_realese_date": "[1990]",
    }
    return write_tables(
        tmp_path_factory.mktemp("handful"),
        users=[
            (1, "Kibuts Gesher"),
            (2, "Haifa"),
            (2, "Haifa"),
            (3, None),
            (None, "Eilat"),
        ],
        queries=[
            base_request | {"genres": "['Family', 'Drama']", "director": "['Ada Vel']"},
            base_request | {"genres": '["Family","Drama"]', "director": "['Ada Vel']"},
            base_request | {"genres": "['Action', 'Action']", "lang": "['English']"},
            {"user_id": 2, "cities": "['Eilat']", "from_realese_date": "[2010]"},
            {"user_id": 3, "genres": "['Dra"},
            {"user_id": 4},
            {"user_id": None},
        ],
        tickets=[(1, 7, 5, "Haifa", 1), (1, 7, -2, "Haifa", 1), (2, 7, 4, "Eilat", 2)],
        movies=[
            {
                "movie_id": 7,
                "release_date": "1/1/1990",
                "genres": make_record_cell("Drama", "Family"),
            },
            {"movie_id": 8, "release_date": "1874-12-09", "genres": "[]"},
            {"movie_id": None, "genres": make_record_cell("Action")},
        ],
    )


def test_summary_counts_duplicate_users_twice_and_excludes_unknown_users(spark, folder):
    assert bag(location_summary(spark, folder)) == bag(
        [
            ("Kibuts Gesher", 3, 3, 1990, "Action", 3, 1, 1, 3),
            ("Haifa", 2, 0, 2010, None, 2, 2, 0, 8),
            (None, 1, 0, None, None, 1, 1, 0, 0),
        ]
    )


def test_own_city_request_rate_uses_nearest_city_mapping(spark, folder):
    assert cities.own_city_request_rate(spark, folder).first() == (6, 3, 50.0)
    remapped_df = cities.own_city_request_rate(
        spark, folder, nearest={"Haifa": "Eilat"}
    )
    assert remapped_df.first() == (6, 2, 33.33)


def test_undated_movies_match_every_year_range(spark, folder):
    counts_df = years.movies_before_requested_years(spark, folder)
    assert bag(counts_df) == bag([("Kibuts Gesher", 1990, 1, 2), ("Haifa", 2010, 2, 1)])
    assert bag(years.oldest_movies(spark, folder)) == bag([(8, "Empty", 1874)])


def test_genre_pairs_are_counted_across_list_formats(spark, folder):
    def get_pairs(**options):
        return bag(
            genres.frequent_genre_pairs(
                spark, folder, location="Kibuts Gesher", **options
            )
        )

    assert get_pairs(more_than=1) == bag([("Family", "Drama", 2)])
    assert get_pairs(more_than=0, containing="Action") == bag([("Action", "Action", 1)])


def test_missing_director_is_ranked_with_named_directors(spark, folder):
    assert bag(people.top_director_versus_rest(spark, folder, more_than=1)) == bag(
        [
            ("Kibuts Gesher", "Ada Vel", 2, 3, 66.67, 33.33),
            ("Haifa", "None", 2, 2, 100.0, 0.0),
        ]
    )


def test_one_to_one_location_city_sales_are_fully_dependent(spark, folder):
    assert location_city_independence(spark, folder).first() == (4, 4.0, 1, 1.0)
