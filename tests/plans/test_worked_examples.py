"""Test queries against hand-computed results for a fictional two-site cinema chain."""

import pytest

from cineshard import Site, Tables
from cineshard.jobs.ingest import write_clean_tables
from cineshard.registry import all_queries
from cineshard.sources.cleaning import LEGACY_RULES
from cineshard.sources.output import OutputFolder
from tests.support import bag, make_record_cell, write_tables

SITES = (
    Site("North", "Haifa", 2000, ("Haifa",)),
    Site("South", "Eilat", 1990, ("Eilat",), keeps_actors=False),
)


def movie(movie_id, year, city, title, *genres):
    return {
        "movie_id": movie_id,
        "release_date": f"1/1/{year}",
        "cities": str([city]),
        "title": title,
        "genres": make_record_cell(*genres),
        "spoken_languages": make_record_cell("English"),
    }


def request(user_id, year, city, **filters):
    return {
        "user_id": user_id,
        "from_realese_date": f"[{year}]",
        "cities": str([city]),
        **filters,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write tables where North stores movie 1, South movie 2, and neither 3 (old, no credits)."""
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        users=[(1, "Haifa"), (2, "Eilat"), (3, "Eilat"), (3, "Eilat")],
        movies=[
            movie(1, 2012, "Haifa", "Empty", "Drama", "Family"),
            movie(2, 1995, "Eilat", "", "Action"),
            movie(3, 1980, "Eilat", None),
        ],
        credits=[(1, make_record_cell("Ada"), "[]"), (2, "[]", "[]"), (9, "[]", "[]")],
        queries=[
            request(1, 2005, "Haifa", genres="['Drama']", lang="['English', 'Hebrew']"),
            request(1, 1992, "Eilat", genres="[]", lang="[]"),
            request(2, 1999, "Eilat", actors="['Ada']"),
        ],
        tickets=[
            (1, 1, 2, "Haifa", 10),
            (1, 2, 3, "Eilat", 20),
            (2, 3, 4, "Haifa", 10),
            (3, 2, -1, "Eilat", 21),
            (None, 8, 5, "Haifa", 10),
        ],
    )


RESULTS = {
    "ticket_locality": [("North", 2, 2, 3, 0), ("South", 3, -2, 0, 4)],
    "year_cutoff_tradeoff": [
        ("North", 1992, 1, 2, 2),
        ("North", 2005, 1, 1, 2),
        ("South", 1999, 0, 1, 1),
    ],
    "minterm_fragment_sizes": [
        ("from_2010", True, "Haifa", 1, 2),
        ("1990_to_2009", True, "Eilat", 1, 2),
        ("before_1990", True, "Eilat", 1, 4),
    ],
    "cinema_sales_totals": [
        ("cinema", "Haifa", 10, 3, 11, 2),
        ("cinema", "Eilat", 20, 1, 3, 1),
        ("cinema", "Eilat", 21, 1, -1, 1),
        ("city", "Haifa", None, 3, 11, 2),
        ("city", "Eilat", None, 2, 2, 2),
        ("all", None, None, 5, 13, 3),
    ],
    "key_integrity_report": [
        ("queries_users", 3, 0, 0, 0, 3),
        ("tickets_users", 5, 1, 0, 1, 5),
        ("tickets_movies", 5, 0, 1, 0, 4),
        ("credits_movies", 3, 0, 1, 0, 2),
        ("movies_credits", 3, 0, 1, 0, 2),
    ],
    "purchases_matching_requests": [("Haifa", 2, 2, 1, 2), ("Eilat", 3, 1, 0, 0)],
    "remote_request_fallbacks": [("North", ["South"], 1), ("South", [], 1)],
}

# A placeholder counts as one item. An empty list also counts as one item, reported as "None".
LEGACY_RESULTS = {
    "movie_genre_histogram": [(1, 2, 66.67), (2, 1, 33.33)],
    "request_language_histogram": [(1, 2, 66.67), (2, 1, 33.33)],
    "distinct_genre_count": [(3,)],
    "genre_share_by_location": [
        ("Haifa", "Drama", 1, 50.0, 1),
        ("Haifa", "None", 1, 50.0, 2),
        ("Eilat", "-", 1, 100.0, 1),
        ("Eilat", "None", 0, 0.0, 2),
    ],
}


@pytest.mark.parametrize("name", RESULTS)
def test_query_returns_expected_rows(spark, folder, name):
    tables = Tables(spark, folder, design=SITES)
    assert bag(all_queries()[name](spark, tables)) == bag(RESULTS[name])


@pytest.mark.parametrize("name", LEGACY_RESULTS)
def test_query_returns_expected_rows_with_legacy_rules(spark, folder, name):
    tables = Tables(spark, folder, rules=LEGACY_RULES)
    assert bag(all_queries()[name](spark, tables)) == bag(LEGACY_RESULTS[name])


def test_column_sizes_match_stored_string_lengths(spark, folder):
    sizes_df = all_queries()["fragment_column_sizes"](
        spark, Tables(spark, folder, design=SITES)
    )
    stored_values = {
        "movie_id": "2",
        "genres": "['Action']",
        "production_companies": "['-']",
        "production_countries": "['-']",
        "release_date": "1995",
        "spoken_languages": "['English']",
        "cities": "['Eilat']",
    }
    assert bag(sizes_df.filter("site = 'South'")) == bag(
        ("South", 2, column, len(text), round(100 * len(text) / 45, 2))
        for column, text in stored_values.items()
    )


def test_cleaning_preserves_null_like_titles(spark, folder, tmp_path):
    clean_tables = write_clean_tables(
        Tables(spark, folder), OutputFolder(spark, str(tmp_path))
    )
    for source in (folder, clean_tables):
        titles_df = all_queries()["top_movies_by_city"](spark, source).select(
            "movie_id", "title"
        )
        assert dict(titles_df.collect()) == {1: "Empty", 2: "", 3: None, 8: None}
