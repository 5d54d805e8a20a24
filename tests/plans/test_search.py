"""Test search requests against skewed movie IDs. Names in the data are fictional."""

from cineshard.plans import search
from tests.support import bag, get_expected_rows, make_record_cell, write_tables


def test_hot_key_counts_match_regular_join(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(search, "CROWDED_ROWS", 1)
    assert bag(search.answer_requests(spark, odd_dir)) == get_expected_rows(
        odd_dir, "answer_requests"
    )


def test_handles_hot_key_with_100_million_base_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        movies=[
            {"movie_id": 1, "production_companies": make_record_cell(f"Studio {n}")}
            for n in range(10_000)
        ],
        credits=[
            (1, make_record_cell(f"Star {n}"), make_record_cell("Ada", job="Director"))
            for n in range(10_000)
        ],
        queries=[
            {"user_id": 1, "director": "['Ada']"},
            {"user_id": 2, "actors": "['Ada']"},
            {
                "user_id": 3,
                "actors": "['Star 1', 'Star 2']",
                "production_company": "['Studio 7']",
            },
        ],
    )
    result_df = search.answer_requests(spark, data_dir)
    assert bag(result_df) == bag([(1, 1, 0, 10**8), (2, 1, 1, 0), (3, 1, 0, 2)])


def test_twenty_hot_keys_all_bypass_movie_credits_join(spark, tmp_path, monkeypatch):
    id_pairs = [(movie_id, n) for movie_id in range(20) for n in range(600)] + [(99, 0)]
    data_dir = write_tables(
        tmp_path,
        movies=[
            {"movie_id": i, "production_companies": make_record_cell(f"Studio {n}")}
            for i, n in id_pairs
        ],
        credits=[
            (i, make_record_cell(f"Star {n}", f"Lead {i}"), "[]") for i, n in id_pairs
        ],
        queries=[
            {"user_id": 1},
            {
                "user_id": 2,
                "actors": "['Lead 3', 'Star 0']",
                "production_company": "['Studio 0']",
            },
        ],
    )
    original_join, joined_dfs = search._paired, []

    def spy_on_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[0]

    monkeypatch.setattr(search, "_paired", spy_on_join)
    result_df = search.answer_requests(spark, data_dir)
    assert bag(result_df) == bag([(1, 1, 0, 20 * 600**2 + 1), (2, 1, 0, 600 + 19 + 1)])
    assert joined_dfs[0].count() == 1
