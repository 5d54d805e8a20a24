from collections import Counter, defaultdict
from itertools import islice

import pytest

from cineshard.models.recommender import (
    recommend_top_unseen,
    fit_user_clusters,
    recommend_movies,
)
from tests.support import bag, sql

USER_MOVIE_PAIRS_SQL = """
    SELECT DISTINCT user_id, movie_id FROM tickets
    WHERE number_of_tickets > 0 AND user_id IS NOT NULL AND movie_id IS NOT NULL
"""


def movies_by_user(pairs):
    seen = defaultdict(set)
    for user, movie in pairs:
        seen[user].add(movie)
    return seen


def top_unseen_movies(ranking, seen):
    return islice((movie for movie in ranking if movie not in seen), 10)


def test_held_out_recall_beats_popularity_baseline(spark, sample_dir, tmp_path):
    purchases = set(sql(sample_dir, USER_MOVIE_PAIRS_SQL))
    held_out = {(user, movie) for user, movie in purchases if user * movie % 1009 < 200}
    seen = movies_by_user(purchases - held_out)
    buyer_counts = Counter(movie for _, movie in purchases - held_out)
    ranking = sorted(buyer_counts, key=lambda movie: (-buyer_counts[movie], movie))
    baseline = {
        (user, movie)
        for user in seen
        for movie in top_unseen_movies(ranking, seen[user])
    }

    rows = recommend_movies(spark, sample_dir, str(tmp_path)).collect()
    recommended = {(row.user_id, row.movie_id) for row in rows}
    assert len(rows) == len(recommended) == len(baseline)
    assert not recommended & (purchases - held_out)
    assert len(recommended & held_out) > len(baseline & held_out)
    assert spark.read.parquet(f"{tmp_path}/user_tastes").count() == len(seen)
    assert spark.read.parquet(f"{tmp_path}/movie_rates").count() == len(buyer_counts)


@pytest.mark.parametrize("shortlist", [14, 500])
def test_recommends_top_unseen_movies_per_user(large_spark, odd_dir, shortlist):
    purchases = sql(odd_dir, USER_MOVIE_PAIRS_SQL)
    catalogue = sorted({movie for _, movie in purchases})
    purchases += [(-50, movie) for movie in catalogue] + [
        (-51, movie) for movie in catalogue[3:]
    ]
    purchases_df = large_spark.createDataFrame(purchases, "user_id long, movie_id long")
    assignments_df, rates_df = fit_user_clusters(purchases_df, tastes=3, passes=1)
    rates_by_movie = dict(rates_df.collect())
    seen = movies_by_user(purchases)
    expected = []
    for user in assignments_df.collect():
        ranking = sorted(
            rates_by_movie,
            key=lambda movie: (-rates_by_movie[movie][user.taste], movie),
        )
        for rank, movie in enumerate(
            top_unseen_movies(ranking, seen[user.user_id]), start=1
        ):
            expected.append(
                (user.user_id, rank, movie, rates_by_movie[movie][user.taste])
            )
    assert bag(
        recommend_top_unseen(assignments_df, rates_df, purchases_df, 10, shortlist)
    ) == bag(expected)


def test_empty_purchases_return_no_recommendations(spark, empty_dir):
    result_df = recommend_movies(spark, empty_dir)
    assert (result_df.columns, result_df.collect()) == (
        ["user_id", "place", "movie_id", "score"],
        [],
    )
