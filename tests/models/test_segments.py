import numpy as np
import pandas as pd
import pytest

from cineshard.models.segments import segment_users_by_genre
from tests.support import bag, sql, write_tables


def test_users_are_assigned_to_nearest_centroid(spark, sample_dir, tmp_path):
    user_genres = sql(sample_dir, "SELECT user_id, unnest(genres) FROM request_items")
    mention_counts = pd.crosstab(*map(list, zip(*user_genres, strict=True)))
    profiles = mention_counts.div(mention_counts.sum(axis=1), axis=0)
    users = segment_users_by_genre(spark, sample_dir, str(tmp_path)).toPandas()
    users = users.set_index("user_id").sort_index()
    assert users.mentions.to_dict() == mention_counts.sum(axis=1).to_dict()

    centroids = profiles.groupby(users.segment).mean()
    sq_distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(users)), users.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )

    saved_centroids = spark.read.parquet(f"{tmp_path}/segment_centres").collect()
    expected_shares = {key: share for key, share in centroids.stack().items() if share}
    assert {
        (row.segment, row.genre): row.share for row in saved_centroids
    } == pytest.approx(expected_shares)


@pytest.mark.parametrize("profiles", [0, 1, 5])
def test_one_segment_per_profile_with_few_distinct_profiles(spark, tmp_path, profiles):
    def get_profile_id(user_id):
        return min(user_id, profiles - 1)

    requests = [
        {
            "user_id": user_id,
            "genres": str([f"Genre {get_profile_id(user_id)}"] * (user_id + 1)),
        }
        for user_id in range(40 * profiles)
    ]
    rows = segment_users_by_genre(
        spark, write_tables(tmp_path, queries=requests)
    ).collect()
    assert len(rows) == len(requests)
    assert len({(get_profile_id(row.user_id), row.segment) for row in rows}) == profiles
    assert len({row.segment for row in rows}) == profiles


def test_no_empty_segments_with_near_identical_profiles(spark, tmp_path):
    genre_lists = [["Action"]] + [
        ["Drama"] * (3000 + extra) + ["Family"] for extra in range(6)
    ]
    requests = [
        {"user_id": user_id, "genres": str(genres)}
        for user_id, genres in enumerate(genre_lists)
    ]
    rows = segment_users_by_genre(
        spark, write_tables(tmp_path, queries=requests)
    ).collect()
    assert {row.segment for row in rows} == {0, 1, 2, 3, 4}


def test_rare_genres_are_included_as_features(spark, tmp_path):
    genre_lists = [[f"Common {n}" for n in range(256)] * 2] + [
        [f"Rare {n}"] for n in range(10)
    ]
    requests = [
        {"user_id": user_id, "genres": str(genres)}
        for user_id, genres in enumerate(genre_lists)
    ]
    segments_df = segment_users_by_genre(
        spark, write_tables(tmp_path, queries=requests), str(tmp_path)
    )
    assert {row.segment for row in segments_df.collect()} == {0, 1, 2, 3, 4}
    centroids = spark.read.parquet(f"{tmp_path}/segment_centres").collect()
    assert {row.genre for row in centroids} == set(sum(genre_lists, []))


def test_counts_all_genre_mentions(large_spark, odd_dir, tmp_path):
    expected_counts = sql(
        odd_dir,
        """SELECT user_id, sum(len(genres)) AS mentions FROM request_items
           WHERE user_id IS NOT NULL GROUP BY user_id HAVING mentions > 0""",
    )
    segments_df = segment_users_by_genre(large_spark, odd_dir, str(tmp_path))
    assert bag(segments_df.drop("segment")) == bag(expected_counts)
    centroids_df = large_spark.read.parquet(f"{tmp_path}/segment_centres")
    assert bag(centroids_df.groupBy("segment").sum("share")) == bag(
        (n, 1.0) for n in range(5)
    )
