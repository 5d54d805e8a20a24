import numpy as np
import pytest

from cineshard.plans import estimates
from tests.support import sql, write_tables


@pytest.fixture(
    params=[
        ("spark", "sample_dir"),
        ("large_spark", "odd_dir"),
        ("spark", "empty_dir"),
    ],
    ids="-".join,
)
def setting(request):
    return [request.getfixturevalue(name) for name in request.param]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_actors_per_decade(setting):
    exact = sql(
        setting[1],
        """SELECT release_year // 10 * 10 AS decade, count(*), list_unique(flatten(list(actors)))
           FROM base_rows GROUP BY ROLLUP (decade)""",
    )
    actual = estimates.approx_distinct_actors(*setting).collect()
    assert {row[:2]: row[2] for row in actual} == {
        row[:2]: approx_count(row[2] or 0) for row in exact
    }


def test_approx_users_per_request_value(setting):
    exact = sql(
        setting[1],
        """SELECT user_location, field, item, count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(list_distinct(items)) AS item
                 FROM located_requests UNPIVOT (items FOR field IN (genres, lang, cities)))
           GROUP BY ALL""",
    )
    actual = estimates.approx_users_per_request_value(*setting).collect()
    assert {row[:4]: row[4] for row in actual} == {
        row[:4]: approx_count(row[4]) for row in exact
    }


def test_approx_heavy_requested_actors(setting):
    count_sql = "SELECT a, count(*) FROM (SELECT unnest(actors) AS a FROM request_items) GROUP BY a"
    exact = dict(sql(setting[1], count_sql))
    total = sum(exact.values())
    actual = estimates.approx_heavy_requested_actors(*setting).collect()
    assert {row.actor for row in actual} >= {
        a for a, n in exact.items() if n >= 0.01 * total
    }
    for actor, estimate, total_mentions in actual:
        assert exact[actor] >= 0.005 * total
        assert estimate == pytest.approx(exact[actor], abs=0.0025 * total)
        assert total_mentions == total


def test_approx_user_activity_quantiles(setting):
    activity = dict(
        sql(
            setting[1],
            """SELECT user_location, list((SELECT count(*) FROM queries WHERE user_id = u.user_id))
               FROM (SELECT DISTINCT * FROM users WHERE user_id IS NOT NULL) u GROUP BY 1""",
        )
    )
    actual = estimates.approx_user_activity_quantiles(*setting).collect()
    assert {row[:2] for row in actual} == {
        (loc, pct) for loc in activity for pct in (50, 90, 99)
    }
    for location, pct, user_count, estimate in actual:
        request_counts = np.array(activity[location])
        assert user_count == len(request_counts)
        assert estimate in request_counts
        assert (request_counts <= estimate).mean() >= pct / 100 - 0.005
        assert (request_counts < estimate).mean() <= pct / 100 + 0.005


def test_low_min_share_returns_all_qualifying_actors(spark, tmp_path):
    requests = [{"user_id": 1, "actors": str([f"Actor {n}"] * 2)} for n in range(5000)]
    data_dir = write_tables(tmp_path, queries=requests)
    assert (
        estimates.approx_heavy_requested_actors(
            spark, data_dir, min_share=0.0001
        ).count()
        == 5000
    )
    with pytest.raises(ValueError, match="min_share"):
        estimates.approx_heavy_requested_actors(spark, data_dir, min_share=1e-6)
