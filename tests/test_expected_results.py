"""Verify that each query with a reference SQL statement returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cineshard.expected_sql import list_queries_with_sql
from cineshard.registry import all_queries
from tests.support import bag, get_expected_rows

SETTINGS = {
    "sample": ("spark", "sample_dir"),
    "odd rows, salted joins": ("large_spark", "odd_dir"),
    "empty tables": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=SETTINGS)
def outcomes(request):
    """Run the selected queries concurrently and yield futures of (actual, expected) by name."""
    spark, data_dir = map(request.getfixturevalue, SETTINGS[request.param])
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def run_query(name):
        return bag(all_queries()[name](spark, data_dir)), get_expected_rows(
            data_dir, name
        )

    with ThreadPoolExecutor(4) as pool:
        query_names = dict.fromkeys(
            item.callspec.params["name"] for item in selected_tests
        )
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_reference_sql(outcomes, name, request):
    actual, expected = outcomes[name].result()
    extra_rows = list(actual - expected)
    missing_rows = list(expected - actual)
    assert (extra_rows[:5], missing_rows[:5]) == ([], [])
    if request.node.callspec.params["outcomes"].startswith("odd rows"):
        assert actual, "the odd rows should give every query something to return"
