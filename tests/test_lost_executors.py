"""Verify that results stay correct when shuffle files are lost mid-query, as on executor loss."""

from cineshard.registry import all_queries
from cineshard.session import run_concurrently
from tests.support import bag, get_expected_rows, shuffle_files_vanishing

# These queries use salted joins, row numbering or iteration, so rely most on deterministic tasks.
QUERIES = (
    "frequent_actors_by_location",
    "catalogue_with_credits",
    "answer_requests",
    "costar_components",
)


def shuffles_since(sc, first_id):
    statuses = sc.env().mapOutputTracker().shuffleStatuses()
    status_options = (
        statuses.get(shuffle_id) for shuffle_id in range(first_id, sc.newShuffleId())
    )
    return [option.get() for option in status_options if option.isDefined()]


def count_map_outputs(shuffles):
    return sum(shuffle.numAvailableMapOutputs() for shuffle in shuffles)


def test_lost_shuffle_files_are_recomputed(large_spark, odd_dir):
    def run_query(name):
        result_df = all_queries()[name](large_spark, odd_dir)
        return result_df, bag(result_df)

    sc = large_spark.sparkContext._jsc.sc()
    first_id = sc.newShuffleId()
    expected = tuple(get_expected_rows(odd_dir, name) for name in QUERIES)
    with shuffle_files_vanishing(large_spark):
        result_dfs, actual = zip(
            *run_concurrently(large_spark, run_query, QUERIES), strict=True
        )
    assert actual == expected

    # Drop one map output per shuffle; recomputed outputs must be consistent with the rest.
    shuffles = shuffles_since(sc, first_id)
    for shuffle in shuffles:
        if shuffle.numAvailableMapOutputs():
            shuffle.removeMapOutput(0, sc.env().blockManager().blockManagerId())
    remaining_output_count = count_map_outputs(shuffles)
    assert tuple(map(bag, result_dfs)) == expected
    assert count_map_outputs(shuffles) > remaining_output_count
