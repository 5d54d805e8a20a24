import pytest
from pyspark.sql.functions import spark_partition_id

from cineshard.operators.skew import HotKeys, find_hot_keys, repeated_join, salted_join
from tests.support import bag, configured, physical_plan

NUM_ROWS = 3000


def make_skewed_df(session):
    """Build a DataFrame where a third of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id END AS key"
    return session.range(NUM_ROWS, numPartitions=16).selectExpr(
        key_expr, "id % 2 AS fact"
    )


def make_right_df(session):
    return session.range(2000, numPartitions=4).selectExpr(
        "if(id % 100 = 0, 0, id) AS key", "id"
    )


def tasks_with_hot_key(joined_df):
    rows = joined_df.select("key", spark_partition_id()).collect()
    return {partition_id for key, partition_id in rows if key == 0}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(large_spark, how):
    left = make_skewed_df(large_spark)
    right = make_right_df(large_spark)
    assert bag(salted_join(left, right, "key", how)) == bag(
        left.join(right, "key", how)
    )


def test_hot_key_on_both_sides_produces_each_pair_once(large_spark):
    left = make_skewed_df(large_spark)
    right = make_right_df(large_spark)
    assert bag(salted_join(left, right, "key", hot_in_right=right)) == bag(
        left.join(right, "key")
    )


def test_hot_key_is_distributed_across_tasks(large_spark):
    left = make_skewed_df(large_spark)
    right = make_right_df(large_spark)
    assert len(tasks_with_hot_key(left.join(right, "key"))) == 1
    assert len(tasks_with_hot_key(salted_join(left, right, "key"))) == 4


def test_broadcasts_only_within_size_threshold(spark):
    huge_df = spark.range(10**12).selectExpr("id AS key")
    assert "BroadcastHashJoin" in physical_plan(
        salted_join(make_skewed_df(spark), make_right_df(spark), "key")
    )
    assert "Broadcast" not in physical_plan(
        salted_join(huge_df, huge_df, "key", hot_in=HotKeys())
    )


def test_salt_bucket_count_scales_with_key_frequency(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN -2 ELSE id END AS key"
    )
    df = spark.range(6_000_000).selectExpr(key_expr)
    bucket_counts = [
        left_count for _, left_count, _ in find_hot_keys(df, "key").lanes.collect()
    ]
    assert sorted(bucket_counts) == pytest.approx([10, 100], rel=0.2)
    assert find_hot_keys(df.filter("key > 0"), "key") == HotKeys()


def test_number_of_hot_keys_is_not_capped(large_spark):
    left = large_spark.range(45_000).selectExpr("id % 1500 AS key", "id AS fact")
    right = large_spark.range(1600).selectExpr("id AS key")
    hot_keys = find_hot_keys(left, "key")
    assert hot_keys.lanes.count() == 1500
    assert salted_join(left, right, "key", hot_in=hot_keys).count() == 45_000


def test_many_to_many_join_of_small_partitions_is_parallelized(spark):
    df = spark.range(4000, numPartitions=1).selectExpr("id div 4000 AS key")
    with configured(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "64MB"
    ):
        joined_df = salted_join(df, df, "key", hot_in_right=df)
        row_counts = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(row_counts) == 4000**2
    assert max(row_counts) < 0.6 * sum(row_counts)


def test_salted_join_rejects_full_join_and_mismatched_key_types(large_spark):
    left = make_skewed_df(large_spark)
    right = make_right_df(large_spark)
    with pytest.raises(ValueError, match="full"):
        salted_join(left, right, "key", "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(left, right.selectExpr("int(key) AS key"), "key")


def test_repeated_join_shuffles_only_right_side(large_spark):
    left = make_skewed_df(large_spark)
    right = large_spark.range(500).selectExpr("id AS key", "-id AS value")
    with repeated_join(left, "key") as join:
        joined_df = join(right)
        assert bag(joined_df) == bag(left.join(right, "key"))
        assert len(tasks_with_hot_key(joined_df)) == 4
        plan_above_cache = physical_plan(joined_df).partition("InMemoryTableScan")[0]
        assert "Exchange" not in plan_above_cache
