from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, row_number

from cineshard.operators.ranking import (
    rows_at_minimum,
    top_overall,
    top_per_group,
    with_row_numbers,
)
from tests.support import bag, physical_plan


def make_scores_df(spark):
    team_expr = (
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN 0 ELSE id % 40 END AS team"
    )
    return spark.range(4000, numPartitions=5).selectExpr(
        "id", team_expr, "hash(id) % 20 AS score"
    )


def score_desc_order():
    return [desc("score"), "id"]


def test_row_numbers_and_totals_match_window_functions(large_spark):
    scores_df = make_scores_df(large_spark).withColumn("size", lit(1))
    team_window = Window.partitionBy("team")
    expected_df = scores_df.withColumns(
        {
            "size": count("*").over(team_window),
            "place": row_number().over(team_window.orderBy(*score_desc_order())),
        }
    )
    assert bag(
        with_row_numbers(scores_df, ["team"], score_desc_order(), group_totals=["size"])
    ) == bag(expected_df)


def test_group_limit_is_applied_before_shuffle(spark):
    plan = physical_plan(
        top_per_group(make_scores_df(spark), ["team"], score_desc_order(), 3)
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_small_top_n_is_prefix_of_large_top_n(large_spark):
    small_df, large_df = (
        top_per_group(make_scores_df(large_spark), ["team"], score_desc_order(), n)
        for n in (5, 1200)
    )
    assert bag(large_df.filter("place <= 5")) == bag(small_df)
    assert large_df.agg(F.max("place")).first()[0] == 1200


def test_ties_are_broken_by_name_ascending(spark):
    df = spark.createDataFrame(
        [("c", 5), ("b", 5), ("a", 1), ("d", 1)], "name string, n long"
    )
    assert bag(top_overall(df, "n", "name", 3)) == bag(
        [(1, "b", 5), (2, "c", 5), (3, "a", 1)]
    )
    assert bag(rows_at_minimum(df, "n")) == bag([("a", 1), ("d", 1)])
