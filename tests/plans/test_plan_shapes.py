"""Test physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from cineshard import Tables
from cineshard.fragments.placement import build_fragment_rows
from cineshard.jobs.ingest import write_clean_tables
from cineshard.jobs.report import INSIGHTS
from cineshard.operators import ranking
from cineshard.plans.insights import cities, genres, people
from cineshard.plans.insights.summary import location_summary
from cineshard.sources.output import OutputFolder
from cineshard.sources.schemas import CLEAN
from tests.support import physical_plan

SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def scanned_columns(data_dir, dfs):
    plans = "\n".join(map(physical_plan, dfs))
    schemas = re.findall(rf"{re.escape(data_dir)}.*ReadSchema: struct<(.*)>", plans)
    return sorted(re.findall(r"(\w+):", schema) for schema in schemas)


@pytest.mark.parametrize(
    "query", sum(INSIGHTS.values(), ()), ids=lambda query: query.__name__
)
def test_insights_avoid_python_udfs_cross_joins_and_broadcasts(
    session, sample_dir, query
):
    plan = physical_plan(query(session, sample_dir))
    assert not SLOW_OPERATORS.search(plan)
    assert "Broadcast" not in plan


@pytest.mark.parametrize("table", CLEAN)
def test_cleaning_avoids_python_udfs_and_shuffles(session, sample_dir, table):
    plan = physical_plan(Tables(session, sample_dir).stored(table).clean())
    assert not SLOW_OPERATORS.search(plan)
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (genres.genre_share_by_location, ["user_id", "genres"]),
        (people.top_directors_by_location, ["user_id", "director"]),
        (cities.ticket_matrix, ["user_id", "number_of_tickets", "city"]),
    ],
)
def test_tables_are_scanned_once_with_column_pruning(
    session, sample_dir, monkeypatch, query, columns
):
    dfs = []
    original_materialize = ranking.materialize
    monkeypatch.setattr(
        ranking, "materialize", lambda df: dfs.append(df) or original_materialize(df)
    )
    dfs.append(query(session, sample_dir))
    assert scanned_columns(sample_dir, dfs) == [columns, ["user_id", "user_location"]]


def test_summary_scans_queries_table_once(session, sample_dir):
    assert (
        physical_plan(location_summary(session, sample_dir)).count("queries.parquet")
        == 1
    )


def test_location_filter_is_pushed_down_to_users_scan(session, sample_dir):
    plan = physical_plan(genres.frequent_genre_pairs(session, sample_dir))
    assert "EqualTo(user_location,Tel Aviv)" in plan


def test_deploy_pushes_down_year_filter_and_prunes_overview(session, odd_dir, tmp_path):
    clean_tables = write_clean_tables(
        Tables(session, odd_dir), OutputFolder(session, str(tmp_path))
    )
    plan = physical_plan(build_fragment_rows(clean_tables))
    assert "GreaterThanOrEqual(release_year,1990)" in plan
    assert "overview" not in plan
    assert not SLOW_OPERATORS.search(plan)
