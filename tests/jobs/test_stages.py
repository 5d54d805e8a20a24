"""Tests for a pipeline run over plain CSV input that fails mid-deploy and is restarted."""

import csv
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from cineshard.jobs import deploy
from cineshard.jobs.report import INSIGHTS
from cineshard.jobs.stages import run_all_stages, run_stages
from cineshard.registry import all_queries
from cineshard.sources.schemas import CLEAN
from tests.support import Stop, bag, get_expected_rows


def part_file_mtimes(output_dir):
    return {
        path: path.stat().st_mtime_ns for path in output_dir.glob("[!_]*/**/part-*")
    }


@pytest.fixture(scope="module")
def run(spark, sample_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivery")
    output_dir = tmp_path_factory.mktemp("run")
    for name in ("users", "queries", "tickets", "movies", "credits_1", "credits_2"):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        columns = table.column_names[:: -1 if name == "credits_2" else 1]
        with open(input_dir / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(column.removesuffix("_list") for column in columns)
            writer.writerows(
                [row[column] for column in columns] for row in table.to_pylist()
            )

    write_fragments = deploy.write_fragments

    def fail_after_partial_write(df, fragments, staging_dir, path_of):
        write_fragments(df, fragments[:3], staging_dir, path_of)
        raise Stop

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(deploy, "write_fragments", fail_after_partial_write)
        run_all_stages(spark, str(input_dir), str(output_dir))
    mtimes_at_failure = part_file_mtimes(output_dir)
    counts = run_all_stages(spark, str(input_dir), str(output_dir))
    return SimpleNamespace(
        delivery=input_dir,
        output=output_dir,
        at_the_stop=mtimes_at_failure,
        counts=counts,
    )


def test_partially_written_stage_is_not_visible(run):
    stages = {path.relative_to(run.output).parts[0] for path in run.at_the_stop}
    assert stages == {"merged", "clean", "insights"}


def test_restart_skips_completed_stages(spark, run):
    assert run.at_the_stop.items() < part_file_mtimes(run.output).items()
    assert run_stages(spark, str(run.delivery), str(run.output)) == []


def test_restart_writes_each_row_exactly_once(run, sample_dir):
    assert bag(run.counts) == get_expected_rows(sample_dir, "run_all_stages")


@pytest.mark.parametrize("table", CLEAN)
def test_writes_clean_tables(spark, run, sample_dir, table):
    stored_df = spark.read.parquet(f"{run.output}/clean/{table}.clean.parquet")
    assert dict(stored_df.dtypes) == CLEAN[table]
    assert bag(stored_df) == get_expected_rows(sample_dir, f"load_{table}")


@pytest.mark.parametrize("topic", INSIGHTS)
def test_writes_insights(run, sample_dir, topic):
    for query in INSIGHTS[topic]:
        stored_rows = pq.read_table(
            f"{run.output}/insights/{topic}/{query.__name__}"
        ).to_pylist()
        assert bag(tuple(row.values()) for row in stored_rows) == get_expected_rows(
            sample_dir, query.__name__
        )


@pytest.mark.parametrize(
    "name", ["route_requests", "top_actors_by_tickets", "movie_replication"]
)
def test_queries_run_on_clean_tables(spark, run, sample_dir, name):
    assert bag(all_queries()[name](spark, f"{run.output}/clean")) == get_expected_rows(
        sample_dir, name
    )


def test_rejects_unknown_stage(spark, sample_dir, tmp_path):
    with pytest.raises(ValueError, match="not one of the stages"):
        run_stages(spark, sample_dir, str(tmp_path), stop_after="lunch")
