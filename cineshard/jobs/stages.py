"""A resumable pipeline that runs every stage, from raw files to site folders."""

import logging
from collections.abc import Callable
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from cineshard.fragments.files import read_fragments
from cineshard.fragments.placement import FRAGMENT_KEY, get_fragments
from cineshard.jobs.deploy import deploy
from cineshard.jobs.ingest import (
    ensure_csv_source,
    merge_credit_files,
    write_clean_tables,
)
from cineshard.jobs.report import insights_report
from cineshard.operators.shaping import constant_rows
from cineshard.operators.totals import stack
from cineshard.sources.output import OutputFolder
from cineshard.sources.schemas import CLEAN, RAW
from cineshard.sources.tables import Data, Tables

log = logging.getLogger(__name__)


def _run_merge_stage(source: Tables, run: OutputFolder, folder: str) -> None:
    merge_credit_files(source.spark, source, folder, compressed=True)


def _run_clean_stage(source: Tables, run: OutputFolder, folder: str) -> None:
    csv_tables = ensure_csv_source(
        source, [name for name in CLEAN if name != "credits"]
    )
    credits_df = Tables(source.spark, run.path("merged")).raw("credits")
    output = OutputFolder(source.spark, folder)
    write_clean_tables(csv_tables.replacing(credits=credits_df), output)
    # Save the site rules with the clean tables so the folder is a self-contained data source.
    rules_df = constant_rows(
        source.spark, RAW["site_rules"], map(astuple, source.sites)
    )
    output.save("site_rules.parquet", rules_df)


def _run_insights_stage(source: Tables, run: OutputFolder, folder: str) -> None:
    cleaned = Tables(source.spark, run.path("clean"), rules=source.rules)
    insights_report(source.spark, cleaned, folder)


def _run_deploy_stage(source: Tables, run: OutputFolder, folder: str) -> None:
    deploy(Tables(source.spark, run.path("clean")), OutputFolder(source.spark, folder))


# Stages in execution order, keyed by output folder name.
STAGES: dict[str, Callable[[Tables, OutputFolder, str], None]] = {
    "merged": _run_merge_stage,
    "clean": _run_clean_stage,
    "insights": _run_insights_stage,
    "sites": _run_deploy_stage,
}


def run_stages(
    spark: SparkSession, data: Data, output_dir: str, stop_after: str | None = None
) -> list[str]:
    """Run the stages missing from ``output_dir``, through ``stop_after``, and return their names.

    A stage's folder is committed only when the stage completes, so after any interruption the
    same call resumes from the first stage without an output folder.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"{stop_after!r} is not one of the stages {list(STAGES)}")
    source = Tables.open(spark, data)
    run = OutputFolder(spark, output_dir)
    executed_stages = []
    for name, run_stage in STAGES.items():
        if not run.has(name):
            log.info("building %s", run.path(name))
            with run.commit() as staging:
                run_stage(source, run, staging.path(name))
            executed_stages.append(name)
        if name == stop_after:
            break
    return executed_stages


def run_all_stages(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Merge, clean, analyse and deploy into ``output_dir``; count rows and movies per fragment.

    The pipeline stops after every stage and resumes from the committed output, so failure recovery
    uses the normal code path: call this again with the same folder.
    """
    tables = Tables.open(spark, data)
    run = OutputFolder.given_or_new(spark, output_dir, "run")
    for stage in STAGES:
        run_stages(spark, tables, run.root, stop_after=stage)

    fragments = get_fragments(tables.sites)
    fragment_keys_df = constant_rows(
        spark, FRAGMENT_KEY, [fragment.key for fragment in fragments]
    )
    return (
        stack([read_fragments(spark, run.path("sites"), fragments), fragment_keys_df])
        .groupBy(*FRAGMENT_KEY)
        .agg(
            count("movie_id").alias("row_count"),
            count_distinct("movie_id").alias("movies"),
        )
    )
