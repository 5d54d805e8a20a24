"""Deployment and audit tests. All names are fictional, and files are corrupted intentionally."""

import csv
import shutil

import pytest

from cineshard import Site, Tables
from cineshard.domain import CITIES
from cineshard.jobs.audit import verify_site_fragments
from cineshard.jobs.deploy import deploy_site_fragments
from cineshard.sources.cleaning import LEGACY_RULES
from tests.support import bag, make_record_cell, write_tables

MOVIE_COLUMNS = (
    "movie_id",
    "genres",
    "production_companies",
    "production_countries",
    "release_date",
    "spoken_languages",
    "cities",
)


def read_csv_rows(path):
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@pytest.mark.parametrize(
    ("fragment", "columns"),
    [
        ("site=Haifa/fragment=2", (*MOVIE_COLUMNS, "actors", "director")),
        ("site=Tel Aviv/fragment=1", (*MOVIE_COLUMNS, "actors")),
        ("site=Eilat/fragment=1", MOVIE_COLUMNS),
        ("site=Jerusalem/fragment=3", ("movie_id", "director")),
        ("site=Unused/fragment=1", (*MOVIE_COLUMNS, "actors")),
    ],
)
def test_fragment_files_are_plain_csv_with_expected_columns(
    deployed, fragment, columns
):
    rows_per_file = [
        read_csv_rows(path) for path in (deployed / fragment).glob("*.csv")
    ]
    assert {tuple(rows[0]) for rows in rows_per_file} == {columns}
    assert {len(row) for rows in rows_per_file for row in rows} == {len(columns)}


def test_overwriting_site_requires_replace_flag(spark, odd_dir, sites):
    tables = Tables(spark, odd_dir, design=[Site("Eilat", "Eilat", 2030, CITIES)])
    with pytest.raises(FileExistsError, match="site=Eilat"):
        deploy_site_fragments(spark, tables, str(sites))
    deployed_df = deploy_site_fragments(spark, tables, str(sites), replace=True)
    assert {row.release_date for row in deployed_df.collect()} == {2030}
    assert (sites / "site=Haifa").exists()


def test_legacy_cleaning_rules_reproduce_legacy_output(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        movies=[{"movie_id": 1, "cities": "['Tel Aviv']"}],
        credits=[(1, make_record_cell("Rob Dow, Jr."), "[]")],
    )
    deployed_df = deploy_site_fragments(
        spark, Tables(spark, input_dir, rules=LEGACY_RULES)
    )
    people = deployed_df.filter("site = 'Haifa'").select("actors", "director")
    assert bag(people) == bag([("['Rob Dow', ' Jr.']", "['']")])


def test_audit_detects_missing_surplus_and_misplaced_rows(
    spark, odd_dir, sites, tmp_path
):
    deleted_file, duplicated_file, moved_file = (
        min((sites / f"site={site}/fragment=1").glob("*.csv"))
        for site in ("Haifa", "Eilat", "Tiberias")
    )
    directors_dir = sites / "site=Jerusalem/fragment=3"
    expected = {
        ("Tel Aviv", "surplus"): sum(
            len(read_csv_rows(path)) - 1 for path in directors_dir.glob("*.csv")
        ),
        ("Haifa", "missing"): len(read_csv_rows(deleted_file)) - 1,
        ("Eilat", "surplus"): len(read_csv_rows(duplicated_file)) - 1,
        ("Tiberias", "misplaced"): 2 * (len(read_csv_rows(moved_file)) - 1),
    }
    shutil.copytree(directors_dir, sites / "site=Tel Aviv/fragment=3")
    deleted_file.unlink()
    shutil.copy(duplicated_file, duplicated_file.with_name("again.csv"))
    moved_file.rename(sites / "site=Tiberias/fragment=2/stray.csv")

    report = verify_site_fragments(spark, odd_dir, str(sites), f"{tmp_path}/audit")
    assert {row.site for row in report.collect() if not row.passed} == {
        site for site, _ in expected
    }
    findings = spark.read.parquet(f"{tmp_path}/audit/findings")
    count_diffs = findings.selectExpr(
        "site", "finding", "abs(found - expected) AS rows"
    )
    assert bag(count_diffs.groupBy("site", "finding").sum()) == bag(
        (*k, n) for k, n in expected.items()
    )


def test_audit_raises_when_no_site_folders_exist(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no site folder"):
        verify_site_fragments(spark, odd_dir, str(tmp_path))
