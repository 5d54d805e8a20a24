from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from cineshard import Site, Tables
from cineshard.fragments.files import read_fragments
from cineshard.fragments.placement import FILE_COLUMNS, get_fragments
from cineshard.jobs.corrections import (
    StoredCatalogue,
    refresh_site_fragments,
    upsert_movie_updates,
)
from cineshard.jobs.deploy import deploy_site_fragments
from cineshard.sources.filesystem import FileSystem
from cineshard.sources.output import OutputFolder
from tests.support import Stop, bag, configured, get_expected_rows, sql, write_tables


def test_merge_order_replays_and_compaction_do_not_affect_catalogue(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    catalogue = StoredCatalogue.open_or_create(
        OutputFolder(spark, str(tmp_path)), tables
    )
    updates = tables.raw("movie_updates")
    catalogue.merge(updates.filter("update_id >= 30"))
    catalogue.compact()
    catalogue.merge(updates.filter("update_id < 40"))
    catalogue.merge(updates.filter("update_id < 10"))
    assert bag(catalogue.read()) == get_expected_rows(odd_dir, "upsert_movie_updates")


def test_late_update_does_not_restore_deleted_movie(spark, tmp_path):
    movies = [{"movie_id": 7, "title": "Original"}]
    tombstone = (2, datetime(2024, 3, 9), True, 7)
    late_update = (3, datetime(2024, 3, 1), False, 7)
    for name, update in {"first": tombstone, "second": late_update}.items():
        input_dir = write_tables(tmp_path / name, movies=movies, movie_updates=[update])
        assert upsert_movie_updates(
            spark, input_dir, f"{tmp_path}/store", compact=True
        ).isEmpty()


def test_merge_write_amplification_is_bounded(spark, tmp_path):
    catalogue = StoredCatalogue(OutputFolder(spark, f"{tmp_path}/store"))
    for batch in range(20):
        updates = [
            (n, datetime(2024, 3, 1), False, n)
            for n in range(10 * batch, 10 * batch + 10)
        ]
        input_dir = write_tables(tmp_path / str(batch), movie_updates=updates)
        catalogue.merge(Tables(spark, input_dir).raw("movie_updates"))
    assert catalogue.read().count() == 200
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("store/**/part-*")
    )
    assert rows_written < 3 * 200


def test_refresh_rewrites_only_affected_files(spark, tmp_path):
    movie = {"release_date": "2001-01-01", "cities": "['Eilat']"}
    input_dir = write_tables(
        tmp_path,
        movies=[{"movie_id": n, **movie} for n in range(40)],
        credits=[(n, "[]", "[]") for n in range(40)],
        movie_updates=[(1, datetime(2024, 3, 1), True, 7)],
    )
    tables = Tables(
        spark, input_dir, design=[Site("Red Sea 100%", "Eilat", 1990, ("Eilat",))]
    )
    with configured(spark, "spark.sql.files.maxRecordsPerFile", 10):
        deploy_site_fragments(spark, tables, f"{tmp_path}/sites")
    before = set(tmp_path.glob("sites/site=*/*/*.csv"))
    report = refresh_site_fragments(spark, tables, f"{tmp_path}/sites")
    assert bag(report) == bag([("Red Sea 100%", 1, 7, "removed", 1, 0)])
    after = set(tmp_path.glob("sites/site=*/*/*.csv"))
    assert len(before - after) == len(after - before) == 1 and len(after) >= 4
    assert refresh_site_fragments(spark, tables, f"{tmp_path}/sites").isEmpty()


def test_refresh_retried_after_failure_matches_fresh_deploy(
    spark, odd_dir, sites, monkeypatch
):
    original_move = FileSystem.move
    publish_counter = count()

    def fail_on_third_fragment(fs, source, target):
        if target.startswith(f"{sites}/site=") and next(publish_counter) == 2:
            raise Stop
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", fail_on_third_fragment)
    with pytest.raises(Stop):
        refresh_site_fragments(spark, odd_dir, str(sites))
    report = refresh_site_fragments(spark, odd_dir, str(sites))
    assert bag(report) == get_expected_rows(odd_dir, "refresh_site_fragments")

    actual_df = read_fragments(
        spark, str(sites), get_fragments(Tables(spark, odd_dir).sites)
    )
    expected_sql = f"SELECT site, fragment, {', '.join(FILE_COLUMNS)} FROM fragment_versions WHERE updated"
    assert bag(actual_df) == bag(sql(odd_dir, expected_sql))
