"""Test that streaming output is independent of batch boundaries, arrival order and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from cineshard import Tables
from cineshard.registry import all_queries
from cineshard.streaming.batches import (
    FILES_PER_BATCH_SETTING,
    INTERVAL_SETTING,
    RunningTotals,
)
from cineshard.streaming.catalogue import BUCKET_BYTES_SETTING, write_credit_buckets
from cineshard.streaming.sales import stream_daily_city_sales, stream_ticket_shares
from tests import odd_rows
from tests.support import Stop, bag, configured, get_expected_rows, sql, write_tables

STREAMED_TABLES = {
    "stream_clean_queries": "queries",
    "stream_genre_demand": "queries",
    "stream_ticket_shares": "tickets",
    "stream_daily_city_sales": "ticket_feed",
    "stream_movies_to_fragments": "movies",
    "stream_movie_updates": "movie_updates",
}


@pytest.fixture(scope="module")
def session(spark):
    streaming_session = spark.newSession()
    streaming_session.conf.set(FILES_PER_BATCH_SETTING, "1")
    return streaming_session


def uncommit_last_batch(output_dir):
    """Simulate a crash just before Spark commits the last batch to the checkpoint."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_batch_replay_with_new_files_matches_single_pass(session, tmp_path, name):
    job = all_queries()[name]
    table = STREAMED_TABLES[name]
    output_dir = tmp_path / "out"
    tables = odd_rows.tables()
    rows = random.Random(7).sample(tables[table], k=len(tables[table]))
    data_dir = write_tables(tmp_path / "data", **tables | {table: rows[::2]})
    job(session, data_dir, str(output_dir))

    uncommit_last_batch(output_dir)
    write_tables(tmp_path / "data", **{table: rows[1::2]})
    assert bag(job(session, data_dir, str(output_dir))) == get_expected_rows(
        data_dir, name
    )


def test_interrupted_batch_is_applied_exactly_once(
    session, tmp_path, odd_dir, monkeypatch
):
    original_add = RunningTotals.add

    def fail_if_totals_exist(totals, subtotals, staging):
        if totals.output.has(totals.name):
            raise Stop
        original_add(totals, subtotals, staging)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RunningTotals, "add", fail_if_totals_exist)
        stream_daily_city_sales(session, odd_dir, str(tmp_path))

    totals_df = stream_daily_city_sales(session, odd_dir, str(tmp_path))
    assert bag(totals_df) == get_expected_rows(odd_dir, "stream_daily_city_sales")
    quarantine_df = session.read.parquet(f"{tmp_path}/quarantine").select(
        "message_id", "csv_line"
    )
    malformed_rows = sql(
        odd_dir, "SELECT message_id, csv_line FROM feed_messages WHERE malformed"
    )
    assert bag(quarantine_df) == bag(malformed_rows)


def test_late_message_lookup_reads_only_its_date_partition(session, tmp_path):
    messages = [(day, datetime(2024, 3, day), "1,2,3,Haifa,4") for day in (1, 2, 3)]
    data_dir = write_tables(tmp_path, ticket_feed=messages)
    stream_daily_city_sales(session, data_dir, f"{tmp_path}/out")
    # Corrupt the middle date partition so the job fails unless that partition is pruned.
    [middle_day_file] = tmp_path.glob("out/messages/sale_date=2024-03-02/*/part-*")
    middle_day_file.write_bytes(b"not Parquet")
    write_tables(tmp_path, ticket_feed=[messages[0], (9, *messages[2][1:])])
    sales = stream_daily_city_sales(session, data_dir, f"{tmp_path}/out").collect()
    assert {row.sale_date.day: row.purchases for row in sales} == {1: 1, 2: 1, 3: 2}


def test_single_movie_batch_prunes_credit_buckets(spark, tmp_path):
    tables = Tables(
        spark, write_tables(tmp_path, credits=[(n, "[]", "[]") for n in range(2000)])
    )
    with configured(spark, BUCKET_BYTES_SETTING, 1000):
        bucket_rows = write_credit_buckets(tables)(
            spark.range(7, 8).toDF("movie_id")
        ).collect()
    assert 7 in {row.id for row in bucket_rows} and len(bucket_rows) < 400


def test_late_file_with_old_modification_time_is_processed(session, tmp_path):
    data_dir = write_tables(
        tmp_path, users=[(1, "Eilat")], tickets=[(1, 2, 3, "Haifa", 4)]
    )
    stream_ticket_shares(session, data_dir, f"{tmp_path}/out")
    existing_files = set(tmp_path.glob("tickets.parquet/*"))
    write_tables(tmp_path, tickets=[(1, 2, 4, "Haifa", 4)])
    [late_file] = set(tmp_path.glob("tickets.parquet/*")) - existing_files
    os.utime(late_file, (0, 0))
    shares_df = stream_ticket_shares(session, data_dir, f"{tmp_path}/out")
    assert bag(shares_df) == bag([("Eilat", "Haifa", 7, 1.0)])


def test_stream_supports_csv_source(session, tmp_path):
    data_dir = write_tables(tmp_path, users=[(1, "Eilat")])
    (tmp_path / "tickets.csv").mkdir()
    header = "user_id,movie_id,number_of_tickets,city,cinema_id\n"
    (tmp_path / "tickets.csv" / "monday.csv").write_text(header + "1,2,3,Haifa,4\n")
    (tmp_path / "tickets.csv" / "tuesday.csv").write_text(header + "1,2,1,Eilat,5\n")
    shares_df = stream_ticket_shares(session, data_dir)
    assert bag(shares_df) == bag(
        [("Eilat", "Haifa", 3, 0.75), ("Eilat", "Eilat", 1, 0.25)]
    )


def test_job_with_trigger_interval_polls_for_new_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(INTERVAL_SETTING, "100 milliseconds")
    data_dir = write_tables(
        tmp_path, users=[(1, "Eilat")], tickets=[(1, 2, 3, "Haifa", 4)]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_ticket_shares, session, data_dir)
        while not session.streams.active and not future.done():
            time.sleep(0.1)
        [query] = session.streams.active
        try:
            query.processAllAvailable()
            write_tables(tmp_path, tickets=[(1, 2, 4, "Haifa", 4)])
            # The first call may return early if a file listing started before the new file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert bag(future.result()) == bag([("Eilat", "Haifa", 7, 1.0)])
