"""The names in these tests are synthetic."""

import gzip

from cineshard import Tables
from cineshard.jobs.stages import run_stages
from tests.support import bag, total_io_megabytes, make_record_cell, write_tables


def test_staging_and_merging_write_less_than_raw_text_size(spark, tmp_path):
    cast = make_record_cell(*(f"Star {i}" for i in range(30)))
    rows = [(i, cast, f'line\n"{i}"') for i in range(2000)]
    input_dir = write_tables(
        tmp_path / "raw", credits_1=rows[:900], credits_2=rows[900:]
    )
    io_mb_before = total_io_megabytes(spark)
    run_stages(spark, input_dir, f"{tmp_path}/run", stop_after="merged")
    assert total_io_megabytes(spark) - io_mb_before < len(rows) * len(cast) / 4e6

    merged_df = Tables(spark, f"{tmp_path}/run/merged").raw("credits")
    assert bag(merged_df) == bag(rows)
    part_files = tmp_path.glob("run/merged/credits.csv/part-*")
    headers = {
        gzip.decompress(file.read_bytes()).partition(b"\n")[0] for file in part_files
    }
    assert headers == {b"id,cast_list,crew_list"}
