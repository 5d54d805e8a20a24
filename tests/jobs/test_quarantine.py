"""The malformed cells and lines in these tests are synthetic."""

from datetime import datetime

from cineshard.jobs.ticket_lines import HEADER_LINE, parse_ticket_lines
from cineshard.plans.quality import unreadable_cell_report
from tests.support import bag, write_tables


def test_quarantines_every_unparseable_cell(spark, tmp_path):
    truncated_row = {"user_id": 5, "genres": "['Dra", "lang": "[]"}
    input_dir = write_tables(
        tmp_path,
        queries=[truncated_row, truncated_row, {"cities": ""}],
        movies=[{"movie_id": 6, "genres": "['Drama']", "cities": "['Haifa']"}],
        credits=[(7, "[]", "False")],
    )
    unreadable_cell_report(spark, input_dir, f"{tmp_path}/out")
    assert bag(spark.read.parquet(f"{tmp_path}/out/unreadable_cells")) == {
        ("queries", "genres", 5, "['Dra"): 2,
        ("queries", "cities", None, ""): 1,
        ("movies", "genres", 6, "['Drama']"): 1,
        ("credits", "crew_list", 7, "False"): 1,
    }


def test_nulls_invalid_fields_and_quarantines_their_lines(spark, tmp_path):
    null_fields = (None,) * 5
    expected_by_line = {
        '1,2,-3,"Haifa, ""Old""",4': (1, 2, -3, 'Haifa, "Old"', 4, False),
        ",,,,": (*null_fields, False),
        "guest,2,+3, Haifa,4": (None, 2, None, " Haifa", 4, True),
        "1,2,2147483648,Haifa,4": (1, 2, None, "Haifa", 4, True),
        "1,2,3": (1, 2, 3, None, None, True),
        "1,2,3,Haifa,4,promo": (1, 2, 3, "Haifa", 4, True),
        '1,2,3,"Haifa,4': (*null_fields, True),
        None: (*null_fields, True),
    }
    feed = [
        (n, datetime(2024, 3, 1), line)
        for n, line in enumerate([*expected_by_line, HEADER_LINE])
    ]
    input_dir = write_tables(tmp_path, ticket_feed=feed * 2)
    parsed_df = parse_ticket_lines(spark, input_dir, f"{tmp_path}/o")
    assert bag(parsed_df) == bag(
        (n, *fields) for n, fields in enumerate(expected_by_line.values())
    )
    assert bag(spark.read.parquet(f"{tmp_path}/o/quarantine")) == bag(
        (n, line)
        for n, (line, fields) in enumerate(expected_by_line.items())
        if fields[-1]
    )
