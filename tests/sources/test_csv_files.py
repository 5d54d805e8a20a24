from itertools import product

import pytest

from cineshard import Tables
from cineshard.sources.csv_files import read_csv, write_csv
from cineshard.sources.schemas import RAW
from tests.support import bag

# Characters that CSV readers often mishandle, used to generate test strings.
SPECIAL_CHARS = ["a", " ", ",", '"', "'", "\\", "\r", "\t", "#", "\0", "🎬"]


@pytest.mark.parametrize("line_break", ["\n", "n"], ids=["whole files", "split files"])
def test_round_trip_preserves_text_exactly(spark, tmp_path, line_break):
    alphabet = [*SPECIAL_CHARS, line_break]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    rows += [(None, None, None), ("first", None, "last")]
    rows.append((f"long{line_break}" * 300_000, 2**63 - 1, None))
    schema = {"first": "string", "id": "bigint", "last": "string"}
    write_csv(
        spark.createDataFrame(rows, "first string, id long, last string"),
        f"{tmp_path}/t",
    )
    assert bag(read_csv(spark, f"{tmp_path}/t", schema)) == bag(rows)


def test_columns_are_matched_by_name(spark, tmp_path):
    csv_path = tmp_path / "credits.csv"
    csv_path.write_bytes(
        b'extra,cast,id\r\nx,"[""a"",\r\n""b""\n]",7\r\ny,[],not a number\r\n'
    )
    df = read_csv(spark, str(csv_path), RAW["credits"])
    assert df.columns == ["id", "cast_list", "crew_list"]
    assert bag(df) == bag([(7, '["a",\r\n"b"\n]', None), (None, "[]", None)])


def test_rejects_file_with_no_matching_columns(spark, tmp_path):
    (tmp_path / "users.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="none of the columns"):
        Tables(spark, str(tmp_path)).raw("users")


def test_reads_files_with_mixed_dialects(spark, tmp_path):
    files = {
        "plain.csv": b"user_id,user_location\n1,Haifa\n,\n",
        "broken line [2].csv": b'user_id,user_location\n2,"Tel\nAviv"\n',
        "windows 100%.csv": b"user_id,user_location\r\n3,Eilat\r\n",
        "swapped.csv": b"user_location,user_id\nJerusalem,4\n",
        "empty.csv": b"",
    }
    (tmp_path / "users.csv").mkdir()
    for name, content in files.items():
        (tmp_path / "users.csv" / name).write_bytes(content)
    assert bag(Tables(spark, str(tmp_path)).users) == bag(
        [(1, "Haifa"), (None, None), (2, "Tel\nAviv"), (3, "Eilat"), (4, "Jerusalem")]
    )


def test_rejects_file_without_id_column(spark, tmp_path):
    (tmp_path / "users.csv").write_text("User_ID,user_location\n1,Haifa\n")
    with pytest.raises(ValueError, match="lacks the column user_id"):
        Tables(spark, str(tmp_path)).raw("users")


def test_large_tickets_file_is_split_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    header = ",".join(RAW["tickets"]) + "\n"
    (tmp_path / "tickets.csv").write_text(header + "1,2,3,Haifa,4\n" * 2000)
    tickets_df = Tables(session, str(tmp_path)).tickets
    assert tickets_df.rdd.getNumPartitions() > 4
    assert bag(tickets_df) == {(1, 2, 3, "Haifa", 4): 2000}
