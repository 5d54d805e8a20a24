import pytest

from cineshard.cli import build_parser, main
from cineshard.registry import all_queries
from tests.support import bag, get_expected_rows, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_every_query_has_subcommand_with_help(capsys):
    parser = build_parser()
    for name in all_queries():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"cineshard {name}" in capsys.readouterr().out
        assert name in parser.format_help()


def test_saves_full_result_and_limits_printed_rows(spark, odd_dir, tmp_path, capsys):
    assert (
        main(["movie_replication", odd_dir, "--save", f"{tmp_path}/r", "--rows", "3"])
        == 0
    )
    assert "only showing top 3 rows" in capsys.readouterr().out
    assert bag(spark.read.parquet(f"{tmp_path}/r")) == get_expected_rows(
        odd_dir, "movie_replication"
    )


def test_query_parameters_are_exposed_as_options(spark, odd_dir, tmp_path):
    options = ["--genres", '["X"]', "--lengths", "[3]", "--save", f"{tmp_path}/r"]
    main(["movie_genre_crosstab", odd_dir, *options])
    assert [row[:2] for row in spark.read.parquet(f"{tmp_path}/r").collect()] == [
        (3, "X")
    ]


def test_site_rules_option_overrides_design(odd_dir, tmp_path, capsys):
    write_tables(
        tmp_path, site_rules=[("Annex", "Haifa", 2000, ["Haifa"], True, True, False)]
    )
    main(
        ["derive_site_needs", odd_dir, "--site-rules", f"{tmp_path}/site_rules.parquet"]
    )
    assert "Annex" in capsys.readouterr().out


def test_explain_option_prints_physical_plan(odd_dir, capsys):
    main(["ticket_matrix", odd_dir, "--explain"])
    assert "Physical Plan" in capsys.readouterr().out


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    assert main(["ticket_matrix", str(tmp_path)]) == 1
    assert "tickets.csv" in capsys.readouterr().err
