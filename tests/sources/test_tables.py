import pytest

from cineshard import Tables
from cineshard.domain import DEFAULT_SITES
from tests.support import write_tables

SITE_RULE = ("Haifa", "Haifa", 2010, ["Haifa"], True, False, False)


def test_default_design_matches_sample_data(spark, sample_dir, tmp_path):
    assert Tables(spark, str(tmp_path)).sites == DEFAULT_SITES
    assert set(Tables(spark, sample_dir).sites) == set(DEFAULT_SITES)


@pytest.mark.parametrize(
    ("rules", "complaint"),
    [
        ([], "between 1 and"),
        ([SITE_RULE, SITE_RULE], "repeat a site"),
        ([SITE_RULE, ("Other", *SITE_RULE[1:])], "repeat a home_location"),
        ([{"site": "Haifa"}], "nulls"),
    ],
)
def test_rejects_invalid_site_rules(spark, tmp_path, rules, complaint):
    tables = Tables(spark, write_tables(tmp_path, site_rules=rules))
    with pytest.raises(ValueError, match=complaint):
        list(tables.sites)


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="movies.csv"):
        Tables(spark, str(tmp_path)).movies()
