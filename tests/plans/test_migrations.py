"""Test the impact reports for design and cleaning rule changes. Names in the data are fictional."""

from collections import Counter

from cineshard.plans.design.storage import redeployment_moves
from cineshard.plans.legacy import legacy_cleaning_impact
from tests.odd_rows import SITE_RULES
from tests.support import bag, make_record_cell, sql, write_tables


def test_redeployment_moves_between_two_designs(spark, tmp_path):
    def make_movie(movie_id, year, city, language="English"):
        return {
            "movie_id": movie_id,
            "release_date": year,
            "cities": str([city]),
            "spoken_languages": make_record_cell(language),
        }

    data_dir = write_tables(
        tmp_path / "data",
        movies=[
            make_movie(1, "1995", "Haifa"),
            make_movie(2, "2015", "Haifa"),
            make_movie(3, None, "Eilat", language=None),
            make_movie(4, "2015", "Haifa"),
            make_movie(None, "2015", "Haifa"),
        ],
        credits=[(1,), (2,), (2,), (3,), (None,)],
        site_rules=[
            ("North", "Haifa", 1990, ["Haifa"], True, False, False),
            ("Closing", "Eilat", 1990, ["Eilat"], False, False, False),
        ],
    )
    new_rules = [("North", "Haifa", 2000, ["Haifa", "Eilat"], False, True, True)]
    write_tables(tmp_path, site_rules=new_rules)
    moves = redeployment_moves(
        spark, data_dir, f"{tmp_path}/site_rules.parquet"
    ).collect()
    assert bag(row for row in moves if row.site == "North") == bag(
        [
            ("North", 1, 0, 1, 0, ["director"], ["actors"]),
            ("North", 2, 2, 0, 1, ["director"], ["actors"]),
            ("North", 3, 0, 3, 0, ["movie_id", "director"], []),
        ]
    )
    removed_site_moves = [row[1:5] for row in moves if row.site == "Closing"]
    assert bag(removed_site_moves) == bag([(1, 0, 0, 1), (2, 0, 0, 0)])


def placements(rules, base_rows):
    """Return the set of (site, fragment, base row index) assignments under the given rules."""
    assignments = set()
    for site, _, min_year, site_cities, _, _, has_director_table in rules:
        for index, (year, cities, languages) in enumerate(base_rows):
            if year >= min_year and set(cities) & set(site_cities):
                assignments.add((site, 2 if "English" in languages else 1, index))
            if year >= min_year and has_director_table:
                assignments.add((site, 3, index))
    return assignments


def test_redeployment_moves_match_placement_diff(large_spark, odd_dir, tmp_path):
    new_rules = [
        (*rule[:2], 1989, ["Haifa"], True, True, not rule[-1]) for rule in SITE_RULES
    ]
    write_tables(tmp_path, site_rules=new_rules)
    base_rows = sql(
        odd_dir, "SELECT release_year, cities, spoken_languages FROM base_rows"
    )
    old = placements(SITE_RULES, base_rows)
    new = placements(new_rules, base_rows)
    moves = redeployment_moves(
        large_spark, odd_dir, f"{tmp_path}/site_rules.parquet"
    ).collect()
    for change_type, rows in {
        "kept": old & new,
        "added": new - old,
        "dropped": old - new,
    }.items():
        actual = Counter({move[:2]: move[f"{change_type}_rows"] for move in moves})
        assert actual == Counter(row[:2] for row in rows) != Counter()


def test_cleaning_impact_counts_only_cells_with_changed_items(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        queries=[
            {
                "genres": "['Road Movie']",
                "cities": "['Tel Aviv']",
                "actors": "['Dow, Jr.']",
            },
            {"genres": "['Dra", "cities": "[]"},
        ],
        movies=[
            {"genres": "[{'id': None, 'name': 'Drama'}]", "spoken_languages": "[]"}
        ],
        credits=[
            (
                1,
                make_record_cell("Nonesuch"),
                make_record_cell("Ada Vel", job="Director"),
            )
        ],
    )
    impact = legacy_cleaning_impact(spark, data_dir).collect()
    assert len(impact) == 14
    assert bag(row for row in impact if row.differing_cells) == bag(
        [
            ("queries", "genres", 2, 2, 1),
            ("queries", "actors", 2, 1, 1),
            ("movies", "genres", 1, 1, 1),
            ("credits", "actors", 1, 1, 1),
        ]
    )
