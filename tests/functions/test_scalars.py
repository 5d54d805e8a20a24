import pytest

from cineshard.functions import legacy, scalars
from cineshard.functions.measures import percent
from tests.support import apply_column_function

# All names are fictional, and malformed values are intentional.
CASES = {
    scalars.release_year: {
        "30/10/1995": 1995,
        "1/2/2010": 2010,
        "1995-10-30": 1995,
        "30-10-1995": 2030,
        "1995\n": 2030,
        "١٩٩٥": 2030,
        "abc": 2030,
        None: 2030,
    },
    scalars.from_year: {
        "[1995]": 1995,
        "[ '1995' ]": 1995,
        "['', 2001, 1990]": 2001,
        "['0199']": 199,
        "[0199]": None,
        "[95]": None,
        "[1995": None,
        "[]": None,
        None: None,
    },
    scalars.whole_amount: {
        "0": 0,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "1.25e7": None,
        " 5": None,
    },
    scalars.text_or_placeholder: {None: "Empty", "": "Empty", " ": " ", "a\nb": "a\nb"},
    legacy.wishes: {
        "['Ada Vel', \"O'Bex\"]": ["AdaVel", '"OBex"'],
        "[]": [""],
        "x": [""],
        None: ["-"],
    },
    legacy.wished_cities: {"['Tel Aviv', 'Kfar Orl']": ["Tel Aviv", "KfarOrl"]},
    legacy.showing_cities: {None: ["[]"]},
    legacy.from_year: {"[95, 2000]": 95, "['soon']": None, None: None},
    legacy.actors: {
        "[{'name': 'Rob Dow, Jr.'}, {'name': None}]": ["Rob Dow", " Jr.", "None"],
        "[{'name': 'Nonesuch'}]": ["-"],
        "[]": [""],
        None: ["-"],
    },
    legacy.directors: {"[{'job': 'Writer', 'name': 'Ada Vel'}]": [""]},
    legacy.movie_names: {
        "[]": ["-"],
        "[{'id': None, 'name': 'Drama'}]": ["-"],
        None: ["-"],
    },
}


@pytest.mark.parametrize(
    "function", CASES, ids=lambda f: f"{f.__module__}.{f.__name__}"
)
def test_cleaning_functions_return_expected_values(spark, function):
    cases = CASES[function]
    assert (
        dict(
            zip(cases, apply_column_function(spark, function, list(cases)), strict=True)
        )
        == cases
    )


def test_percentages_round_half_up(spark):
    totals = (0, 3, 160, 800, 4000, 20_000)
    pairs = [[part, total] for total in totals for part in range(min(total, 800) + 1)]
    actual = apply_column_function(
        spark, lambda pair: percent(pair[0], pair[1]), pairs, "array<long>"
    )
    assert actual == [
        (20_000 * part + total) // (2 * total) / 100 if total else None
        for part, total in pairs
    ]
