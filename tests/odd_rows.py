"""Small raw tables with data quality issues, skewed so one user and one movie have 1/3 of the rows.

All people, titles and malformed values are synthetic.
"""

import random
from dataclasses import astuple
from datetime import datetime, timedelta

from cineshard.domain import CITIES, DEFAULT_SITES, LOCATIONS, Site
from tests.support import make_record_cell

HOT_KEY = 1
MAX_ID = 2**63 - 1

SITE_RULES = [
    astuple(site)
    for site in (
        *DEFAULT_SITES,
        Site(
            "North/East: 100%", "Nof, 'Old'", 2000, ("Nof", "Eilat"), False, True, True
        ),
        Site("Unused", "Nowhere", 3000, ()),
    )
]

# The last two sort differently by code point than by UTF-16 code unit.
GENRES = ["Drama", "Action", "Family", "Documentary", "drama", "None", "X", "ﬁlm", "🎬"]
LANGUAGES = ["English", "English", "Pidgin English", "english", "עברית"]
PEOPLE = [
    "Ada Vel",
    "O'Bex",
    "Rob Dow, Jr.",
    'Al "Ace" D\'Or',
    "Nonesuch",
    "A\\B",
    " Pad ",
    "-",
    "",
]
COMPANIES = ["Orbit: None, Ltd", "[Brackets]", "Plain Films"]
COUNTRIES = ["Braika", "Golume"]

MALFORMED_LISTS = [
    None,
    "",
    "[]",
    "[ ]",
    "['']",
    "['-']",
    "any",
    "['Dra",
    "[None]",
    "['a'] x",
    "[1.5]",
]
MALFORMED_RECORDS = [
    None,
    "",
    "[]",
    "[{}]",
    "False",
    "['Drama']",
    "[{'id': 1, 'name': 'Dra",
    "[{'id': 1, 'name': 'No\\xa0Break'}]",
    "[{'id': None, 'name': 'Drama'}, {'id': 2, 'name': None}]",
    '[ {"name":"English","job":"Director"} , {"name":7} ]',
]
YEARS = [
    "[1985]",
    "[1990]",
    "['2005']",
    "[2010, 1900]",
    "['', 2015]",
    "[95]",
    "['soon']",
    "[0199]",
]
DATES = [
    "30/10/1995",
    "1/2/2010",
    "2015-06-07",
    "1989-12-31",
    "01/01/1874",
    "abc",
    "",
    "٢٠١٢",
    None,
]
AMOUNTS = [
    "0",
    "3104775210",
    "007",
    "1.25e7",
    "-5",
    " 5",
    "9" * 19,
    "unknown",
    "",
    None,
]
TEXTS = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "a\r\nb\rc",
    "slash\\",
    "#1",
    '"',
]
FEED_LINES = [
    "1,2,3,Haifa,4",
    '"1",2,-3,"Tel Aviv",4',
    '1,2,3,"Haifa, ""Old"" Town",4',
    ",,,,",
    '1,2,,"",4',
    "1,2,3",
    "1,2,3,Haifa,4,promo",
    "guest,2,3,Haifa,4",
    "1,2,+3,Haifa, 4",
    "1,2,2147483648,Haifa,4",
    "1,2,2.5,Haifa,4",
    '1,2,3,"Haifa,4',
    "user_id,movie_id,number_of_tickets,city,cinema_id",
    "",
    None,
]


class _RowGenerator(random.Random):
    def some(self, values, max_items):
        return self.choices(values, k=self.randint(0, max_items))

    def id(self, max_id):
        return self.choice(
            [
                HOT_KEY,
                self.randint(2, max_id),
                self.choice([None, *range(-2, max_id + 3)]),
            ]
        )

    def list_cell(self, values, max_items=3):
        if self.random() < 0.1:
            return self.choice(MALFORMED_LISTS)
        return str(self.some(values, max_items))

    def record_cell(self, values, max_items=3, **extra_fields):
        if self.random() < 0.2:
            return self.choice(MALFORMED_RECORDS)
        return make_record_cell(*self.some(values, max_items), **extra_fields)

    def moment(self):
        return datetime(2024, 3, 1, 23, 59, 59) + timedelta(days=self.randint(0, 8))

    def request(self):
        return (
            self.id(30),
            self.list_cell(GENRES),
            self.list_cell(LANGUAGES, 2),
            self.list_cell([*PEOPLE, "ada vel"], 2),
            self.list_cell([*PEOPLE[:3], "Nobody Known"], 1),
            self.list_cell([*CITIES, "haifa", "Nof"], 2),
            self.list_cell(COUNTRIES, 1),
            self.choice(YEARS + MALFORMED_LISTS[:3]),
            self.list_cell(COMPANIES, 1),
        )

    def purchase(self):
        ticket_count = self.choice([1, 2, 6, 0, -2, 2**31 - 1, None])
        city = self.choice([*CITIES, "TelAviv", " Haifa", "", None])
        return (
            self.id(30),
            self.id(60),
            ticket_count,
            city,
            self.choice([100, 200, None]),
        )

    def movie(self, movie_id):
        return (
            movie_id,
            self.record_cell(GENRES),
            self.choice(TEXTS),
            self.record_cell([*COMPANIES, "Tab\tand\nbreak"], 2),
            self.record_cell(COUNTRIES, 2, iso_3166_1="XA"),
            self.choice(DATES),
            self.choice(AMOUNTS),
            self.record_cell(LANGUAGES, 2, iso_639_1="en"),
            self.choice(TEXTS),
            self.choice(TEXTS),
            self.list_cell([*CITIES, "Nof"], 4),
        )

    def credit(self):
        extras = [f"Extra {self.randint(1, 40)}" for _ in range(3)]
        job = self.choice(["Director", "Director", "director", "Assistant Director"])
        cast = self.record_cell(self.choice([PEOPLE, extras]), 5, profile_path=None)
        return self.id(60), cast, self.record_cell(PEOPLE, 2, job=job)

    def update(self, update_id):
        movie_id = self.id(70) or HOT_KEY
        is_delete = self.random() < 0.3
        row = (movie_id,) if is_delete else self.movie(movie_id)
        return update_id, self.moment(), is_delete, *row


def _with_duplicates(rows):
    return rows + rows[::7]


def tables() -> dict[str, list[tuple]]:
    generator = _RowGenerator(0)
    locations = [*LOCATIONS * 3, "Nof, 'Old'", "haifa", "Eilat ", "", None]
    users = [
        (user_id, locations[user_id % len(locations)]) for user_id in range(-2, 31)
    ]
    users += [(HOT_KEY, "Tel Aviv")] * 15 + [
        (None, "Haifa"),
        (None, None),
        (MAX_ID, "Eilat"),
    ]
    frequent_pair_query = {"user_id": HOT_KEY, "genres": "['Action', 'Drama']"}
    return {
        "users": users,
        "queries": _with_duplicates([generator.request() for _ in range(500)])
        + [frequent_pair_query] * 60,
        "tickets": _with_duplicates([generator.purchase() for _ in range(500)])
        + [(None,) * 5],
        "movies": _with_duplicates(
            [generator.movie(key) for key in (*range(60), HOT_KEY, HOT_KEY, 5, 9, None)]
        ),
        "credits_1": _with_duplicates([generator.credit() for _ in range(60)]),
        "credits_2": _with_duplicates([generator.credit() for _ in range(60)]),
        "ticket_feed": _with_duplicates(
            [(n, generator.moment(), line) for n, line in enumerate(FEED_LINES * 4)]
        ),
        "movie_updates": _with_duplicates(
            [generator.update(update_id) for update_id in range(50)]
        ),
        "site_rules": SITE_RULES,
    }
