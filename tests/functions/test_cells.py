"""Tests for cell parsing. All names are fictional, and malformed cells are intentional."""

import json
import random

from cineshard.functions import cells
from tests.support import apply_column_function

ALPHABET = [*"aB ,:'\"\\[]{}-é🎬\n", "None"]
SYNTAX_FRAGMENTS = ["'name': ", "', '", "}, {", ": None"]


def random_names(rng: random.Random) -> list[str]:
    tokens = rng.choice([ALPHABET[:4], ALPHABET, ALPHABET + SYNTAX_FRAGMENTS])
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, 4)))
        for _ in range(rng.randint(0, 4))
    ]


def items(names):
    return [name for name in names if name not in (None, "", "-")]


def test_parses_lists_regardless_of_quoting_and_whitespace(spark):
    rng = random.Random(1)
    lists = [random_names(rng) for _ in range(1000)]
    for serialize in (
        repr,
        json.dumps,
        lambda names: json.dumps(names, indent=2, ensure_ascii=False),
    ):
        texts = [serialize(names) for names in lists]
        assert apply_column_function(spark, cells.list_items, texts) == [
            items(names) for names in lists
        ]
        assert apply_column_function(spark, cells.list_has_items, texts) == [
            items(n) != [] for n in lists
        ]


def test_extracts_names_regardless_of_other_record_fields(spark):
    rng = random.Random(2)

    def make_record(name):
        pairs = [
            ("name", rng.choice([name, name, None])),
            ("job", rng.choice(["Director", "director", None])),
            ("nick_name", rng.choice([None, -7, 0, *random_names(rng)])),
        ]
        return dict(rng.sample(pairs, k=rng.randint(2, 3)))

    crews = [[make_record(name) for name in random_names(rng)] for _ in range(2000)]
    texts = [repr(crew) for crew in crews]
    assert apply_column_function(spark, cells.record_items, texts) == [
        items(member.get("name") for member in crew) for crew in crews
    ]
    assert apply_column_function(spark, cells.director_items, texts) == [
        items(member.get("name") for member in crew if member.get("job") == "Director")
        for crew in crews
    ]


def test_parses_integers_as_strings(spark):
    assert apply_column_function(spark, cells.list_items, ["[1995, -3, 'x']"]) == [
        ["1995", "-3", "x"]
    ]
    numeric_names = ["[{'name': 7}]", "[{'name': -7}]"]
    assert apply_column_function(spark, cells.record_items, numeric_names) == [
        ["7"],
        ["-7"],
    ]


def test_malformed_lists_parse_to_null(spark):
    malformed = [
        None,
        "",
        "any",
        "['a'",
        "['ab'] x",
        "['ab',]",
        "[1.5]",
        "[None]",
        "[['a']]",
        "[01]",
    ]
    malformed += ["['a\\xa0b']", "['raw\ttab']", "[{'name': 'a'}]"]
    assert apply_column_function(spark, cells.list_items, malformed) == [None] * len(
        malformed
    )
    assert apply_column_function(spark, cells.list_has_items, malformed) == [
        None
    ] * len(malformed)


def test_malformed_records_parse_to_null(spark):
    malformed = [
        None,
        "",
        "4.5",
        "{'name': 'a'}",
        "[{'name': 'a'}",
        "[{'name': a}]",
        "['a']",
    ]
    malformed += [
        "[{'name': 'a', 'id': 1.5}]",
        "[{'name': 'a', 'x': []}]",
        "[{'name': null}]",
    ]
    assert apply_column_function(spark, cells.record_items, malformed) == [None] * len(
        malformed
    )


def test_parses_very_long_cells_without_truncation(spark):
    for template in ("Actor {}", 'O\'Bex: "{}"'):
        names = [template.format(i) for i in range(20_000)]
        cast = repr([{"path": None, "name": name} for name in names])
        assert apply_column_function(spark, cells.list_items, [repr(names)]) == [names]
        assert apply_column_function(spark, cells.record_items, [cast, cast[:-1]]) == [
            names,
            None,
        ]
