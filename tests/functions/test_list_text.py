from itertools import product

from cineshard.functions.list_text import from_list_text, to_list_text

ITEMS = [
    "".join(chars) for length in range(4) for chars in product("a'\"\\,", repeat=length)
]


def serialize_lists(spark, lists):
    df = spark.createDataFrame([(items,) for items in lists], "items array<string>")
    return df.select(to_list_text("items").alias("text"))


def test_list_serialization_matches_python_repr(spark):
    lists = [[], ITEMS, *([item] for item in ITEMS)]
    assert [row.text for row in serialize_lists(spark, lists).collect()] == [
        str(items) for items in lists
    ]


def test_list_serialization_round_trips(spark):
    lists = [None, [], ["-"], ITEMS, ["tab\t", "line\nbreak", "\\n", "None", "🎬"]]
    parsed_df = serialize_lists(spark, lists).select(from_list_text("text"))
    assert [items for (items,) in parsed_df.collect()] == lists
