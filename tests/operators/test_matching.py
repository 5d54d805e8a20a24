import random

import pytest

from cineshard.operators import matching
from cineshard.operators.matching import TILE_ROWS, with_match_counts
from cineshard.operators.subsets import MAX_SUBSET_ITEMS
from tests.support import bag, total_io_megabytes

FIELDS = ["rare", "common"]
LIST_COLUMNS_DDL = "rare array<string>, common array<string>"


def random_lists(rng):
    rare = rng.choices(["star"] * 10 + [str(n) for n in range(30)], k=rng.randint(0, 4))
    return rare, rng.choices(["", '"\\\n', "🎬", "star"], k=rng.randint(0, 3))


def brute_force_match_counts(searches, offers):
    def count_matches(min_level, *filters):
        return sum(
            weight
            for level, weight, *lists in offers
            if level >= min_level
            and all(
                set(terms) & set(values)
                for terms, values in zip(filters, lists, strict=True)
                if terms
            )
        )

    return bag(
        (search_id, count_matches(*criteria)) for search_id, *criteria in searches
    )


@pytest.mark.parametrize("tile_rows", [TILE_ROWS, 100])
def test_match_counts_are_independent_of_tile_size(spark, tile_rows):
    rng = random.Random(6)
    searches = [(i, rng.randint(-1, 4), *random_lists(rng)) for i in range(300)]
    searches.append((-1, 0, ["unheard of"], []))
    weights = [1, 1, 1, 2, 7, 2**40]
    offers = [
        (rng.randint(-1, 3), rng.choice(weights), *random_lists(rng))
        for _ in range(300)
    ]
    padding = [f"extra {i}" for i in range(200)]
    offers += [
        (level, 3, rare + padding, common) for level, _, rare, common in offers[:40]
    ]
    result_df = with_match_counts(
        spark.createDataFrame(searches, f"search long, level int, {LIST_COLUMNS_DDL}"),
        spark.createDataFrame(offers, f"level int, weight long, {LIST_COLUMNS_DDL}"),
        FIELDS,
        tile_rows,
    )
    assert bag(result_df) == brute_force_match_counts(searches, offers)


@pytest.mark.parametrize(
    ("session", "broad"), [("spark", FIELDS), ("large_spark", ["common"])]
)
def test_match_counts_are_independent_of_broad_fields(request, session, broad):
    spark = request.getfixturevalue(session)
    rng = random.Random(7)
    searches = [(i, rng.randint(-1, 4), *random_lists(rng)) for i in range(300)]
    weights = [1, 1, 2, 2**40]
    offers = [
        (rng.randint(-1, 3), rng.choice(weights), *random_lists(rng))
        for _ in range(300)
    ]
    for size in (MAX_SUBSET_ITEMS - 1, MAX_SUBSET_ITEMS, MAX_SUBSET_ITEMS + 1, 200):
        items = ["star", *map(str, range(size - 1))]
        for lists in [(items, ["star"]), ([], items), ([], items + items)]:
            searches.append((len(searches), 1, *lists))
            offers.append((2, 3, *lists))
    result_df = with_match_counts(
        spark.createDataFrame(searches, f"search long, level int, {LIST_COLUMNS_DDL}"),
        spark.createDataFrame(offers, f"level int, weight long, {LIST_COLUMNS_DDL}"),
        FIELDS,
        broad=broad,
    )
    assert bag(result_df) == brute_force_match_counts(searches, offers)


def test_broad_searches_skip_pairwise_comparison(spark, monkeypatch):
    original_count_in_tiles = matching._count_in_tiles
    probe_counts = []

    def count_in_tiles_spy(probes, postings, tile_rows):
        probe_counts.append(probes.join(postings, "anchor", "left_semi").count())
        return original_count_in_tiles(probes, postings, tile_rows)

    monkeypatch.setattr(matching, "_count_in_tiles", count_in_tiles_spy)
    searches_df = spark.range(20_000).selectExpr(
        "id",
        "int(id % 100) AS level",
        "array('star', string(id)) AS rare",
        "array('a') AS common",
    )
    offers_df = searches_df.selectExpr("level", "1L AS weight", *FIELDS)
    result_df = with_match_counts(searches_df, offers_df, FIELDS, broad=FIELDS)
    assert bag(result_df) == bag((n, 200 * (100 - n % 100)) for n in range(20_000))
    assert probe_counts == [0]


def test_matching_stays_within_io_budget(spark):
    searches_df = spark.range(30_000).selectExpr(
        "id",
        "int(id % 100) AS level",
        "array(string(id)) AS rare",
        "array('a', 'b', 'c', 'd') AS common",
    )
    offers_df = searches_df.selectExpr("level", "1L AS weight", *FIELDS)
    for broad_fields in (["common"], FIELDS):
        initial_io_mb = total_io_megabytes(spark)
        result_df = with_match_counts(
            searches_df, offers_df, FIELDS, broad=broad_fields
        )
        assert bag(result_df) == bag((n, 1) for n in range(30_000))
        assert total_io_megabytes(spark) - initial_io_mb < 7 * len(broad_fields)


def test_hot_join_key_with_offers_spanning_multiple_blocks(spark):
    offers_df = spark.range(40_000).selectExpr(
        "int(id) AS level",
        "1L AS weight",
        "array('star') AS rare",
        "array(string(id % 2)) AS common",
    )
    searches = [
        (1, 0, ["star"], []),
        (2, 30_001, ["star"], ["1"]),
        (3, 39_999, [], ["0", "1"]),
    ]
    searches_df = spark.createDataFrame(
        searches, f"search long, level int, {LIST_COLUMNS_DDL}"
    )
    result_df = with_match_counts(searches_df, offers_df, FIELDS)
    assert bag(result_df) == bag([(1, 40_000), (2, 5000), (3, 1)])


def test_large_array_avoids_quadratic_expansion(spark):
    offers_df = spark.range(1).selectExpr(
        "0 AS level",
        "1L AS weight",
        "sequence(1, 200000)::array<string> AS rare",
        "array('a') AS common",
    )
    searches = [(1, 0, ["7", "199999"], ["a"]), (2, 0, ["0"], []), (3, 0, ["7"], ["b"])]
    searches_df = spark.createDataFrame(
        searches, f"search long, level int, {LIST_COLUMNS_DDL}"
    )
    assert bag(with_match_counts(searches_df, offers_df, FIELDS)) == bag(
        [(1, 1), (2, 0), (3, 0)]
    )
