import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from cineshard.operators.itemsets import frequent_itemsets
from tests.support import bag

SCHEMA = "shop string, goods array<string>, times long"


def brute_force_itemsets(baskets, min_support):
    total_weights = Counter()
    support_counts = Counter()
    for shop, items, weight in baskets:
        total_weights[shop] += weight
        for size in range(1, len(items) + 1):
            for itemset in combinations(sorted(set(items)), size):
                support_counts[shop, itemset] += weight
    return bag(
        (shop, itemset, weight)
        for (shop, itemset), weight in support_counts.items()
        if weight >= min_support * total_weights[shop]
    )


@pytest.mark.parametrize("extensions_per_row", [1, 40])
def test_weighted_itemsets_per_group_match_brute_force(spark, extensions_per_row):
    rng = random.Random(5)
    baskets = [
        (
            rng.choice("xxy"),
            rng.choices("abcdefgh", k=rng.randint(0, 9)),
            rng.randint(1, 9),
        )
        for _ in range(120)
    ]
    baskets_df = spark.createDataFrame(baskets, SCHEMA)
    itemsets_df = frequent_itemsets(
        baskets_df, "shop", "goods", "times", Fraction(1, 8), extensions_per_row
    )
    assert bag(itemsets_df) == brute_force_itemsets(baskets, Fraction(1, 8))


def test_min_support_threshold_is_inclusive(spark):
    baskets_df = spark.createDataFrame(
        [("x", ["a"], 3), ("x", ["b"], 2), ("x", [], 55)], SCHEMA
    )
    itemsets_df = frequent_itemsets(
        baskets_df, "shop", "goods", "times", Fraction(5, 100)
    )
    assert bag(itemsets_df) == bag([("x", ["a"], 3)])


def test_large_basket_avoids_subset_enumeration(spark):
    items = [f"good {i}" for i in range(60)]
    baskets = [("x", items, 1), *(("x", [item], 10) for item in items)]
    baskets_df = spark.createDataFrame(baskets, SCHEMA)
    itemsets_df = frequent_itemsets(
        baskets_df, "shop", "goods", "times", Fraction(1, 100)
    )
    assert bag(itemsets_df) == bag(("x", [item], 11) for item in items)
