"""Frequent itemset mining per group, extending prefixes by a few items per pass.

MLlib's FP-growth supports neither weights nor groups. Here identical baskets are collapsed into one
weighted row, all groups are mined in the same passes, and minimum support uses integer arithmetic.
"""

from fractions import Fraction
from itertools import accumulate, takewhile
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_list,
    expr,
    posexplode,
    sort_array,
)

from cineshard.operators.arrays import count_items
from cineshard.operators.skew import salted_join
from cineshard.operators.totals import union_and_sum, stack
from cineshard.sources.workspace import Snapshots, materialize

# Fan-out limit per row. Each pass adds as many items as this limit allows, but at least one.
EXTENSIONS_PER_ROW = 128


def frequent_itemsets(
    baskets: DataFrame,
    group_col: str,
    items_col: str,
    weight_col: str,
    min_support: Fraction,
    extensions_per_row: int = EXTENSIONS_PER_ROW,
) -> DataFrame:
    """Return the group, sorted items and weight of each itemset that reaches ``min_support``.

    Support is the weighted fraction of a group's baskets that contain the itemset. Each pass works
    on rows of a ``prefix`` and the remaining basket items (``rest``) that could extend it. Only
    frequent prefixes are extended, so the cost of a long basket scales with its frequent itemsets
    rather than with all its subsets. Groups and items must not be null.
    """
    normalized = baskets.select(
        col(group_col).alias("group"),
        array_distinct(items_col).alias("items"),
        col(weight_col).alias("weight"),
    )
    snapshots = Snapshots()
    prefixes = materialize(
        _prune_infrequent_items(materialize(normalized), min_support)
    )
    itemsets = [prefixes.select("group", "prefix", "weight").limit(0)]
    while max_remaining := prefixes.agg(F.max(array_size("rest"))).first()[0]:
        # Candidates are computed twice, to count and to filter, so only frequent ones are shuffled.
        candidates = _extend_prefixes(
            prefixes, _items_per_pass(max_remaining, extensions_per_row)
        )
        supports = union_and_sum(
            [candidates.drop("rest")], ["group", "needed", "prefix"]
        )
        itemsets.append(materialize(supports.filter("weight >= needed").drop("needed")))
        extendable = candidates.filter("array_size(rest) > 0")
        frequent = salted_join(
            extendable, itemsets[-1].drop("weight"), ["group", "prefix"]
        )
        prefixes = snapshots.advance(
            union_and_sum([frequent], ["group", "needed", "prefix", "rest"])
        )
    return stack(itemsets).toDF(group_col, items_col, weight_col)


def _prune_infrequent_items(baskets: DataFrame, min_support: Fraction) -> DataFrame:
    """Drop infrequent items, and add an empty prefix and the minimum support count (``needed``)."""
    min_count_sql = (
        f"(sum(weight) * {min_support.numerator} - 1) div {min_support.denominator} + 1"
    )
    thresholds = baskets.groupBy("group").agg(expr(min_count_sql).alias("needed"))
    counts = count_items(baskets, "items", "weight", "item", by=["group"])
    # A group has at most (mean basket size / min_support) frequent items.
    frequent_items = (
        salted_join(counts, thresholds, "group", hot_in=baskets)
        .filter("weight >= needed")
        .groupBy("group", "needed")
        .agg(sort_array(collect_list("item")).alias("frequent"))
    )
    pruned = salted_join(baskets, materialize(frequent_items), "group").selectExpr(
        "group", "needed", "array_intersect(frequent, items) AS rest", "weight"
    )
    deduplicated = union_and_sum([pruned], ["group", "needed", "rest"])
    return deduplicated.withColumn("prefix", F.slice("rest", 1, 0))


def _items_per_pass(max_remaining: int, extensions_per_row: int) -> int:
    extensions = accumulate(
        comb(max_remaining, size) for size in range(1, max_remaining + 1)
    )
    return (
        len(list(takewhile(lambda count: count <= extensions_per_row, extensions))) or 1
    )


def _extend_prefixes(df: DataFrame, max_items: int) -> DataFrame:
    """Extend each prefix with every combination of 1 to ``max_items`` items from ``rest``.

    Only extensions of ``max_items`` items keep a ``rest``: the items after the last one appended.
    """
    for depth in range(max_items):
        # A trailing null is a sentinel that stops extending the prefix.
        next_items = expr("array_append(rest, NULL)" if depth else "rest")
        df = df.select("*", posexplode(next_items).alias("at", "item")).selectExpr(
            "group",
            "needed",
            "if(item IS NULL, prefix, array_append(prefix, item)) AS prefix",
            "slice(rest, at + 2, array_size(rest)) AS rest",
            "weight",
        )
    return df
