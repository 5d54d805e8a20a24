"""Inclusion-exclusion version of the :mod:`cineshard.operators.matching` counts, for short arrays.

The number of offers with Drama or Comedy is the number with Drama, plus the number with Comedy,
minus the number with both. Across multiple fields, a search becomes a signed sum over subsets of
its items. Offers are aggregated by every subset of their own items, and the two sides are matched
on the subset. This avoids comparing searches and offers pairwise, so the cost scales with the sum
of the input sizes rather than their product.

Rows are partitioned by subset prefix: the items from all fields but the last. The last field, which
should have the fewest distinct arrays, is shuffled intact and only then exploded into subsets.

Each subset is identified by the XOR of its items' 128-bit hashes.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_count,
    call_function,
    col,
    concat,
    desc,
    desc_nulls_last,
    expr,
    lit,
    sort_array,
)

from cineshard.operators.skew import salt_groups
from cineshard.operators.totals import union_and_sum, stack
from cineshard.session import run_concurrently
from cineshard.sources.workspace import materialize

# A row with n distinct items has 2 ** n subsets.
MAX_SUBSET_ITEMS = 12

# Target rows per task, low enough for their subsets to be sorted in memory.
_ROWS_PER_TASK = 200_000

_SET_HASH_COLUMNS = ("high", "low")
_PREFIX_HASH_COLUMNS = ("front_high", "front_low")


def is_within_subset_limit(fields: Sequence[str]) -> Column:
    """Return whether a row's arrays have few enough items in total for :func:`count_by_subsets`."""
    return sum(_sizes(fields), lit(0)) <= MAX_SUBSET_ITEMS


def count_by_subsets(
    searches: DataFrame, offers: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return signed ``matches`` that sum, per ``search``, to the weight of its matching offers.

    ``searches`` must have one row per ``search``. Every row of both inputs must satisfy
    :func:`is_within_subset_limit`.
    """
    terms, offer_totals = _build_prefix_sets(searches, offers, fields)
    row_count = sum(
        run_concurrently(
            searches.sparkSession, lambda df: df.count(), [terms, offer_totals]
        )
    )
    num_partitions = max(
        ceil(row_count / _ROWS_PER_TASK),
        searches.sparkSession.sparkContext.defaultParallelism,
    )
    terms, offer_totals, group_cols = salt_groups(
        terms, offer_totals, _PREFIX_HASH_COLUMNS
    )
    subsets = _explode_subsets(
        _hash_items(
            stack([terms, offer_totals]).repartition(num_partitions, *group_cols),
            ["last"],
        )
    )
    is_offer = col("weight").isNotNull()
    is_term, sign = _inclusion_exclusion_terms(1)
    cumulative_window = (
        Window.partitionBy(*group_cols, *_SET_HASH_COLUMNS)
        .orderBy(desc("level"), desc_nulls_last("weight"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        subsets.filter(is_offer | is_term)
        .select(
            *group_cols,
            *_SET_HASH_COLUMNS,
            "level",
            "weight",
            "search",
            (col("sign") * sign).alias("sign"),
        )
        .select(
            "search",
            (col("sign") * F.sum("weight").over(cumulative_window)).alias("matches"),
        )
        .filter("matches != 0")
    )


def _build_prefix_sets(
    searches: DataFrame, offers: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return signed search terms and offer totals by subset prefix, leaving ``last`` unexploded."""
    prefix_fields = fields[:-1]
    last_items = (
        sort_array(array_distinct(fields[-1]))
        if fields
        else array().cast("array<string>")
    )
    # An explicit partition count stops AQE from coalescing small partitions before the explode.
    num_partitions = int(searches.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def explode_prefixes(df: DataFrame, passthrough_col: str) -> DataFrame:
        df = df.select(
            passthrough_col, "level", *prefix_fields, last_items.alias("last")
        )
        subsets = _explode_subsets(
            _hash_items(
                materialize(df.repartition(num_partitions, *df.columns)), prefix_fields
            )
        )
        return subsets.withColumnsRenamed(
            dict(zip(_SET_HASH_COLUMNS, _PREFIX_HASH_COLUMNS, strict=True))
        )

    group_cols = [*_PREFIX_HASH_COLUMNS, "level", "last"]
    is_term, sign = _inclusion_exclusion_terms(len(prefix_fields))
    terms = (
        explode_prefixes(searches, "search")
        .filter(is_term)
        .select(*group_cols, "search", sign.alias("sign"))
    )
    distinct_offers = union_and_sum(
        [offers.select("level", *fields, "weight")], ["level", *fields]
    )
    offer_totals = union_and_sum(
        [explode_prefixes(distinct_offers, "weight").select(*group_cols, "weight")],
        group_cols,
    )
    return terms, materialize(offer_totals)


def _sizes(fields: Sequence[str]) -> list[Column]:
    return [array_size(array_distinct(name)) for name in fields]


def _hash_items(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``fields`` with their ``sizes`` and concatenated high and low item hashes."""

    def build_hashes(hash_col: str) -> Column:
        field_hashes = (
            expr(
                f"transform(array_distinct(`{name}`), item -> xxhash64('{hash_col}', {i}, item))"
            )
            for i, name in enumerate(fields)
        )
        return concat(array().cast("array<bigint>"), *field_hashes)

    sizes = array(*_sizes(fields)).cast("array<int>")
    hashed = df.withColumns(
        {
            "sizes": sizes,
            **{hash_col: build_hashes(hash_col) for hash_col in _SET_HASH_COLUMNS},
        }
    )
    return hashed.withColumn("level", col("level").cast("bigint")).drop(*fields)


def _explode_subsets(hashed: DataFrame) -> DataFrame:
    """Explode each row into one row per item subset, with ``chosen`` as the membership bitmask."""

    def xor_hashes(hash_col: str) -> Column:
        operands = (
            f"if(getbit(chosen, {i}) = 1, {hash_col}[{i}], 0L)"
            for i in range(MAX_SUBSET_ITEMS)
        )
        return expr(" ^ ".join(operands))

    bitmask = expr("explode(sequence(0, shiftleft(1, array_size(low)) - 1))")
    return hashed.withColumn("chosen", bitmask).withColumns(
        {hash_col: xor_hashes(hash_col) for hash_col in _SET_HASH_COLUMNS}
    )


def _inclusion_exclusion_terms(num_fields: int) -> tuple[Column, Column]:
    """Return whether a subset has an item from every non-empty field, and the sign of its term.

    Each item beyond the first in a field flips the sign.
    """
    bitmask = col("chosen")
    extra_items = bit_count("chosen")
    covers_all_fields = lit(True)
    for i in range(num_fields):
        size = col("sizes")[i]
        field_bits = bitmask % call_function("shiftleft", lit(1), size)
        covers_all_fields &= (size == 0) | (field_bits > 0)
        bitmask = call_function("shiftright", bitmask, size)
        extra_items = extra_items - (size > 0).cast("int")
    return covers_all_fields, 1 - 2 * (extra_items % 2)
