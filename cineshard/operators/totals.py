"""Sums and counts over deduplicated rows, weighted by their occurrence counts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from cineshard.functions.measures import total
from cineshard.operators.shaping import is_broadcastable
from cineshard.operators.skew import HotKeys, salted_join

COPIES = "copies"


def deduplicate_with_counts(df: DataFrame, count_col: str = COPIES) -> DataFrame:
    """Deduplicate ``df`` and store each row's occurrence count in ``count_col``."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(dfs: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Union ``dfs``, group on ``by`` and sum all other columns, treating missing values as 0.

    This combines totals without an outer join. Include a DataFrame with only the ``by`` columns to
    guarantee that its keys appear in the result.
    """
    unioned = stack(dfs)
    sums = [total(name).alias(name) for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(*sums)


def with_group_total(
    totals: DataFrame, measure_col: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the group total of ``measure_col`` to each row, or the grand total if ``by`` is empty.

    Each group is processed by one task, so use this on low-cardinality aggregates, not fact tables.
    """
    if not by:
        return totals.withColumn(output_col, totals.agg(F.sum(measure_col)).scalar())
    return totals.withColumn(
        output_col, F.sum(measure_col).over(Window.partitionBy(*by))
    )


def sum_by_dimension(
    facts: DataFrame, dimension: DataFrame, join_key: str, measure_cols: Sequence[str]
) -> DataFrame:
    """Join ``facts`` to a deduplicated ``dimension`` and sum ``measure_cols`` by the other columns.

    Each fact is weighted by its dimension row's occurrence count. A dimension within the broadcast
    threshold is broadcast. A larger one requires a shuffle, so the facts are pre-aggregated and any
    keys that are still skewed are salted.
    """
    group_cols = [
        name for name in facts.columns if name not in (join_key, *measure_cols)
    ]
    attributes = [name for name in dimension.columns if name not in (join_key, COPIES)]
    if is_broadcastable(dimension):
        joined = facts.join(broadcast(dimension), join_key)
    else:
        facts = facts.filter(col(join_key).isNotNull())
        preaggregated = union_and_sum([facts], [join_key, *group_cols])
        joined = salted_join(
            preaggregated,
            dimension,
            join_key,
            hot_in=facts if group_cols else HotKeys(),
        )
    sums = [total(col(name) * col(COPIES)).alias(name) for name in measure_cols]
    return joined.groupBy(*attributes, *group_cols).agg(*sums)
