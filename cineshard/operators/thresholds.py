"""Row counts above and below thresholds, computed without an inequality join.

Both operators use histograms, so the compared column must have low cardinality. For example, a
four-digit year has at most 10,000 distinct values regardless of the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc_nulls_last,
    lit,
    struct,
)

from cineshard.operators.totals import COPIES, deduplicate_with_counts


def with_threshold_counts(
    thresholds: DataFrame, threshold_col: str, df: DataFrame, value_col: str
) -> DataFrame:
    """Add counts of ``df`` rows under (``below``) and at or above (``reaching``) each threshold."""
    value_counts = deduplicate_with_counts(df.select(col(value_col).alias("value")))
    histogram = value_counts.agg(collect_list(struct("value", COPIES))).scalar()

    def sum_counts(buckets: Column) -> Column:
        return aggregate(
            buckets, lit(0).cast("bigint"), lambda acc, bucket: acc + bucket[COPIES]
        )

    return thresholds.withColumn("_bars", histogram).select(
        *thresholds.columns,
        sum_counts(
            F.filter("_bars", lambda bucket: bucket["value"] < col(threshold_col))
        ).alias("below"),
        sum_counts(
            F.filter("_bars", lambda bucket: bucket["value"] >= col(threshold_col))
        ).alias("reaching"),
    )


def reverse_cumulative_sum(
    measure_col: str, order_col: str, by: Sequence[str]
) -> Column:
    """Return the running total of ``measure_col`` per group, by descending ``order_col``."""
    return F.sum(measure_col).over(
        Window.partitionBy(*by).orderBy(desc_nulls_last(order_col))
    )
