"""Rank rows within groups without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from cineshard.operators.skew import salted_join
from cineshard.sources.workspace import materialize

SortOrder = Sequence[Column | str]

# Up to this rank, Spark pushes the per-group limit down before the shuffle.
_PARTIAL_TOP_LIMIT = 1000


def top_overall(rows: DataFrame, value_col: str, name: str, places: int) -> DataFrame:
    """Return ``place``, ``name`` and ``value_col`` for the ``places`` largest values.

    Ties are broken by ``name`` in ascending order.
    """
    entries = rows.select(
        struct((-col(value_col)).alias("_order"), name, value_col).alias("entry")
    )
    top_n = (
        entries.orderBy("entry")
        .limit(places)
        .agg(collect_list("entry").alias("entries"))
    )
    return top_n.select(posexplode(sort_array("entries")).alias("at", "entry")).select(
        (col("at") + 1).alias("place"), f"entry.{name}", f"entry.{value_col}"
    )


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, places: int
) -> DataFrame:
    """Return the first ``places`` rows of each group, with a 1-based row number in ``place``."""
    if places > _PARTIAL_TOP_LIMIT:
        ranked = with_row_numbers(rows, by, order)
    else:
        window = Window.partitionBy(*by).orderBy(*order)
        ranked = rows.withColumn("place", F.row_number().over(window))
    return ranked.filter(col("place") <= places)


def with_row_numbers(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    group_totals: Sequence[str] = (),
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, for groups of any size.

    Rows are range-partitioned by the sort order and numbered within each partition. The numbers
    are then offset by the group's row count in earlier partitions. Each column in
    ``group_totals`` is replaced by its sum over the group.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumn("_range", struct(*by, spark_partition_id().alias("_number")))
        .withColumn("_serial", monotonically_increasing_id())
    )
    range_stats = partitioned.groupBy("_range").agg(
        count("*").alias("_size"),
        F.min("_serial").alias("_first"),
        *(F.sum(name).alias(name) for name in group_totals),
    )
    group_window = Window.partitionBy(*(col("_range")[name] for name in by))
    preceding_rows = F.sum("_size").over(group_window.orderBy("_range._number")) - col(
        "_size"
    )
    offsets = range_stats.select(
        "_range",
        (preceding_rows - col("_first") + 1).alias("_shift"),
        *(F.sum(name).over(group_window).alias(name) for name in group_totals),
    )
    row_number = (col("_serial") + col("_shift")).cast("int").alias("place")
    return salted_join(partitioned.drop(*group_totals), offsets, "_range").select(
        *rows.columns, row_number
    )


def rows_at_minimum(rows: DataFrame, column: str) -> DataFrame:
    """Return all rows tied for the minimum value of ``column``."""
    return rows.filter(col(column) == rows.agg(F.min(column)).scalar())
