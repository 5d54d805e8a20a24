"""Aggregations over array columns.

The operators take weighted rows, where the weight is the number of source rows each represents.
They aggregate after exploding, so a group's arrays are never collected in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_prepend,
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    posexplode,
    transform,
    when,
)

from cineshard.functions.measures import percent, text_array, total
from cineshard.operators.shaping import constant_rows, constant_structs
from cineshard.operators.totals import union_and_sum, with_group_total


def fill_empty_items(array_col: str, fill_value: str) -> Column:
    """Replace empty strings with ``fill_value``; a null or empty array becomes ``[fill_value]``."""
    filled = transform(
        array_col, lambda item: when(item == "", fill_value).otherwise(item)
    )
    return when(array_size(array_col) > 0, filled).otherwise(text_array([fill_value]))


def count_items(
    df: DataFrame,
    array_col: Column | str,
    weight_col: str,
    item_col: str,
    by: Sequence[str] = (),
    always: str | None = None,
) -> DataFrame:
    """Return ``by``, ``item_col`` and each item's weighted count in ``weight_col``.

    Duplicates within an array are counted. The item ``always``, if given, appears in every group,
    with a count of 0 if it never occurs.
    """
    if always is None:
        return union_and_sum(
            [df.select(*by, explode(array_col).alias(item_col), weight_col)],
            [*by, item_col],
        )
    padded = posexplode(array_prepend(array_col, always)).alias("at", item_col)
    masked_weight = when(col("at") > 0, col(weight_col)).alias(weight_col)
    return union_and_sum(
        [df.select(*by, weight_col, padded).select(*by, item_col, masked_weight)],
        [*by, item_col],
    )


def count_distinct_items(df: DataFrame, array_col: str) -> DataFrame:
    """Return one row with the exact distinct item count, in a column named after ``array_col``."""
    exploded = df.select(explode(array_col).alias("item"))
    return exploded.agg(count_distinct("item").alias(array_col))


def length_histogram(
    df: DataFrame, array_col: str, weight_col: str, length: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by``, each observed array ``length``, its total weight and its ``pct`` of the group."""
    counts = union_and_sum(
        [df.select(*by, array_size(array_col).alias(length), weight_col)], [*by, length]
    )
    return with_group_total(counts, weight_col, by, "whole").select(
        *by, length, weight_col, percent(weight_col, "whole").alias("pct")
    )


def membership_crosstab(
    df: DataFrame,
    array_col: str,
    weight_col: str,
    cells: Sequence[tuple],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of weighted counts for each of a small number of ``cells``.

    A cell holds string values for ``by``, an ``item`` and a ``length``. Within the cell's group,
    ``of_length`` counts the arrays of that length, ``with_item`` those that also contain the item,
    and ``whole`` all arrays.
    """
    schema = {**dict.fromkeys(by, "string"), "item": "string", "length": "int"}
    with_cells = df.withColumn("cell", explode(constant_structs(schema, cells)))
    for name in by:
        with_cells = with_cells.filter(col(name) == col("cell")[name])
    matches_length = array_size(array_col) == col("cell.length")
    matches_cell = matches_length & array_contains(array_col, col("cell.item"))
    cell_weights = with_cells.select(
        "cell.*",
        when(matches_length, col(weight_col)).alias("of_length"),
        when(matches_cell, col(weight_col)).alias("with_item"),
        col(weight_col).alias("whole"),
    )
    return union_and_sum(
        [cell_weights, constant_rows(df.sparkSession, schema, cells)], list(schema)
    )


def summarise_co_occurrences(
    df: DataFrame, array_col: str, weight_col: str, item: str, length: int
) -> DataFrame:
    """Return a one-row summary of the arrays of size ``length`` that contain ``item``.

    The row has their total weight, their distinct item count (``companions``, including ``item``
    itself) and the distinct item count across all arrays (``vocabulary``).
    """
    is_match = (array_size(array_col) == length) & array_contains(array_col, item)
    exploded = df.select(
        weight_col, is_match.alias("chosen"), posexplode(array_col).alias("at", "item")
    )
    per_item = exploded.groupBy("item").agg(
        total(weight_col, where=col("chosen") & (col("at") == 0)).alias(weight_col),
        bool_or("chosen").alias("chosen"),
    )
    return per_item.agg(
        total(weight_col).alias(weight_col),
        count_if("chosen").alias("companions"),
        count("*").alias("vocabulary"),
    )
