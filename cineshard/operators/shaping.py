"""Helpers for literal tables, size estimates and physical plan tuning that preserves results."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    from_json,
    inline,
    lit,
    spark_partition_id,
    struct,
)

# Inputs are repartitioned only between these sizes (the upper bound is per core). Below that range,
# a single task is faster than a shuffle; above it, the scan already has a split for every core.
_MIN_REPARTITION_BYTES = 512 * 1024
_SPLIT_BYTES = 128 * 1024 * 1024

# Spark does not split files smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def repartition_for_parallelism(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan of a few files across all cores before expensive per-row work.

    A streaming DataFrame has no size estimate, so it is returned unchanged unless ``sized_like``
    provides a batch DataFrame to estimate from.
    """
    scan = df if sized_like is None else sized_like
    if scan.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(scan)
    in_size_range = _MIN_REPARTITION_BYTES < size < cores * _SPLIT_BYTES
    return (
        df.repartition(cores)
        if in_size_range and _underutilizes_cores(scan, size, cores)
        else df
    )


def _underutilizes_cores(scan: DataFrame, size: int, cores: int) -> bool:
    files = scan.inputFiles()
    if 2 * len(files) > cores:
        return False
    splittable = any(path.endswith(".parquet") for path in files)
    if not splittable or 2 * size <= cores * _MIN_SPLIT_BYTES:
        return True
    # Splits contain whole row groups, so some may be empty. Counting their rows reads no columns.
    partition_counts = scan.groupBy(spark_partition_id()).count()
    max_rows, total_rows = (
        partition_counts.agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    return max_rows > 1.5 * total_rows / cores


def evaluate_once(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    expensive_cols: Sequence[Column],
) -> DataFrame:
    """Select ``passthrough_cols`` and evaluate the aliased ``expensive_cols`` once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it. Spark
    cannot inline generator output, so the columns are passed through a single-row generator.
    """
    if not expensive_cols:
        return df.select(*passthrough_cols)
    projected = df.select(*passthrough_cols, *expensive_cols)
    passthrough_names = projected.columns[: -len(expensive_cols)]
    result_names = projected.columns[-len(expensive_cols) :]
    return projected.select(*passthrough_names, inline(array(struct(*result_names))))


def constant_structs(schema: Mapping[str, str], rows: Iterable[Sequence]) -> Column:
    """Build a constant array of structs from a small collection of rows."""
    rows_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in schema.items()
    )
    return from_json(lit(rows_json), f"array<struct<{fields_ddl}>>")


def constant_rows(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small literal DataFrame that can be read without a Python worker."""
    rows = list(rows)
    literal_df = spark.range(1, numPartitions=1).select(
        inline(constant_structs(schema, rows))
    )
    return literal_df if rows else literal_df.filter(lit(False))
