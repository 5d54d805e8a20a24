"""Salted joins for skewed data, where one key, such as a shared account, dominates a table.

Each row of a hot key gets a salt, and matching rows on the other side are replicated for every
salt. Adaptive query execution also splits skewed partitions, but not when a join input comes
directly from an aggregation (the usual case in this library) or when only the output is large.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from cineshard.operators.shaping import constant_rows, is_broadcastable
from cineshard.sources.workspace import materialize

# Config key for the target number of rows per task for a single join key.
ROWS_PER_SALT_SETTING = "spark.cineshard.skew.rowsPerLane"
_ROWS_PER_SALT = 20_000

# Limit on a task's joined row pairs for a single key, as a multiple of the rows per salt.
_PAIRS_PER_ROW = 50

# Rows sampled per full salt bucket, which estimates a key's row count to within about 10%.
_SAMPLES_PER_SALT = 100

# Up to this many hot keys are inlined in the plan as literals. Larger sets are materialized.
_FEW_KEYS_THRESHOLD = 1000

_NONDETERMINISTIC_TYPES = re.compile("double|float|array<|map<")

_LEFT, _RIGHT = "_left_lane", "_right_lane"
_SALT_COUNTS_SCHEMA = {"_key_hash": "bigint", _LEFT: "bigint", _RIGHT: "bigint"}


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too much data for a single task, if any.

    ``lanes`` has one row per hot key, holding its hash and its left and right salt counts.
    """

    lanes: DataFrame | None = None

    def counted(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add each key's left and right salt counts to ``rows``, defaulting to 1."""
        if self.lanes is None:
            return rows.withColumns({_LEFT: lit(1), _RIGHT: lit(1)})
        joined = rows.join(self.lanes, xxhash64(*keys) == col("_key_hash"), "left")
        return joined.drop("_key_hash").fillna(1, [_LEFT, _RIGHT])


def find_hot_keys(
    rows: DataFrame, *keys: str, partners: DataFrame | None = None
) -> HotKeys:
    """Estimate which ``keys`` values have too many rows, or too many join pairs with ``partners``.

    The estimate affects only how a join is executed, never its result.
    """
    spark = rows.sparkSession
    rows_per_salt = int(spark.conf.get(ROWS_PER_SALT_SETTING, str(_ROWS_PER_SALT)))
    fraction = min(_SAMPLES_PER_SALT / rows_per_salt, 1.0)

    def sample_key_hashes(df: DataFrame, is_left: bool) -> DataFrame:
        sample = df.select(*keys).sample(fraction, seed=0)
        return sample.select(
            xxhash64(*keys).alias("_key_hash"), lit(is_left).alias("is_left")
        )

    def compute_salt_count(row_count: Column, other_count: Column) -> Column:
        max_pairs = rows_per_salt * _PAIRS_PER_ROW
        max_rows = greatest(
            lit(max_pairs**0.5), max_pairs / greatest(other_count, lit(1))
        )
        return greatest(ceil(row_count / least(max_rows, lit(rows_per_salt))), lit(1))

    sampled_keys = sample_key_hashes(rows, True)
    if partners is not None:
        sampled_keys = sampled_keys.union(sample_key_hashes(partners, False))
    left_count, right_count = (
        count_if(col("is_left") == is_left) / fraction for is_left in (True, False)
    )
    salt_counts = (
        sampled_keys.groupBy("_key_hash")
        .agg(
            compute_salt_count(left_count, right_count).alias(_LEFT),
            compute_salt_count(right_count, left_count).alias(_RIGHT),
        )
        .filter(greatest(_LEFT, _RIGHT) > 1)
    )
    # Sorting makes take() run one job instead of successive jobs over more and more partitions.
    collected = salt_counts.orderBy("_key_hash").take(_FEW_KEYS_THRESHOLD + 1)
    if len(collected) > _FEW_KEYS_THRESHOLD:
        return HotKeys(materialize(salt_counts))
    return HotKeys(
        broadcast(constant_rows(spark, _SALT_COUNTS_SCHEMA, collected))
        if collected
        else None
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_in: DataFrame | HotKeys | None = None,
    hot_in_right: DataFrame | None = None,
) -> DataFrame:
    """Return ``left.join(right, on, how)``, salting the hot keys of ``left`` to reduce skew.

    If ``right`` fits within the broadcast threshold, it is broadcast to avoid shuffling ``left``.
    Otherwise, a shuffle join with salted hot keys is used.

    ``how`` must be inner, left, left_semi or left_anti. Detecting hot keys takes an extra scan of
    ``left``. If that is expensive, pass ``hot_in`` a cheaper DataFrame with the same keys, or
    precomputed :class:`HotKeys`. For a many-to-many inner join, also pass a DataFrame with the
    right side's keys as ``hot_in_right``. The join is then salted by its output size, however small
    its inputs are.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be spread")
    if hot_in_right is not None and how != "inner":
        raise ValueError("only an inner join can spread its right side")
    can_broadcast = is_broadcastable(right)
    if can_broadcast and hot_in_right is None:
        return left.join(broadcast(right), keys, how)
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(f"{keys} must have the same types on both sides to hash alike")

    hot_keys = left if hot_in is None else hot_in
    if not isinstance(hot_keys, HotKeys):
        hot_keys = find_hot_keys(hot_keys, *keys, partners=hot_in_right)
    if hot_keys.lanes is None:
        return left.join(broadcast(right) if can_broadcast else right, keys, how)
    left = hot_keys.counted(left, keys)
    right = hot_keys.counted(right, keys)
    salted_keys = [*keys, _LEFT, _RIGHT]
    if hot_in_right is None:
        left = _with_hash_salt(left, _LEFT)
        right = _explode_salts(right, _LEFT)
    else:
        # An explicit partition count stops AQE from coalescing partitions whose input is small.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left = _explode_salts(_with_round_robin_salt(left, _LEFT), _RIGHT).repartition(
            num_partitions, *salted_keys
        )
        right = _explode_salts(
            _with_round_robin_salt(right, _RIGHT), _LEFT
        ).repartition(num_partitions, *salted_keys)
    return left.join(right, salted_keys, how).drop(_LEFT, _RIGHT)


def salt_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both inputs salted, and their grouping columns, for work linear in the group size.

    Each left row shares exactly one group with each right row that has the same key. Detecting hot
    keys takes an extra scan of both inputs.
    """
    left_hot_keys, right_hot_keys = (find_hot_keys(df, *keys) for df in (left, right))

    def with_salt_counts(rows: DataFrame) -> DataFrame:
        for hot_keys, salt_col in (
            (left_hot_keys, "_down"),
            (right_hot_keys, "_across"),
        ):
            rows = (
                hot_keys.counted(rows, keys)
                .drop(_RIGHT)
                .withColumnRenamed(_LEFT, salt_col)
            )
        return rows

    return (
        _explode_salts(_with_hash_salt(with_salt_counts(left), "_down"), "_across"),
        _explode_salts(_with_hash_salt(with_salt_counts(right), "_across"), "_down"),
        [*keys, "_down", "_across"],
    )


@contextmanager
def repeated_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins ``rows`` to a lookup table with one row per ``key``.

    The lookup has no more rows than ``rows``, so it is broadcast if ``rows`` is broadcastable.
    Otherwise, ``rows`` is partitioned, sorted and cached once, and each join shuffles only the
    lookup.
    """
    if is_broadcastable(rows):
        yield lambda lookup: rows.join(broadcast(lookup), key)
        return
    hot_keys = find_hot_keys(rows, key)
    salted_keys = [key, _LEFT]
    salted = _with_hash_salt(hot_keys.counted(rows, [key]), _LEFT).drop(_RIGHT)
    cached = (
        salted.repartition(*salted_keys).sortWithinPartitions(*salted_keys).persist()
    )

    def join(lookup: DataFrame) -> DataFrame:
        replicated = _explode_salts(hot_keys.counted(lookup, [key]), _LEFT)
        return cached.join(replicated, salted_keys).drop(_LEFT, _RIGHT)

    try:
        yield join
    finally:
        cached.unpersist()


def _with_hash_salt(rows: DataFrame, salt_col: str) -> DataFrame:
    """Replace the salt count in ``salt_col`` with a salt hashed from the row and its partition ID.

    Unlike a random salt, this is deterministic across task retries. Floating-point and collection
    columns are excluded from the hash because sums and collected lists may differ on a retry.
    """
    deterministic_cols = (
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not _NONDETERMINISTIC_TYPES.search(dtype)
    )
    return rows.withColumn(
        salt_col, pmod(xxhash64(*deterministic_cols, spark_partition_id()), salt_col)
    )


def _with_round_robin_salt(rows: DataFrame, salt_col: str) -> DataFrame:
    """Assign salts round-robin to distribute even duplicate rows within a partition.

    Sorting first keeps the assignment deterministic across task retries.
    """
    row_index = monotonically_increasing_id() + spark_partition_id()
    sorted_df = rows.withColumn("_order", xxhash64("*")).sortWithinPartitions("_order")
    return sorted_df.withColumn(salt_col, row_index % col(salt_col)).drop("_order")


def _explode_salts(rows: DataFrame, salt_col: str) -> DataFrame:
    return rows.withColumn(
        salt_col, explode(sequence(lit(0).cast("bigint"), col(salt_col) - 1))
    )
