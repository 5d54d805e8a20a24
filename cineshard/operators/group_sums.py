"""Repeated sums over weighted groups that cache the groups and shuffle only packed values.

Members are numbered and stored in *blocks*, with one array of values per block. The groups are
hash-partitioned into *cells* once. In each iteration, a block sends every cell the values of that
cell's members and receives one partial sum per member. An iteration therefore shuffles two numbers
per (member, cell) pair, regardless of how many of the cell's groups the member belongs to.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from cineshard.operators.skew import salted_join
from cineshard.session import register_pickle_by_value
from cineshard.sources.workspace import materialize

# Number of network rows a task processes at a time. Does not affect the result.
CELL_ROWS = 250_000

# Chosen so that a member's offset within its block fits in a smallint.
_BLOCK_SIZE = 1 << 15

# Arrays per cell: sorted member ids, member indices ordered by group, group sizes and weights.
_PACKED_DTYPES = {"members": "<i8", "entries": "<i4", "sizes": "<i4", "weights": "i1"}

register_pickle_by_value(__name__)


def to_blocks(rows: DataFrame) -> DataFrame:
    """Pack ``rows`` into one row per ``block``, with an array for each column except ``member_id``.

    The ids must be the full output of ``monotonically_increasing_id`` for one table, so that blocks
    have no gaps.
    """
    columns = rows.drop("member_id").columns
    members = sort_array(collect_list(struct("member_id", *columns))).alias("members")
    blocks = rows.groupBy(expr(f"member_id div {_BLOCK_SIZE} AS block")).agg(members)
    return blocks.select("block", *(f"members.{name}" for name in columns))


def from_blocks(blocks: DataFrame, *columns: str) -> DataFrame:
    """Explode the given array ``columns`` into one row per ``member_id``."""
    members = blocks.select(
        "block", posexplode(arrays_zip(*columns)).alias("place", "member")
    )
    return members.selectExpr(f"block * {_BLOCK_SIZE} + place AS member_id", "member.*")


@contextmanager
def group_sums(network: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that computes each ``block``'s ``sums`` from the blocks' ``values``.

    A member's sum is the weighted sum of its groups' totals. ``network`` must be materialized, with
    the columns ``group_id``, ``member_id``, ``group_size``, ``weight`` (1 or -1) and ``origin``.
    Groups with the same origin are co-located in one cell, so they should share many members.
    """
    spark = network.sparkSession
    fits_cell = col("group_size") <= CELL_ROWS
    num_regular, num_oversized = network.select(
        count_if(fits_cell), count_if(~fits_cell)
    ).first()
    num_cells = max(
        ceil(num_regular / CELL_ROWS), spark.sparkContext.defaultParallelism
    )
    num_tasks = min(num_cells, int(spark.conf.get("spark.sql.shuffle.partitions")))
    packed = _build_cells(network.filter(fits_cell), num_cells)
    cells, routes = (
        df.repartition(num_tasks, key).sortWithinPartitions(key).persist()
        for df, key in ((packed, "cell"), (_build_routes(packed), "block"))
    )

    def compute_sums(blocks: DataFrame) -> DataFrame:
        routed = routes.join(
            blocks.repartition(num_tasks, "block").hint("merge"), "block"
        ).selectExpr(
            "block",
            "inline(transform(routes, route -> "
            "struct(route.cell AS cell, transform(route.places, at -> `values`[at]) AS part)))",
        )
        parts = sort_array(collect_list(struct("block", "part")))["part"]
        cell_values = (
            routed.repartition(num_tasks, "cell")
            .groupBy("cell")
            .agg(flatten(parts).alias("values"))
        )
        partial_sums = cells.join(cell_values.hint("merge"), "cell").mapInArrow(
            _sum_in_cells, "block bigint, places array<smallint>, sums array<double>"
        )
        if num_oversized:
            partial_sums = partial_sums.union(
                _sum_by_joins(network.filter(~fits_cell), blocks)
            )
        return partial_sums.groupBy("block").applyInArrow(
            _merge_partial_sums, "block bigint, sums array<double>"
        )

    try:
        yield compute_sums
    finally:
        cells.unpersist()
        routes.unpersist()


def _build_cells(network: DataFrame, count: int) -> DataFrame:
    """Hash-partition the groups into ``count`` cells and serialize each ``cell``'s arrays."""
    cell = pmod(xxhash64("origin"), lit(count)).alias("cell")
    partitioned = network.select(cell, "group_id", "member_id", "weight").repartition(
        count, "cell"
    )
    schema = ", ".join(["cell bigint", *(f"{name} binary" for name in _PACKED_DTYPES)])
    return materialize(partitioned.groupBy("cell").applyInArrow(_pack_cell, schema))


def _build_routes(cells: DataFrame) -> DataFrame:
    """Build the routing table: per ``block``, the offsets (``places``) that each ``cell`` needs."""
    routes = cells.select("cell", "members").mapInArrow(
        _list_routes, "block bigint, places array<smallint>, cell bigint"
    )
    return routes.groupBy("block").agg(
        collect_list(struct("cell", "places")).alias("routes")
    )


def _sum_by_joins(network: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute partial sums with salted joins, for groups that are too large for a cell."""
    member_values = salted_join(
        network, materialize(from_blocks(blocks, "values")), "member_id"
    )
    totals = materialize(
        member_values.groupBy("group_id").agg(F.sum("values").alias("total"))
    )
    return (
        salted_join(network, totals, "group_id")
        .groupBy("member_id")
        .agg(expr("array(sum(weight * total)) AS sums"))
        .selectExpr(
            f"member_id div {_BLOCK_SIZE}",
            f"array(smallint(member_id % {_BLOCK_SIZE}))",
            "sums",
        )
    )


def _pack_cell(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("group_id")
    members, entries = np.unique(rows["member_id"].to_numpy(), return_inverse=True)
    _, starts, sizes = np.unique(
        rows["group_id"].to_numpy(), return_index=True, return_counts=True
    )
    arrays = zip(
        _PACKED_DTYPES,
        (members, entries, sizes, rows["weight"].to_numpy()[starts]),
        strict=True,
    )
    packed = {
        name: [values.astype(_PACKED_DTYPES[name]).tobytes()] for name, values in arrays
    }
    return pa.table({"cell": rows["cell"][:1], **packed})


def _unpack_array(cells: pa.RecordBatch, row: int, name: str) -> np.ndarray:
    return np.frombuffer(cells[name][row].as_buffer(), _PACKED_DTYPES[name])


def _group_by_block(members: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a cell's members as (``block``, ``places``) rows, along with the list offsets."""
    blocks, positions = np.divmod(members, _BLOCK_SIZE)
    unique_blocks, starts = np.unique(blocks, return_index=True)
    list_offsets = np.append(starts, len(blocks)).astype(np.int32)
    position_lists = pa.ListArray.from_arrays(list_offsets, positions.astype(np.int16))
    return (
        pa.record_batch({"block": unique_blocks, "places": position_lists}),
        list_offsets,
    )


def _list_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, cell in enumerate(batch["cell"]):
            rows, _ = _group_by_block(_unpack_array(batch, row, "members"))
            yield rows.append_column("cell", pa.repeat(cell, len(rows)))


def _sum_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, values in enumerate(batch["values"]):
            members, entries, sizes, weights = (
                _unpack_array(batch, row, name) for name in _PACKED_DTYPES
            )
            entry_values = values.values.to_numpy()[entries]
            totals = np.bincount(np.repeat(np.arange(len(sizes)), sizes), entry_values)
            sums = np.bincount(entries, np.repeat(weights * totals, sizes))
            rows, list_offsets = _group_by_block(members)
            yield rows.append_column(
                "sums", pa.ListArray.from_arrays(list_offsets, sums)
            )


def _merge_partial_sums(rows: pa.Table) -> pa.Table:
    positions, sums = (
        rows[name].combine_chunks().flatten().to_numpy() for name in ("places", "sums")
    )
    return pa.table(
        {"block": rows["block"][:1], "sums": [np.bincount(positions, sums)]}
    )
