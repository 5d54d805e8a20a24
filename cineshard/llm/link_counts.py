"""Count exact similarity links within near-duplicate candidate neighbourhoods without listing pairs.

Jaccard distance is a metric, so all sets within half the maximum distance of a centre are linked to
each other. Links in this *core* of a large neighbourhood are counted arithmetically. Sets with too
many unique shingles to reach the threshold are pruned, as when texts share only a long passage. The
remaining sets are compared with their neighbourhood by matrix multiplication in bounded-size tiles.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from cineshard.llm.arrays import run_bounds, prefix_sums, segment_sums
from cineshard.llm.batches import Batches, chunk_by_group, to_list_array
from cineshard.llm.shingles import ShingleSets
from cineshard.operators.components import min_node_per_component
from cineshard.operators.skew import salted_join
from cineshard.sources.workspace import materialize

# Minimum size assumed for a text, which also bounds the number of texts per tile.
_MIN_BYTES = 2048


def count_links(
    members: DataFrame, threshold: float, width: int, tile_bytes: int
) -> DataFrame:
    """Return rows with a ``set``, a partial count of its ``links``, and a connected ``root``.

    ``members`` is a materialized table with the ``neighbourhood`` and ``text`` of each ``set``, and
    the number of ``copies`` a link to it represents. Each side of a tile is about ``tile_bytes``.
    """
    # Cap each text at one block so that a few very long texts do not create many empty tiles.
    load = least(greatest(length("text"), lit(_MIN_BYTES)) / tile_bytes, lit(1.0))
    num_blocks = ceil(F.sum(load)).alias("blocks")
    large_groups = materialize(
        members.groupBy("neighbourhood").agg(num_blocks).filter("blocks > 1")
    )
    small_members = salted_join(members, large_groups, "neighbourhood", "left_anti")
    role_flags = ("true AS left", "true AS right", "false AS core")
    tiled = small_members.selectExpr(
        "neighbourhood AS tile", "set", "copies", "text", *role_flags
    )
    if large_groups.isEmpty():
        return _compare_tiles(tiled, threshold, width)

    large_members = salted_join(members, large_groups, "neighbourhood").withColumn(
        "block", _block_id("blocks")
    )
    marked = materialize(_mark_core_sets(large_members, (1 + threshold) / 2, width))
    large_members = materialize(_drop_isolated_sets(marked, threshold))
    is_core = col("core")
    totals = large_members.groupBy("neighbourhood").agg(
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("set"))).alias("root"),
        ceil(F.sum(when(~is_core, load))).alias("outer_blocks"),
    )
    large_members = salted_join(large_members, totals, "neighbourhood")
    core_links = large_members.filter(is_core).selectExpr(
        "set", "core_copies - copies AS links", "root"
    )
    tiled = tiled.unionByName(_assign_tiles(large_members.filter("outer_blocks > 0")))
    return _compare_tiles(tiled, threshold, width).unionByName(core_links)


def _block_id(num_blocks_column: str) -> Column:
    return pmod(xxhash64("set"), num_blocks_column)


def _mark_core_sets(members: DataFrame, core_threshold: float, width: int) -> DataFrame:
    """Add each set's ``core`` flag, ``size``, and shingles not in the centre (``off_centre``).

    The choice of centre affects only performance; the counts are correct for any centre.
    """

    def find_centre(block: pa.Table) -> pa.Table:
        centre = (
            ShingleSets.of(block["text"].combine_chunks(), width).consensus().tobytes()
        )
        return block.select(["neighbourhood", "blocks"])[:1].append_column(
            "centre", [[centre]]
        )

    def mark_block(block: pa.Table, centre: pa.Table) -> pa.Table:
        centre_shingles = np.frombuffer(
            b"".join(centre["centre"].to_pylist()), np.uint64
        )
        sets = ShingleSets.of(block["text"].combine_chunks(), width)
        off_centre = ~np.isin(sets.hashes, centre_shingles)
        num_extra = segment_sums(off_centre, sets.bounds)
        columns = {
            "core": (sets.sizes() - num_extra) / (len(centre_shingles) + num_extra)
            > core_threshold,
            "size": sets.sizes(),
            "off_centre": to_list_array(
                sets.hashes[off_centre].view(np.int64), prefix_sums(num_extra)
            ),
        }
        return pa.table(dict(zip(block.column_names, block.columns)) | columns)

    centres = (
        members.filter("block = 0")
        .groupBy("neighbourhood")
        .applyInArrow(find_centre, "neighbourhood bigint, blocks bigint, centre binary")
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    )
    keys = ("neighbourhood", "block")
    cogrouped = members.groupBy(*keys).cogroup(centres.groupBy(*keys))
    added_fields = "core boolean, size bigint, off_centre array<bigint>"
    return cogrouped.applyInArrow(
        mark_block, f"{members.schema.toDDL()}, {added_fields}"
    )


def _drop_isolated_sets(marked: DataFrame, threshold: float) -> DataFrame:
    """Drop sets that share too few shingles with their neighbourhood to reach ``threshold``."""
    shingle_counts = (
        marked.select("neighbourhood", "set", explode("off_centre").alias("shingle"))
        .groupBy("neighbourhood", "shingle")
        .agg(count("*").alias("sets"), F.min("set").alias("set"))
    )
    unique_counts = (
        shingle_counts.filter("sets = 1")
        .groupBy("set")
        .agg(count("*").alias("private"))
    )
    max_similarity = (col("size") - zeroifnull("private")) / col("size")
    candidates = marked.join(unique_counts, "set", "left").filter(
        max_similarity >= threshold
    )
    return candidates.drop("size", "off_centre", "private")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign sets to tiles. Tile (i, j) pairs block i of non-core sets with block j of all sets."""
    row = _block_id("outer_blocks")
    column = col("block")
    num_columns = col("blocks")
    column_cells = sequence(column, col("outer_blocks") * num_columns - 1, num_columns)
    row_cells = sequence(row * num_columns, row * num_columns + num_columns - 1)
    cells = when(col("core"), column_cells).otherwise(
        array_union(column_cells, row_cells)
    )
    return members.withColumn("cell", explode(cells)).select(
        xxhash64("neighbourhood", "cell").alias("tile"),
        "set",
        "copies",
        "text",
        (~col("core") & (floor(col("cell") / num_columns) == row)).alias("left"),
        (col("cell") % num_columns == column).alias("right"),
        "core",
    )


def _compare_tiles(tiled: DataFrame, threshold: float, width: int) -> DataFrame:
    partitioned = tiled.repartition("tile").sortWithinPartitions("tile")
    schema = "set bigint, links bigint, root bigint"
    return partitioned.mapInArrow(
        partial(_count_links_in_tiles, threshold, width), schema
    )


def _count_links_in_tiles(threshold: float, width: int, batches: Batches) -> Batches:
    """Count links per tile for left-side sets and for core sets, which are never on the left."""
    for chunk in chunk_by_group(batches, "tile", "text"):
        hashes, bounds = ShingleSets.of(chunk["text"], width)
        ids, copies, is_left, is_right, is_core = (
            chunk[name].to_numpy(zero_copy_only=False)
            for name in ("set", "copies", "left", "right", "core")
        )
        links = np.zeros(len(chunk), np.int64)
        roots = ids.copy()
        for start, end in pairwise(run_bounds(chunk["tile"].to_numpy())):
            tile_bounds = bounds[start : end + 1]
            sets = ShingleSets(
                hashes[tile_bounds[0] : tile_bounds[-1]], tile_bounds - tile_bounds[0]
            )
            left = np.flatnonzero(is_left[start:end])
            right = np.flatnonzero(is_right[start:end])
            adjacency = (sets.similarities(left, right) >= threshold) & (
                left[:, None] != right
            )
            links[start + left] += adjacency @ copies[start + right]
            links[start + right] += (copies[start + left] @ adjacency) * is_core[
                start + right
            ]
            rows, columns = np.nonzero(adjacency)
            root_indices = min_node_per_component(
                left[rows], right[columns], end - start
            )
            roots[start:end] = ids[start + root_indices]
        result = pa.record_batch({"set": ids, "links": links, "root": roots})
        yield result.filter((links > 0) | (roots != ids))
