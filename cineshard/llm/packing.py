"""Best-fit decreasing packing of documents into training sequences, under conflict constraints.

No bin holds two documents from the same source or duplicate cluster. Documents are hash-partitioned
into pools of a few thousand, which spreads a hot source or cluster evenly, and the pools are
packed independently.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cineshard.llm.corpus import doc_id, text_bytes, with_offsets
from cineshard.llm.exact_dedup import content_hash
from cineshard.llm.token_counts import build_lookup, token_count
from cineshard.operators.shaping import repartition_for_parallelism
from cineshard.sources.workspace import frees_scratch, materialize

_PIECE_COLUMNS = ("doc_id", "source", "cluster", "piece", "token_start", "n_tokens")


def pack_best_fit(
    sizes: Sequence[int], sources: Sequence[int], clusters: Sequence[int], capacity: int
) -> list[tuple[int, int]]:
    """Pack items in the given order and return the (bin, offset) of each.

    ``sources`` and ``clusters`` are bitmaps, and each bin tracks the union of its items' bitmaps.
    Open bins are sorted by remaining capacity. An item goes to the first bin that has enough space
    and shares no bit with it. Ties go to the oldest bin.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    placements, num_bins = [], 0
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, bin_sources, bin_clusters = open_bins[index]
            if not (bin_sources & source or bin_clusters & cluster):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = num_bins
            bin_sources = 0
            bin_clusters = 0
            num_bins += 1
        placements.append((bin_id, capacity - remaining))
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    bin_sources | source,
                    bin_clusters | cluster,
                ),
            )
    return placements


@frees_scratch
def pack_items(items: DataFrame, capacity: int, pool_size: int = 4096) -> DataFrame:
    """Pack ``items`` (``doc_id``, ``n_tokens``, ``source``, ``cluster``) into bins of ``capacity``.

    Only items longer than a bin are split, into full bins and a remainder. The result has one row
    per ``piece``, with its ``token_start`` in the item, ``n_tokens``, ``bin_id`` (contiguous from
    0) and ``bin_offset``. Larger pools waste slightly less space but take longer to pack.

    A null source or cluster never conflicts. An item with a null, zero or negative length becomes
    one empty piece. Ties go to the smaller id. Ids may be null, and duplicate rows are packed once
    per occurrence. Other columns are ignored. Empty input produces an empty result.
    """
    if capacity < 1 or pool_size < 1:
        raise ValueError("capacity and pool_size must be positive")
    length = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("length")
    labels = (col(name).cast("string").alias(name) for name in ("source", "cluster"))
    last_piece = greatest(F.ceil(col("length") / capacity) - 1, lit(0))
    pieces = materialize(
        items.select(doc_id(), *labels, length)
        .withColumn("piece", explode(sequence(lit(0), last_piece)))
        .withColumn("token_start", col("piece") * capacity)
        .withColumn(
            "n_tokens", least(col("length") - col("token_start"), lit(capacity))
        )
        .select(*_PIECE_COLUMNS)
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("n_tokens", "descending"),
                *((name, "ascending") for name in _PIECE_COLUMNS),
            ]
        )
        sources, clusters = (
            _encode_label_bitmaps(pool[name]) for name in ("source", "cluster")
        )
        bins, offsets = _choose_best_packing(
            pool["n_tokens"].to_pylist(), sources, clusters, capacity
        ).T
        return pool.append_column("bin", [bins]).append_column("bin_offset", [offsets])

    pooled = _assign_pools(pieces, pool_size)
    schema = f"{pooled.schema.toDDL()}, bin bigint, bin_offset bigint"
    packed = materialize(pooled.groupBy("pool").applyInArrow(pack_pool, schema))
    bin_counts = packed.groupBy("pool").agg((F.max("bin") + 1).alias("bins"))
    bin_id = (col("offset") + col("bin")).alias("bin_id")
    with_pool_offsets = packed.join(with_offsets(bin_counts, "pool", "bins"), "pool")
    return with_pool_offsets.select(*_PIECE_COLUMNS, bin_id, "bin_offset")


def pack_documents(
    documents: DataFrame,
    capacity: int = 2048,
    *,
    cluster_column: str | None = None,
    lookup: Broadcast | None = None,
) -> DataFrame:
    """Pack documents that have a ``source`` column, counting one extra end token per document.

    ``cluster_column`` identifies the duplicate clusters. By default, identical texts form a
    cluster, with null treated as empty. See ``pack_items`` for the output and edge cases.
    """
    cluster = (
        col(cluster_column) if cluster_column else F.hex(content_hash(text_bytes()))
    )
    n_tokens = (token_count(lookup or build_lookup(documents)) + 1).alias("n_tokens")
    items = repartition_for_parallelism(documents).select(
        doc_id(), n_tokens, "source", cluster.alias("cluster")
    )
    return pack_items(items, capacity)


def _choose_best_packing(
    sizes: list[int], sources: list[int], clusters: list[int], capacity: int
) -> np.ndarray:
    """Run ``pack_best_fit`` with two item orders and return the packing with fewer bins.

    One is the input order; the other puts the most frequent source first. Each item of that source
    needs a separate bin. If packed last, its small items would find every bin full or conflicting
    and open new bins that stay nearly empty.
    """
    source_counts = Counter(
        source for source, size in zip(sources, sizes) if source and size < capacity
    )
    top_source = max(source_counts, key=source_counts.get, default=None)
    input_order = range(len(sizes))
    packings = []
    for order in (
        input_order,
        sorted(input_order, key=lambda i: sources[i] != top_source),
    ):
        columns = ([column[i] for i in order] for column in (sizes, sources, clusters))
        packings.append(np.array(pack_best_fit(*columns, capacity))[np.argsort(order)])
    return min(packings, key=lambda placements: placements[:, 0].max())


def _assign_pools(pieces: DataFrame, pool_size: int) -> DataFrame:
    """Assign each piece a ``pool`` by hash, distributing duplicate rows round-robin."""
    num_pools = max(1, ceil(pieces.count() / pool_size))
    first_copy = col("first_copy")
    copies = col("count")
    return (
        pieces.groupBy(*_PIECE_COLUMNS)
        .count()
        .withColumn("first_copy", explode(sequence(lit(0), copies - 1, lit(pool_size))))
        .withColumn(
            "copy",
            explode(sequence(first_copy, least(first_copy + pool_size, copies) - 1)),
        )
        .withColumn(
            "pool",
            (pmod(xxhash64(*_PIECE_COLUMNS), lit(num_pools)) + col("copy")) % num_pools,
        )
        .select(*_PIECE_COLUMNS, "pool")
    )


def _encode_label_bitmaps(labels: pa.ChunkedArray) -> list[int]:
    """Return a bitmap per item, with one bit per shared label. Unique and null labels map to 0."""
    codes = (
        labels.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    is_shared = np.bincount(codes) > 1
    is_shared[0] = False
    bitmaps = [
        1 << bit if shared else 0
        for shared, bit in zip(is_shared, np.cumsum(is_shared).tolist())
    ]
    return [bitmaps[code] for code in codes.tolist()]
