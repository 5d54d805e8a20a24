"""Size-balanced sharding based on a fixed set of virtual slots.

A document's slot is determined by its hash and never changes. A small, versioned map assigns each
slot to a shard. Rebalancing updates that map, so only documents in reassigned slots have to move.

Rows with the same id and text have the same hash, so they are distributed round-robin across the
slots, starting at the hashed slot.
"""

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    explode,
    expr,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from cineshard.llm.corpus import doc_id, split_by_bloom_filter, text_bytes
from cineshard.operators.shaping import constant_rows
from cineshard.operators.totals import deduplicate_with_counts
from cineshard.sources.filesystem import FileSystem
from cineshard.sources.output import OutputFolder
from cineshard.sources.workspace import materialize

SLOTS = 4096

# The slot map and per-slot loads are collected and broadcast, so their size must be bounded.
MAX_SLOTS = 1 << 16

_MAP_SCHEMA = {"virtual_slot": "int", "shard": "int", "shards": "int"}


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot assignment. ``shards`` is the shard count, ``owners`` each slot's shard."""

    version: int
    shards: int
    owners: tuple[int, ...]

    @classmethod
    def unassigned(cls, slots: int = SLOTS) -> "SlotMap":
        if not 1 <= slots <= MAX_SLOTS:
            raise ValueError(f"slots must be between 1 and {MAX_SLOTS}")
        return cls(0, 0, (-1,) * slots)

    def rebalanced(
        self, slot_bytes: np.ndarray, num_shards: int, tolerance: float = 0.01
    ) -> "SlotMap":
        """Return the rebalanced map as the next version, or ``self`` if nothing changes.

        Unassigned slots go to the least loaded shard, largest slot first. Slots then move one at a
        time to the least loaded shard, until shard sizes differ by at most ``tolerance`` times
        their mean or no move improves the balance. Ties go to the lower index.
        """
        if not 1 <= num_shards <= len(self.owners):
            raise ValueError(
                f"shards must be between 1 and the {len(self.owners)} slots"
            )
        # Give empty slots a small weight so that they are also spread evenly for future documents.
        weights = slot_bytes + 1 / len(slot_bytes)
        owners = np.array(self.owners)
        owners[owners >= num_shards] = -1
        _assign_unowned_slots(owners, weights, num_shards)
        _rebalance_shards(
            owners, weights, num_shards, tolerance * weights.sum() / num_shards
        )
        updated = SlotMap(self.version + 1, num_shards, tuple(owners.tolist()))
        return (
            self
            if (updated.shards, updated.owners) == (self.shards, self.owners)
            else updated
        )

    def rows(self, spark: SparkSession) -> DataFrame:
        entries = ((slot, shard, self.shards) for slot, shard in enumerate(self.owners))
        return constant_rows(spark, _MAP_SCHEMA, entries)


def _assign_unowned_slots(
    owners: np.ndarray, weights: np.ndarray, num_shards: int
) -> None:
    loads = np.bincount(owners[owners >= 0], weights[owners >= 0], num_shards)
    load_heap = sorted(zip(loads.tolist(), range(num_shards)))
    for slot in sorted(np.flatnonzero(owners < 0), key=lambda slot: -weights[slot]):
        load, shard = load_heap[0]
        owners[slot] = shard
        heapq.heapreplace(load_heap, (load + weights[slot], shard))


def _rebalance_shards(
    owners: np.ndarray, weights: np.ndarray, num_shards: int, max_gap: float
) -> None:
    while True:
        loads = np.bincount(owners, weights, num_shards)
        gaps = loads[owners] - loads.min()
        # Moving a slot reduces the sum of squared loads by twice its gain.
        gains = np.where(gaps > max_gap, weights * (gaps - weights), 0)
        if gains.max() < 1:
            return
        owners[gains.argmax()] = loads.argmin()


class SlotMapStore:
    """Stores every version of a slot map in a folder. Each version is written atomically."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._folder = OutputFolder.given_or_new(spark, folder, "slot-map")

    def versions(self) -> list[int]:
        names = FileSystem(self._folder.spark, self._folder.root).children(
            self._folder.root
        )
        return sorted(
            int(name.split("=")[1]) for name in names if name.startswith("version=")
        )

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, or the latest by default."""
        version = max(self.versions(), default=None) if version is None else version
        rows = sorted(self._folder.read(f"version={version}", _MAP_SCHEMA).collect())
        if not rows:
            raise FileNotFoundError(f"{self._folder.root} holds no such slot map")
        return SlotMap(version, rows[0].shards, tuple(row.shard for row in rows))

    def save(self, slot_map: SlotMap) -> None:
        name = f"version={slot_map.version}"
        self._folder.refuse_existing([name])
        self._folder.save(name, slot_map.rows(self._folder.spark))


def assign_shards(
    documents: DataFrame, num_shards: int, store: SlotMapStore, slots: int = SLOTS
) -> DataFrame:
    """Rebalance the slot map in ``store`` for ``documents`` and return their shard assignments.

    An empty store is initialized with a map of size ``slots``; otherwise the latest map is updated.
    The result has ``doc_id``, ``size`` (UTF-8 bytes plus one for a separator), ``text_crc32``,
    ``virtual_slot``, ``shard``, ``position`` (contiguous from 0 per shard) and ``map_version``.

    A null text has size 1. Null ids are assigned like any other. Rows with the same id and text are
    spread evenly across the slots, each with its own position. Other columns are ignored. Empty
    input produces no rows but still creates a map.
    """
    spark = documents.sparkSession
    current_map = store.load() if store.versions() else SlotMap.unassigned(slots)
    slots = len(current_map.owners)
    records = materialize(_count_records_per_slot(documents, slots))

    slot_bytes, slot_rows = np.zeros((2, slots), np.int64)
    loads = records.groupBy("virtual_slot").agg(
        expr("sum(size * copies)"), F.sum("copies")
    )
    for slot, total_bytes, row_count in loads.collect():
        slot_bytes[slot], slot_rows[slot] = total_bytes, row_count
    balanced_map = current_map.rebalanced(slot_bytes, num_shards)
    if balanced_map is not current_map:
        store.save(balanced_map)

    shard_rows, layout = [0] * num_shards, []
    for slot, shard in enumerate(balanced_map.owners):
        layout.append((slot, shard, shard_rows[shard]))
        shard_rows[shard] += int(slot_rows[slot])
    slot_offsets = constant_rows(
        spark, {"virtual_slot": "int", "shard": "int", "first": "long"}, layout
    )
    slot_window = Window.partitionBy("virtual_slot").orderBy(
        "doc_id", "text_crc32", "size"
    )
    assigned = records.join(broadcast(slot_offsets), "virtual_slot")
    return assigned.withColumn(
        "first", col("first") + _count_preceding_copies(slot_window)
    ).select(
        *records.drop("copies").columns,
        "shard",
        expr("explode(sequence(first, first + copies - 1))").alias("position"),
        lit(balanced_map.version).alias("map_version"),
    )


def write_shards(documents: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write each row as a ``document`` struct to ``folder/shard=N``.

    Shard assignments match ``assign_shards``. Only possible duplicates by id and text are shuffled.
    """
    rows = _add_copy_index(
        documents.select(_record_key(), struct("*").alias("document"))
    )
    rows = rows.select(_virtual_slot(len(slot_map.owners)), "document")
    owners = slot_map.rows(documents.sparkSession).drop("shards")
    rows.join(broadcast(owners), "virtual_slot").write.partitionBy("shard").parquet(
        folder
    )


def _record_key() -> Column:
    size = (length(text_bytes()).cast("bigint") + 1).alias("size")
    return struct(doc_id(), size, crc32(text_bytes()).alias("text_crc32")).alias(
        "record"
    )


def _virtual_slot(slots: int) -> Column:
    """Return the slot for a ``copy`` of a ``record``. Hashes id and text to avoid skew on either."""
    base_slot = pmod(xxhash64("record.doc_id", "record.text_crc32"), lit(slots))
    return ((base_slot + col("copy")) % slots).cast("int").alias("virtual_slot")


def _count_records_per_slot(documents: DataFrame, slots: int) -> DataFrame:
    """Return one row per distinct record and slot, with the number of ``copies`` in that slot."""
    copy_indices = sequence(lit(0), least("copies", lit(slots)) - 1)
    exploded = deduplicate_with_counts(documents.select(_record_key())).withColumn(
        "copy", explode(copy_indices)
    )
    copies_in_slot = expr(f"(copies - copy - 1) DIV {slots} + 1").alias("copies")
    return exploded.select("record.*", _virtual_slot(slots), copies_in_slot)


def _add_copy_index(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index per ``record``, numbering by input partition to avoid skew."""
    duplicates = materialize(
        deduplicate_with_counts(df.select("record")).filter("copies > 1")
    )
    candidates, unique_rows = split_by_bloom_filter(df, duplicates, "record")
    candidates = materialize(candidates.withColumn("part", spark_partition_id()))
    keys = ["record", "part"]
    offset = _count_preceding_copies(Window.partitionBy("record").orderBy("part"))
    partition_offsets = deduplicate_with_counts(candidates.select(keys)).withColumn(
        "first", offset
    )
    copy_index = (
        col("first") + row_number().over(Window.partitionBy(keys).orderBy("part")) - 1
    )
    indexed = candidates.join(partition_offsets, keys).select(
        *df.columns, copy_index.alias("copy")
    )
    return indexed.unionByName(unique_rows.withColumn("copy", lit(0)))


def _count_preceding_copies(window: Window) -> Column:
    return F.sum("copies").over(window) - col("copies")
