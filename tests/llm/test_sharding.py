import zlib
from collections import Counter

import numpy as np
import pytest

from cineshard.llm.sharding import SlotMap, SlotMapStore, assign_shards, write_shards
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    sorted_tuples,
    generate_text,
)

ROWS = [
    (n, generate_text(n, 5 + n % 90) if n % 3 else "a copy " * 30) for n in range(900)
]


def shard_bytes(assignments):
    sizes = Counter()
    for row in assignments:
        sizes[row.shard] += row.size
    return [sizes[shard] for shard in sorted(sizes)]


def test_assigns_contiguous_positions_to_edge_case_rows(spark):
    rows = edge_case_rows() + ROWS[:50]
    assignments = assign_shards(
        make_documents_df(spark, rows), 4, SlotMapStore(spark)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert sorted_tuples(row[:3] for row in assignments) == sorted_tuples(expected)
    for shard in range(4):
        positions = sorted(row.position for row in assignments if row.shard == shard)
        assert positions == list(range(len(positions)))


def test_adding_shard_updates_slot_map_with_limited_data_movement(spark, tmp_path):
    input_df = make_documents_df(spark, ROWS)
    store = SlotMapStore(spark, str(tmp_path / "map"))
    before, rerun, after = (
        assign_shards(input_df, n_shards, store).collect() for n_shards in (8, 8, 9)
    )
    assert sorted_tuples(before) == sorted_tuples(rerun)
    assert store.versions() == [1, 2]
    for sizes, n_shards in ((shard_bytes(before), 8), (shard_bytes(after), 9)):
        assert len(sizes) == n_shards and max(sizes) < 1.03 * min(sizes)
    old_shard_by_id = {row.doc_id: row.shard for row in before}
    moved_bytes = sum(
        row.size for row in after if row.shard != old_shard_by_id[row.doc_id]
    )
    assert moved_bytes < 1.2 * sum(shard_bytes(after)) / 9

    write_shards(input_df, store.load(1), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "document.doc_id", "shard"
    )
    assert dict(written_df.collect()) == old_shard_by_id


@pytest.mark.parametrize(
    "repeated", [(7, "one row again and again " * 20), (None, None)]
)
def test_balances_shards_under_duplicate_row_skew(spark, tmp_path, repeated):
    input_df = make_documents_df(spark, ROWS + [repeated] * 450).repartition(3)
    store = SlotMapStore(spark)
    assignments = assign_shards(input_df, 8, store, slots=256).collect()
    sizes = shard_bytes(assignments)
    assert len(assignments) == 1350 and max(sizes) < 1.03 * min(sizes)
    assert max(Counter(row.virtual_slot for row in assignments).values()) < 20
    for shard in range(8):
        positions = sorted(row.position for row in assignments if row.shard == shard)
        assert positions == list(range(len(positions)))

    write_shards(input_df, store.load(), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = sorted_tuples(
        (row.doc_id, row.virtual_slot, row.shard) for row in assignments
    )
    assert (
        sorted_tuples(
            written_df.select("document.doc_id", "virtual_slot", "shard").collect()
        )
        == expected
    )


def test_removing_shard_reassigns_only_its_slots():
    slot_loads = np.random.default_rng(0).integers(0, 1000, 4096)
    old_map = SlotMap.unassigned().rebalanced(slot_loads, 8)
    new_map = old_map.rebalanced(slot_loads, 7)
    assert {old for old, new in zip(old_map.owners, new_map.owners) if old != new} == {
        7
    }


def test_empty_input_produces_balanced_slot_map(spark):
    store = SlotMapStore(spark)
    assert assign_shards(make_documents_df(spark, []), 8, store).collect() == []
    assert set(Counter(store.load().owners).values()) == {512}


def test_rejects_more_shards_than_slots():
    with pytest.raises(ValueError):
        SlotMap.unassigned(4).rebalanced(np.ones(4), 5)
