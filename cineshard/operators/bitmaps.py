"""Per-tile bitmap matching for :mod:`cineshard.operators.matching`, with 64 postings per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json as arrow_json

from cineshard.session import register_pickle_by_value

# Postings to index per block, and bitmap words to process per batch so they fit in the CPU cache.
_POSTINGS_PER_BLOCK = 16_384
_WORKING_WORDS = 1 << 15

_EMPTY_MASK = np.uint64(0)
_ITEMS_TYPE = pa.list_(pa.string())
_TERMS_SCHEMA = pa.schema(
    {"level": pa.int64(), "own": _ITEMS_TYPE, "later": pa.list_(_ITEMS_TYPE)}
)

register_pickle_by_value(__name__)


def count_tile(probes: pa.Table, postings: pa.Table) -> pa.Table:
    """Return ``search`` and the weighted ``matches`` count for each probe with a match in the tile."""
    counts = np.zeros(len(probes), np.int64)
    if len(probes) and len(postings):
        probes = _decode_terms(probes)
        postings = _decode_terms(postings.sort_by([("weight", "descending")]))
        for start in range(0, len(postings), _POSTINGS_PER_BLOCK):
            counts += _count_block_matches(
                probes, postings.slice(start, _POSTINGS_PER_BLOCK)
            )
    return pa.table({"search": probes["search"], "matches": counts}).filter(counts > 0)


def _decode_terms(table: pa.Table) -> pa.Table:
    """Parse the JSON ``terms`` column and append its fields as columns."""
    json_lines = "\n".join(table["terms"].to_numpy()).encode()
    terms = arrow_json.read_json(
        pa.BufferReader(json_lines),
        arrow_json.ReadOptions(use_threads=False, block_size=len(json_lines)),
        arrow_json.ParseOptions(
            explicit_schema=_TERMS_SCHEMA, unexpected_field_behavior="ignore"
        ),
    )
    return pa.table(
        table.columns + terms.columns, table.column_names + terms.column_names
    )


def _count_block_matches(probes: pa.Table, postings: pa.Table) -> np.ndarray:
    required_indexes = [_OverlapIndex(probes["anchor"], postings["anchor"])]
    for field in range(len(probes["later"][0])):
        probe_items = pc.list_element(probes["later"], field)
        if len(pc.list_flatten(probe_items)):
            required_indexes.append(
                _OverlapIndex(probe_items, pc.list_element(postings["later"], field))
            )
    # A per-item probe skips postings with any of its smaller items, to avoid double counting.
    # A whole-list probe (negative position) matches postings with any of its items.
    own_index = _OverlapIndex(probes["own"], postings["own"])
    item_positions = probes["at"].to_numpy()
    prefix_lengths = np.where(item_positions < 0, own_index.sizes, item_positions)
    invert_masks = np.where(item_positions < 0, _EMPTY_MASK, ~_EMPTY_MASK)[:, None]
    levels, level_indices = np.unique(probes["level"].to_numpy(), return_inverse=True)
    level_bitmaps = _pack_bitmaps(postings["level"].to_numpy() >= levels[:, None])

    # Weights above 1 are summed by bit slice. Those postings sort first, so they span few words.
    excess_weights = postings["weight"].to_numpy() - 1
    bit_values = 1 << np.arange(int(excess_weights.max()).bit_length())
    bit_slices = [
        np.trim_zeros(words, "b")
        for words in _pack_bitmaps(excess_weights & bit_values[:, None] != 0)
    ]

    counts = np.zeros(len(probes), np.int64)
    batch_size = _WORKING_WORDS // level_bitmaps.shape[1]
    for probe_indices in np.split(
        np.arange(len(probes)), range(batch_size, len(probes), batch_size)
    ):
        matches = (
            own_index.among_first(probe_indices, prefix_lengths[probe_indices])
            ^ invert_masks[probe_indices]
        )
        matches &= level_bitmaps[level_indices[probe_indices]]
        for field in required_indexes:
            matches &= field.satisfying(probe_indices)
        counts[probe_indices] = _popcount(matches)
        for bit_value, words in zip(bit_values, bit_slices, strict=True):
            counts[probe_indices] += bit_value * _popcount(
                matches[:, : len(words)] & words
            )
    return counts


class _OverlapIndex:
    """Bitmap index on one column, for finding the postings that share an item with each probe."""

    def __init__(self, probe_column: pa.ChunkedArray, posting_column: pa.ChunkedArray):
        probe_items, self.sizes = _flatten_items(probe_column)
        posting_items, posting_sizes = _flatten_items(posting_column)
        # Items found on only one side map to a trailing sentinel code, whose bitmap stays empty.
        common_items = pc.unique(
            probe_items.filter(pc.is_in(probe_items, posting_items))
        )
        self._codes, posting_codes = (
            pc.index_in(items, common_items).fill_null(len(common_items)).to_numpy()
            for items in (probe_items, posting_items)
        )
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._holders = np.zeros(
            (len(common_items) + 1, -(-len(posting_column) // 64)), np.uint64
        )
        word_indices, bit_offsets = np.divmod(
            np.repeat(np.arange(len(posting_column)), posting_sizes), 64
        )
        np.bitwise_or.at(
            self._holders,
            (posting_codes, word_indices),
            np.uint64(1) << bit_offsets.astype(np.uint64),
        )
        self._holders[-1] = 0

    def among_first(self, probes: np.ndarray, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return a bitmap per probe of postings with any of its first ``prefix_lengths`` items."""
        overlaps = np.zeros((len(probes), self._holders.shape[1]), np.uint64)
        for position in range(prefix_lengths.max()):
            in_prefix = prefix_lengths > position
            item_bitmaps = self._holders[
                self._codes[self._starts[probes[in_prefix]] + position]
            ]
            overlaps[in_prefix] = (
                (overlaps[in_prefix] | item_bitmaps) if position else item_bitmaps
            )
        return overlaps

    def satisfying(self, probes: np.ndarray) -> np.ndarray:
        """Return a bitmap per probe of postings with any of its items; an empty probe matches all."""
        overlaps = self.among_first(probes, self.sizes[probes])
        overlaps[self.sizes[probes] == 0] = ~_EMPTY_MASK
        return overlaps


def _flatten_items(column: pa.ChunkedArray) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return the flattened items of a list or scalar column, and the item count per row."""
    if not pa.types.is_nested(column.type):
        return column, np.ones(len(column), np.int64)
    return pc.list_flatten(column), pc.list_value_length(column).to_numpy()


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags, one flag per posting, into a bitmap of 64-bit words."""
    padded = np.pad(flags, [(0, 0), (0, -flags.shape[1] % 64)])
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
