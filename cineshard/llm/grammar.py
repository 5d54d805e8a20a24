"""Re-Pair grammar compression of token ids (Larsson and Moffat, 1999), with random access.

Re-Pair repeatedly replaces the most frequent pair of symbols with a new symbol. This variant
replaces all pairs in a frequency band per pass, resolving overlaps to the more frequent pair.
"""

import struct
from typing import NamedTuple

import numpy as np

from cineshard.llm.arrays import concat_ranges, run_bounds, prefix_sums

# A rule costs three symbols to store, so it needs at least four uses to save space.
_MIN_USES = 4

# Each pass lowers the frequency threshold by this factor.
_BAND = 32

# In the lowest band, stop once a pass shortens the sequence by no more than this fraction.
_MIN_GAIN = 0.01

# Magic number, bytes per stored value, first rule symbol, rule count and symbol count.
_HEADER = "<4sIQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
_MAGIC = b"RPG1"


class Grammar(NamedTuple):
    """A sequence of token ids compressed into ``symbols``.

    Symbols below ``first_rule`` are terminals (token ids). Symbol ``first_rule + r`` represents
    the symbol pair ``rules[r]``, which expands to ``lengths[r]`` token ids.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the header, then rules, lengths and symbols as unsigned little-endian ints."""
        values = np.concatenate([self.rules.ravel(), self.lengths, self.symbols])
        width = np.min_scalar_type(values.max(initial=0)).itemsize
        header = (_MAGIC, width, self.first_rule, len(self.rules), len(self.symbols))
        return struct.pack(_HEADER, *header) + values.astype(f"<u{width}").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        magic, width, first_rule, num_rules, num_symbols = struct.unpack_from(
            _HEADER, data
        )
        if magic != _MAGIC or len(data) != _HEADER_BYTES + width * (
            3 * num_rules + num_symbols
        ):
            raise ValueError("not a whole token grammar")
        values = np.frombuffer(data, f"<u{width}", offset=_HEADER_BYTES).astype(
            np.int64
        )
        pairs, lengths, sequence = np.split(values, [2 * num_rules, 3 * num_rules])
        return cls(first_rule, pairs.reshape(-1, 2), lengths, sequence)

    def decode(self) -> np.ndarray:
        """Decode all token ids, expanding each distinct symbol only once."""
        sizes = self._sizes()
        used = np.bincount(self.symbols, minlength=len(sizes)) > 0
        expansions = self._expand(np.flatnonzero(used)).astype(np.uint32)
        return expansions[
            concat_ranges(prefix_sums(sizes * used)[self.symbols], sizes[self.symbols])
        ]

    def decode_range(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)`` without expanding symbols outside the range."""
        sizes = self._sizes()
        symbols = self.symbols
        offset = 0
        while True:
            bounds = offset + prefix_sums(sizes[symbols])
            first = np.searchsorted(bounds[1:], start, "right")
            symbols = symbols[first : np.searchsorted(bounds[:-1], stop)]
            offset = bounds[first]
            if (symbols < self.first_rule).all():
                return symbols.astype(np.uint32)
            symbols = self._apply_rules(symbols)

    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        while (symbols >= self.first_rule).any():
            symbols = self._apply_rules(symbols)
        return symbols

    def _apply_rules(self, symbols: np.ndarray) -> np.ndarray:
        is_rule = symbols >= self.first_rule
        expanded = np.repeat(symbols, 1 + is_rule)
        expanded[expanded >= self.first_rule] = self.rules[
            symbols[is_rule] - self.first_rule
        ].ravel()
        return expanded


def compress(token_ids: np.ndarray) -> Grammar:
    """Compress token ids into a grammar, adding rules that save space and fit the symbol width."""
    symbols = token_ids.astype(np.uint32)
    first_rule = int(symbols.max(initial=0)) + 1
    position_bits = len(symbols).bit_length()
    symbol_bits = 16 if first_rule <= 60_000 else min(32, (64 - position_bits) // 2)
    sizes = np.ones(first_rule, np.int64)
    rules = [np.zeros((0, 2), np.uint32)]
    min_count = len(symbols)
    while len(symbols) > _MIN_USES and len(sizes) < 1 << symbol_bits:
        positions, bounds = _find_pair_occurrences(symbols, symbol_bits, position_bits)
        counts = np.diff(bounds)
        min_count = max(min(min_count, counts.max()) // _BAND, _MIN_USES)
        # Reserve half of the unused symbols for the pairs that this pass creates.
        max_new_rules = ((1 << symbol_bits) - len(sizes) + 1) // 2
        pairs = np.flatnonzero(counts >= min_count)
        pairs = pairs[np.argsort(counts[pairs], kind="stable")][-max_new_rules:]
        ranks = np.zeros(len(symbols) + 1, np.int32)
        occurrences = positions[concat_ranges(bounds[pairs], counts[pairs])]
        ranks[occurrences + 1] = np.repeat(np.arange(1, len(pairs) + 1), counts[pairs])

        selected = _select_non_overlapping(ranks)
        selected_ranks = ranks[selected + 1]
        has_min_uses = np.bincount(selected_ranks, minlength=1) >= _MIN_USES
        replace_mask = has_min_uses[selected_ranks]
        selected = selected[replace_mask]
        rule_ids = (np.cumsum(has_min_uses) - 1)[selected_ranks[replace_mask]]
        rule_positions = np.zeros(has_min_uses.sum(), np.int64)
        rule_positions[rule_ids] = selected
        rules.append(
            np.stack([symbols[rule_positions], symbols[rule_positions + 1]], axis=1)
        )
        symbols[selected] = len(sizes) + rule_ids
        sizes = np.concatenate([sizes, sizes[rules[-1]].sum(axis=1)])
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[selected + 1] = False
        symbols = symbols.compress(keep_mask)
        if min_count == _MIN_USES and len(selected) <= _MIN_GAIN * len(symbols):
            break
    return Grammar(first_rule, np.concatenate(rules), sizes[first_rule:], symbols)


def _find_pair_occurrences(symbols: np.ndarray, symbol_bits: int, position_bits: int):
    """Return the positions of all adjacent pairs, grouped by pair, and the group boundaries."""
    keys = symbols[:-1].astype(np.uint64)
    keys <<= symbol_bits
    keys |= symbols[1:]
    keys <<= position_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    bounds = run_bounds(keys >> position_bits)
    keys &= (1 << position_bits) - 1
    return keys.view(np.int64), bounds


def _select_non_overlapping(ranks: np.ndarray) -> np.ndarray:
    """Return positions whose pair outranks both neighbours. ``ranks`` is zero-padded at both ends.

    In a run of one repeated symbol all pairs tie, so every other pair is selected.
    """
    left = ranks[:-2]
    current = ranks[1:-1]
    right = ranks[2:]
    tied = np.flatnonzero((current == left) & (current > 0))
    runs = run_bounds(tied - np.arange(len(tied)))
    current = current.copy()
    current[
        tied[concat_ranges(np.zeros(len(runs) - 1, np.int64), np.diff(runs)) % 2 == 0]
    ] = 0
    return np.flatnonzero((current >= left) & (current >= right) & (current > 0))
