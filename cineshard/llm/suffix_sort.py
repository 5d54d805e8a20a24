"""Find repeated substrings with a sparse suffix array sorted by comparing polynomial hashes.

Prefix hashes compare two substrings in constant time. A binary search then finds the longest
common prefix (LCP) of two suffixes, and the next byte determines their order. Hashes can collide,
so the result is verified byte by byte and re-sorted using byte comparisons if it is wrong.

Only suffixes at *anchors* are sorted. A window's anchor is the start of its seed: the shorter
substring with the lowest hash (its minimizer). Equal windows have the same anchor offset, so a
window is repeated if and only if its anchor matches one other anchor far enough in both directions.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cineshard.llm.arrays import mix64, owners, powers, run_bounds, prefix_sums

_HASH_BASE = 0x9E3779B97F4A7C15

# Windows per block during anchor selection, sized so that the arrays fit in the CPU cache.
_BLOCK_SIZE = 1 << 15

_POSITION_MASK = np.uint64((1 << 24) - 1)


class Stretches(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as byte offsets into a batch."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    seeds: np.ndarray


def find_anchored_stretches(
    data: np.ndarray, bounds: np.ndarray, window: int, seed: int
) -> Stretches:
    """Group all windows of the texts into stretches, each with the hash of its anchor's seed."""
    weights = powers(_HASH_BASE, _BLOCK_SIZE + window)
    inverse_weights = powers(
        pow(_HASH_BASE, -1, 1 << 64), _BLOCK_SIZE + window
    ) * np.uint64(_HASH_BASE)
    positions = np.arange(_BLOCK_SIZE + window, dtype=np.uint64)
    anchor_runs = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(data) - window + 1, _BLOCK_SIZE):
        block = data[start : start + _BLOCK_SIZE + window - 1]
        prefix_hashes = prefix_sums(weights[: len(block)] * block, np.uint64)
        seeds = prefix_hashes[seed:] - prefix_hashes[:-seed]
        seeds *= inverse_weights[: len(seeds)]
        minimizers = _sliding_minimum(
            seeds & ~_POSITION_MASK | positions[: len(seeds)], window - seed + 1
        )
        run_starts = run_bounds(minimizers)[:-1]
        anchors = (minimizers[run_starts] & _POSITION_MASK).view(np.int64)
        anchor_runs.append(
            np.stack(
                [start + run_starts, start + anchors, seeds[anchors].view(np.int64)]
            )
        )
    anchor_runs = np.concatenate(anchor_runs, axis=1)
    run_starts, anchors, seeds = anchor_runs[:, run_bounds(anchor_runs[1])[:-1]]
    # Exclude windows that cross a text boundary.
    text_indices = np.searchsorted(bounds, anchors, "right") - 1
    starts = np.maximum(run_starts, bounds[text_indices])
    ends = np.minimum(
        np.append(run_starts, len(data))[1:] - 1 + window, bounds[text_indices + 1]
    )
    columns = (text_indices, starts, ends, anchors, mix64(seeds).view(np.int64))
    return Stretches(*(column[ends - starts >= window] for column in columns))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class HashedSuffixes:
    """The suffixes ``data[start:end]``, compared using prefix hashes with an odd ``base``."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
    ):
        self._starts = starts
        self._lengths = ends - starts
        self._longest = int(self._lengths.max(initial=0))
        self._data = np.append(data, np.zeros(self._longest + 1, np.uint8))
        self._weights = powers(base, len(data) + 1)
        self._prefixes = prefix_sums(self._weights[:-1] * data, np.uint64)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, using binary search on prefix hashes."""
        a, b = self._starts[left], self._starts[right]
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        scale_a = self._weights[b]
        scale_b = self._weights[a]
        start_diff = self._prefixes[a] * scale_a - self._prefixes[b] * scale_b
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(self._longest.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            end_diff = (
                self._prefixes[a + candidate] * scale_a
                - self._prefixes[b + candidate] * scale_b
            )
            lcp = np.where(end_diff == start_diff, candidate, lcp)
        return lcp

    def merge_sort(self, group_bounds: np.ndarray) -> np.ndarray:
        """Return the indices that stably sort the suffixes within each group.

        Each merge positions a suffix by binary search in the other sorted run.
        """
        order = np.arange(group_bounds[-1])
        group_ids = owners(group_bounds)
        positions = order.copy()
        group_start = group_bounds[group_ids]
        group_end = group_bounds[group_ids + 1]
        width = 1
        while width < np.diff(group_bounds).max(initial=0):
            merge_start = positions - (positions - group_start) % (2 * width)
            middle = np.minimum(merge_start + width, group_end)
            in_right_run = positions >= middle
            low = np.where(in_right_run, merge_start, middle)
            high = np.where(in_right_run, middle, np.minimum(middle + width, group_end))
            while len(active := np.flatnonzero(low < high)):
                probe = (low[active] + high[active]) // 2
                current, other = order[active], order[probe]
                lcp = self.common_extension(current, other)
                # On ties, the suffix from the left run sorts first.
                byte_diff = self._byte_at(current, lcp) - self._byte_at(other, lcp)
                after_probe = byte_diff + in_right_run[active] > 0
                low[active[after_probe]], high[active[~after_probe]] = (
                    probe[after_probe] + 1,
                    probe[~after_probe],
                )
            # A hash collision can assign two suffixes the same position; argsort keeps both.
            order = order[np.argsort(positions + low - middle, kind="stable")]
            width *= 2
        return order

    def true_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact LCP length of each suffix pair by comparing bytes."""
        windows = sliding_window_view(self._data, self._longest + 1)
        mismatches = windows[self._starts[left]] != windows[self._starts[right]]
        mismatches[
            np.arange(len(left)), np.minimum(self._lengths[left], self._lengths[right])
        ] = True
        return mismatches.argmax(axis=1)

    def is_true(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the bytes that every pair has the given LCP length and is in order."""
        is_ordered = self._byte_at(left, lcp) <= self._byte_at(right, lcp)
        return bool((is_ordered & (self.true_extension(left, right) == lcp)).all())

    def _byte_at(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each suffix's byte at the given offset, or -1 at the end of the suffix."""
        values = self._data[self._starts[suffixes] + offsets].astype(np.int16)
        return np.where(offsets < self._lengths[suffixes], values, -1)


class _PlainSuffixes(HashedSuffixes):
    """Fallback for hash collisions that compares suffixes byte by byte."""

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.true_extension(left, right)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    group_bounds: np.ndarray,
    base: int = _HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the verified sort order of the suffixes in each group, and the LCP array.

    Each LCP is measured against the preceding suffix, and is -1 for the first suffix in a group.
    """
    non_first = np.setdiff1d(np.arange(len(starts)), group_bounds)
    for suffixes_cls in (HashedSuffixes, _PlainSuffixes):
        suffixes = suffixes_cls(data, starts, ends, base)
        order = suffixes.merge_sort(group_bounds)
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        if suffixes.is_true(order[non_first - 1], order[non_first], lcp[non_first]):
            break
    return order, lcp


def find_repeated_spans(
    data: np.ndarray,
    bounds: np.ndarray,
    anchor_offsets: np.ndarray,
    group_bounds: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of windows that also occur in another stretch of the same group.

    Returns the stretch index, start and end of each run. ``bounds`` delimits the stretches in
    ``data``, and ``anchor_offsets`` locates each stretch's anchor. For a window starting a given
    number of bytes before its anchor, the backward sort gives the equivalence classes of anchors
    that match on those bytes, and the forward sort gives those that match on the rest.
    """
    anchors = bounds[:-1] + anchor_offsets
    size = len(data)
    forward = sort_suffixes(data, anchors, bounds[1:], group_bounds)
    backward = sort_suffixes(
        data[::-1], size - anchors, size - bounds[:-1], group_bounds
    )

    def assign_class_ids(order: np.ndarray, lcp: np.ndarray, length: int) -> np.ndarray:
        class_ids = np.empty_like(order)
        class_ids[order] = np.cumsum(lcp < length)
        return class_ids

    # Row r covers windows with anchor offset ``n_offsets - r``. The first and last rows are padding.
    n_offsets = int(anchor_offsets.max()) + 1
    is_repeated = np.zeros((n_offsets + 2, len(anchor_offsets)), bool)
    for offset in range(n_offsets):
        eligible = np.flatnonzero(
            (anchor_offsets >= offset) & (bounds[1:] - anchors >= window - offset)
        )
        window_keys = (
            assign_class_ids(*backward, offset) << 32
            | assign_class_ids(*forward, window - offset)
        )[eligible]
        order = np.argsort(window_keys)
        duplicates = np.flatnonzero(np.diff(window_keys[order]) == 0)
        is_repeated[
            n_offsets - offset, eligible[order[np.append(duplicates, duplicates + 1)]]
        ] = True
    stretch_indices, rows = np.nonzero((is_repeated[1:] != is_repeated[:-1]).T)
    run_edges = anchor_offsets[stretch_indices] - n_offsets + rows
    return stretch_indices[::2], run_edges[::2] + 1, run_edges[1::2] + window
