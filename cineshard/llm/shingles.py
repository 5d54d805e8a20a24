"""Word shingle sets: hashing, MinHash sketches and exact Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cineshard.llm.arrays import (
    mix64,
    owners,
    concat_ranges,
    run_bounds,
    prefix_sums,
    segment_sums,
)
from cineshard.llm.batches import WHITE_SPACE, chunk_bounds, split_words, hash_strings

SKETCH_TOKENS = 128

# Number of incidence matrix cells to process per multiplication.
_CELLS = 1 << 21


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of each text, in ascending order. No set is empty."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles. A shorter or empty text yields one shingle."""
        words = split_words(texts, WHITE_SPACE)
        lengths = np.diff(words.bounds)
        offsets = prefix_sums(np.maximum(lengths, width))
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[concat_ranges(offsets[:-1], lengths)] = hash_strings(words.distinct)[
            words.codes
        ]
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for position in range(width):
            rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
            rolling_hashes += padded[position : position + len(rolling_hashes)]
        counts = np.diff(offsets) - width + 1
        hashes = mix64(rolling_hashes[concat_ranges(offsets[:-1], counts)])
        bounds = prefix_sums(counts)
        for shingles in np.split(hashes, bounds[1:-1]):
            shingles.sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[bounds[:-1]] = True
        return cls(hashes[is_first], prefix_sums(segment_sums(is_first, bounds)))

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hash sums per set, used to test sets for equality."""
        hash_arrays = (self.hashes, mix64(self.hashes))
        return np.stack(
            [segment_sums(hashes, self.bounds, np.uint64) for hashes in hash_arrays],
            axis=1,
        )

    def sketches(self) -> np.ndarray:
        """Return a MinHash sketch per set: 16 bits for each of ``SKETCH_TOKENS`` permutations."""
        multipliers = mix64(np.arange(SKETCH_TOKENS)).astype(np.uint32) | 1
        hashes32 = self.hashes.astype(np.uint32) | 1
        min_hashes = np.empty((SKETCH_TOKENS, len(self.bounds) - 1), np.uint32)
        for start, end in chunk_bounds(self.bounds, 1 << 16):
            values = hashes32[self.bounds[start] : self.bounds[end]]
            offsets = self.bounds[start:end] - self.bounds[start]
            for i, multiplier in enumerate(multipliers):
                min_hashes[i, start:end] = np.minimum.reduceat(
                    values * multiplier, offsets
                )
        return np.ascontiguousarray(mix64(min_hashes.T), np.uint16)

    def consensus(self) -> np.ndarray:
        """Return the shingles that occur in more than half of the sets."""
        shingles, counts = np.unique(self.hashes, return_counts=True)
        return shingles[2 * counts > len(self.bounds) - 1]

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity matrix between the sets at indices ``left`` and ``right``.

        Intersection sizes are a product of incidence matrices. Shingles that occur in only one set
        or in all sets need no column, which keeps the matrices narrow for near-duplicates.
        """
        num_sets = len(self.bounds) - 1
        order = np.argsort(self.hashes)
        runs = run_bounds(self.hashes[order])
        doc_freqs = np.diff(runs)
        needs_column = (doc_freqs > 1) & (doc_freqs < num_sets)
        rows = owners(self.bounds)[
            order[concat_ranges(runs[:-1][needs_column], doc_freqs[needs_column])]
        ]
        column_bounds = prefix_sums(doc_freqs[needs_column])
        intersections = np.full(
            (len(left), len(right)), float((doc_freqs == num_sets).sum())
        )
        batch_size = max(_CELLS // num_sets, 1)
        for start in range(0, len(column_bounds) - 1, batch_size):
            batch_bounds = column_bounds[start : start + batch_size + 1]
            incidence = np.zeros((num_sets, len(batch_bounds) - 1), np.float32)
            incidence[
                rows[batch_bounds[0] : batch_bounds[-1]], owners(batch_bounds)
            ] = 1
            intersections += incidence[left] @ incidence[right].T
        sizes = self.sizes()
        return intersections / (sizes[left, None] + sizes[right] - intersections)
