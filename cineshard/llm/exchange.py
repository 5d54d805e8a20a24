"""Distributed exchange clustering of words into classes for a Brown bigram model.

The exchange algorithm (Kneser and Ney, 1993) moves one word at a time to the class that maximizes
the corpus likelihood. As in Uszkoreit and Brants (2008), each task handles its own block of words,
and exact class counts are recomputed after every sweep. Each sweep visits only a subset of the
words, because concurrent moves can cancel out each other's gains.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode

from cineshard.llm.batches import Batches
from cineshard.sources.workspace import materialize

_BLOCKS = 64
_BIGRAM_DTYPE = np.dtype([("left", "<u2"), ("right", "<u2"), ("count", "<i8")])


def exchange_classes(
    bigrams: DataFrame, vocab_size: int, num_classes: int, num_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the words and return their class assignments and the class bigram count matrix.

    ``bigrams`` holds the ``count`` of each distinct (``left``, ``right``) pair of word ids, which
    must be below 65,536. Word 0 marks a text boundary and is the only member of class 0.
    """
    blocks = _pack_bigrams_by_block(bigrams)
    class_of = np.append(0, np.arange(vocab_size - 1) % (num_classes - 1) + 1)
    counts = _count_class_bigrams(blocks, class_of, num_classes)
    stride = 2
    for sweep in range(num_sweeps):
        proposed = class_of.copy()
        find_moves = partial(_find_best_moves, class_of, counts, sweep % stride, stride)
        moves = blocks.mapInArrow(find_moves, "word bigint, class bigint").toArrow()
        proposed[moves["word"].to_numpy()] = moves["class"].to_numpy()
        proposed_counts = _count_class_bigrams(blocks, proposed, num_classes)
        if class_log_likelihood(proposed_counts) >= class_log_likelihood(counts):
            class_of, counts = proposed, proposed_counts
        else:
            stride *= 2
    return class_of, counts


def class_log_likelihood(counts: np.ndarray) -> float:
    """Compute the class-dependent term of the corpus log-likelihood."""
    return _x_log_x(counts).sum() - 2 * _x_log_x(counts.sum(axis=1)).sum()


def _pack_bigrams_by_block(bigrams: DataFrame) -> DataFrame:
    """Pack the bigrams that start or end with a word of each block into one row per block."""

    def pack_block(rows: pa.Table) -> pa.Table:
        entries = np.empty(len(rows), _BIGRAM_DTYPE)
        for name in _BIGRAM_DTYPE.names:
            entries[name] = rows[name].to_numpy()
        return pa.table({"block": rows["block"][:1], "entries": [entries.tobytes()]})

    block_ids = array_distinct(array(col("left") % _BLOCKS, col("right") % _BLOCKS))
    grouped = bigrams.withColumn("block", explode(block_ids)).groupBy("block")
    return materialize(grouped.applyInArrow(pack_block, "block int, entries binary"))


def _unpack_blocks(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block, entries in zip(batch["block"], batch["entries"]):
            yield block.as_py(), np.frombuffer(entries.as_buffer(), _BIGRAM_DTYPE)


def _count_class_bigrams(
    blocks: DataFrame, class_of: np.ndarray, num_classes: int
) -> np.ndarray:
    def count_per_block(batches: Batches) -> Batches:
        for block, entries in _unpack_blocks(batches):
            flat_indices = (
                class_of[entries["left"]] * num_classes + class_of[entries["right"]]
            )
            weights = entries["count"] * (entries["left"] % _BLOCKS == block)
            yield pa.record_batch(
                {"counts": [np.bincount(flat_indices, weights, num_classes**2)]}
            )

    block_counts = blocks.mapInArrow(count_per_block, "counts array<double>").toArrow()[
        "counts"
    ]
    return (
        block_counts.combine_chunks()
        .values.to_numpy()
        .reshape(-1, num_classes, num_classes)
        .sum(axis=0)
    )


def _find_best_moves(
    class_of: np.ndarray, counts: np.ndarray, first: int, stride: int, batches: Batches
) -> Batches:
    """Yield the best class for every ``stride``-th word of each block."""
    num_classes = len(counts)
    for block, entries in _unpack_blocks(batches):
        words = np.arange(block + first * _BLOCKS, len(class_of), stride * _BLOCKS)
        words = words[words > 0]
        # Words skipped in this sweep map to an extra row whose counts are ignored.
        row_of = np.full(len(class_of), len(words))
        row_of[words] = np.arange(len(words))
        left, right, bigram_counts = (entries[name] for name in _BIGRAM_DTYPE.names)
        self_loop_counts = np.bincount(
            row_of[left], bigram_counts * (left == right), len(words) + 1
        )
        successor_counts, predecessor_counts = (
            np.bincount(
                row_of[word_ids] * num_classes + class_of[neighbour_ids],
                bigram_counts * (left != right),
                (len(words) + 1) * num_classes,
            ).reshape(-1, num_classes)
            for word_ids, neighbour_ids in ((left, right), (right, left))
        )
        local_counts = counts.copy()
        best_classes = [
            _reassign_word(
                local_counts,
                class_of[word],
                successor_counts[row],
                predecessor_counts[row],
                self_loop_counts[row],
            )
            for row, word in enumerate(words)
        ]
        yield pa.record_batch(
            {"word": words, "class": np.array(best_classes, np.int64)}
        )


def _reassign_word(
    counts: np.ndarray,
    old_class: int,
    successor_counts: np.ndarray,
    predecessor_counts: np.ndarray,
    self_loop_count: float,
) -> int:
    """Move a word to its best class, updating ``counts`` in place, and return that class."""

    def update_counts(word_class: int, sign: int) -> None:
        counts[word_class] += sign * successor_counts
        counts[:, word_class] += sign * predecessor_counts
        counts[word_class, word_class] += sign * self_loop_count

    def x_log_x_delta(base: np.ndarray, increment: np.ndarray) -> np.ndarray:
        return _x_log_x(base + increment) - _x_log_x(base)

    update_counts(old_class, -1)
    diagonal = counts.diagonal()
    gains = x_log_x_delta(counts, successor_counts).sum(axis=1) + x_log_x_delta(
        counts.T, predecessor_counts
    ).sum(axis=1)
    gains += x_log_x_delta(
        diagonal + successor_counts, predecessor_counts + self_loop_count
    ) - x_log_x_delta(diagonal, predecessor_counts)
    gains -= 2 * x_log_x_delta(
        counts.sum(axis=1), successor_counts.sum() + self_loop_count
    )
    best_class = 1 + gains[1:].argmax()
    new_class = best_class if gains[best_class] > gains[old_class] else old_class
    update_counts(new_class, 1)
    return new_class


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
