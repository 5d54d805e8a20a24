"""Interpolated Kneser-Ney bigram models for toxic and ordinary text, with shared rare counts.

Both models are built from the pooled counts of the two classes. An n-gram's *polarity* (the
``lean`` column) is the fraction of its count assigned to the toxic model; each model's counts are
then rescaled to the pooled total. A missing polarity backs off from the bigram to its last word,
then to that word's stem, and finally to the toxic fraction of the whole corpus. Rare n-grams are
therefore equally likely under both models.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cineshard.llm.arrays import HashIndex, mix64, owners, prefix_sums, segment_sums
from cineshard.llm.batches import NOT_ALPHANUMERIC, bigrams, split_words, hash_strings

_STEM_BYTES = 6
_LOW_32_MASK = (1 << 32) - 1


def hashed_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the predecessors, tokens and per-text bounds. Every text ends with token 0.

    A token packs the stem hash into the high 32 bits and the word hash into the low 32 bits.
    Predecessors hold only the word hash.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    stem_hashes = hash_strings(pc.binary_slice(words.distinct, 0, _STEM_BYTES))
    keys = (stem_hashes << 32 | hash_strings(words.distinct) >> 32).view(np.int64)
    previous, tokens, bounds = bigrams(keys[words.codes], words.bounds, 0)
    return previous.astype(np.int32), tokens, bounds


def bigram_keys(previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return previous.astype(np.int64) << 32 | tokens & _LOW_32_MASK


class KneserNeyPair:
    """The ordinary and toxic models, pruned to the given tables. Pruned mass goes to backoff.

    ``words`` has ``word``, ``count``, ``contexts`` (number of distinct predecessors) and ``lean``
    (polarity); ``pairs`` has ``previous``, ``word``, ``count`` and ``lean``; ``stems`` has ``stem``
    and ``lean``. A null polarity backs off. ``total_contexts`` includes the pruned words.
    """

    def __init__(
        self,
        words: pa.Table,
        pairs: pa.Table,
        stems: pa.Table,
        total_contexts: int,
        toxic_prior: float,
        discount: float,
    ):
        def split_by_class(counts: np.ndarray, polarity: np.ndarray) -> np.ndarray:
            return counts * np.stack(
                [(1 - polarity) / (1 - toxic_prior), polarity / toxic_prior]
            )

        # Each stem with a polarity is also the fallback entry for unseen words with that prefix.
        stem_keys = stems["stem"].to_numpy()
        stem_polarity = stems["lean"].to_numpy()
        keys = np.concatenate([words["word"].to_numpy(), stem_keys << 32])
        self._words = HashIndex(mix64(keys))
        stem_indices = HashIndex(mix64(stem_keys)).find(mix64(keys >> 32))
        # The last entry of each array is the default for keys missing from its table.
        polarity = np.append(stem_polarity, toxic_prior)[np.append(stem_indices, -1)]
        polarity[: len(words)] = _fill_missing_polarity(
            words["lean"], polarity[: len(words)]
        )
        continuation_counts = np.concatenate(
            [words["contexts"].to_numpy(), np.ones(len(stems)), [0]]
        )
        continuation_total = np.array([total_contexts + len(stems)])
        counts, empty_history = split_by_class(continuation_counts, polarity), np.zeros(
            len(continuation_counts), np.int64
        )
        discounted, residual_mass = _apply_discount(
            continuation_counts, counts, empty_history, continuation_total, discount
        )
        shared_counts = counts.min(axis=0) + 1
        self._unigrams = (
            discounted + residual_mass * shared_counts / shared_counts.sum()
        )

        # Words whose 32-bit hashes collide are treated as the same predecessor.
        history_keys, word_histories = np.unique(
            keys[: len(words)].astype(np.int32), return_inverse=True
        )
        previous = pairs["previous"].to_numpy()
        tokens = pairs["word"].to_numpy()
        histories = HashIndex(mix64(history_keys)).find(mix64(previous))
        pair_polarity = _fill_missing_polarity(
            pairs["lean"], polarity[self._entries(tokens)]
        )
        has_history = histories >= 0
        counts, histories = (
            pairs["count"].to_numpy()[has_history],
            histories[has_history],
        )
        history_counts = np.maximum(
            np.bincount(word_histories, words["count"].to_numpy(), len(history_keys)),
            np.bincount(histories, counts, len(history_keys)),
        )
        discounted, backoff = _apply_discount(
            counts,
            split_by_class(counts, pair_polarity[has_history]),
            histories,
            history_counts,
            discount,
        )
        self._backoff = np.hstack(
            [backoff[:, word_histories], np.ones((2, len(stems) + 1))]
        )
        self._pairs = HashIndex(mix64(bigram_keys(previous, tokens)[has_history]))
        self._bigrams = np.pad(discounted, [(0, 0), (0, 1)])

    def log_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token log probabilities under the ordinary and toxic models, and text bounds."""
        previous, tokens, bounds = hashed_bigrams(texts)
        word_indices = self._entries(tokens)
        pair_indices = self._pairs.find(mix64(bigram_keys(previous, tokens)))
        backoff_probs = self._backoff.take(
            np.roll(word_indices, 1), 1
        ) * self._unigrams.take(word_indices, 1)
        return np.log(self._bigrams.take(pair_indices, 1) + backoff_probs), bounds

    def compare(self, texts: pa.Array, window_size: int) -> dict[str, np.ndarray]:
        """Return each text's mean log-likelihoods and their largest gap over a sliding window."""
        (ordinary, toxic), bounds = self.log_probabilities(texts)
        cumulative_gaps = prefix_sums(toxic - ordinary, float)
        ends = np.minimum(
            np.arange(bounds[-1]) + window_size, bounds[1:][owners(bounds)]
        )
        return {
            "toxic_likelihood": segment_sums(toxic, bounds, float) / np.diff(bounds),
            "ordinary_likelihood": segment_sums(ordinary, bounds, float)
            / np.diff(bounds),
            "passage_gap": np.maximum.reduceat(
                cumulative_gaps[ends] - cumulative_gaps[:-1], bounds[:-1]
            )
            / window_size,
        }

    def _entries(self, tokens: np.ndarray) -> np.ndarray:
        indices = self._words.find(mix64(tokens))
        unseen = np.flatnonzero(indices < 0)
        indices[unseen] = self._words.find(mix64(tokens[unseen] & ~_LOW_32_MASK))
        return indices


def _fill_missing_polarity(
    polarity: pa.ChunkedArray, fallback: np.ndarray
) -> np.ndarray:
    return np.where(
        polarity.is_valid().to_numpy(), polarity.fill_null(0).to_numpy(), fallback
    )


def _apply_discount(
    pooled_counts: np.ndarray,
    class_counts: np.ndarray,
    histories: np.ndarray,
    history_counts: np.ndarray,
    discount: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return discounted n-gram probabilities and per-history backoff weights for both classes."""

    def sum_by_history(values: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(histories, row, len(history_counts)) for row in values]
        )

    totals = np.maximum(
        history_counts + sum_by_history(class_counts - pooled_counts), 1
    )
    discounted = np.maximum(class_counts - discount, 0) / totals[:, histories]
    return discounted, 1 - sum_by_history(discounted)
