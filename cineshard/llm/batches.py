"""Helpers for chunking Arrow batches by size and processing their text as bytes, words or spans."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cineshard.llm.arrays import (
    HashIndex,
    mix64,
    concat_ranges,
    run_bounds,
    prefix_sums,
    segment_sums,
)

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at a time. Intermediate arrays use tens of times as much memory.
CHUNK_BYTES = 2 << 20

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SPANS = "array<struct<start: bigint, end: bigint>>"


def chunk_bounds(
    offsets: np.ndarray, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return segment ranges of at most ``size`` values, not counting each range's last segment."""
    return pairwise(run_bounds(offsets[:-1] // size).tolist())


def chunk_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Batches:
    """Slice batches into chunks of about ``size`` bytes of ``text``, never splitting a text."""
    for batch in batches:
        for start, end in chunk_bounds(to_byte_buffers(batch["text"])[1], size):
            yield batch.slice(start, end - start)


def chunk_by_group(
    batches: Batches, key: str, payload: str, size: int = CHUNK_BYTES
) -> Batches:
    """Rebatch rows into chunks of about ``size`` bytes of ``payload``, never splitting a group.

    The input must be sorted by the numeric column ``key``.
    """

    def split_into_chunks(parts: list[pa.RecordBatch]) -> Batches:
        combined = pa.concat_batches(parts)
        group_offsets = run_bounds(combined[key].to_numpy())
        for start, end in chunk_bounds(
            to_byte_buffers(combined[payload])[1][group_offsets], size
        ):
            yield combined.slice(
                group_offsets[start], group_offsets[end] - group_offsets[start]
            )

    buffered = []
    for batch in filter(len, batches):
        last_group_start = run_bounds(batch[key].to_numpy())[-2]
        if last_group_start or (buffered and buffered[0][key][0] != batch[key][0]):
            yield from split_into_chunks([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield from split_into_chunks(buffered)


def combine_counts(
    batches: Iterable[pa.RecordBatch], key: str, flush_rows: int = 500_000
) -> Batches:
    """Sum ``count`` by ``key`` over about ``flush_rows`` rows at a time, as a map-side combiner."""

    def sum_by_key(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(parts)
        keys = combined[key].dictionary_encode()
        sums = np.bincount(keys.indices, combined["count"].to_numpy()).astype(np.int64)
        return pa.record_batch({key: keys.dictionary, "count": sums})

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= flush_rows:
            yield sum_by_key(buffered)
            buffered = []
    if buffered:
        yield sum_by_key(buffered)


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = to_byte_buffers(strings)
    lengths = np.diff(offsets)
    weights = mix64(np.arange(lengths.max(initial=0)))
    terms = weights[concat_ranges(np.zeros_like(lengths), lengths)] * data
    return mix64(segment_sums(terms, offsets, np.uint64) + lengths.astype(np.uint64))


class Lexicon:
    """A compact lookup table of distinct strings. Hash matches are verified by comparing bytes."""

    def __init__(self, strings: pa.Array):
        self._strings = strings.cast(pa.binary())
        chunks = (
            strings.slice(start, 1 << 16)
            for start in range(0, len(strings) + 1, 1 << 16)
        )
        self._table = HashIndex(
            np.concatenate([hash_strings(chunk) for chunk in chunks])
        )

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string, or -1 if it is not found."""
        indices = self._table.find(hash_strings(strings))
        hits = np.flatnonzero(indices >= 0)
        is_collision = pc.not_equal(
            self._strings.take(indices[hits]), strings.take(hits)
        )
        indices[hits[is_collision.to_numpy(zero_copy_only=False)]] = -1
        return indices


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts: ``codes`` index into ``distinct``.

    ``bounds`` holds each text's offsets into ``codes``. ``starts`` and ``ends`` are each word's
    byte offsets in the concatenated texts.
    """

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Tokenize texts on the bytes in ``separators``, lowercasing ASCII letters."""
    data, text_offsets = to_byte_buffers(texts)
    lowered = data.tobytes().lower()
    word_byte_table = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(b"\0" + lowered.translate(word_byte_table) + b"\0", bool)
    boundary = in_word[1:] != in_word[:-1]
    boundary[text_offsets] = True
    starts = np.flatnonzero(boundary & in_word[1:])
    ends = np.flatnonzero(boundary & in_word[:-1])
    words = to_binary_array(
        lowered.translate(None, separators), prefix_sums(ends - starts)
    )
    encoded = words.dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary, offsets, starts, ends
    )


def bigrams(
    values: np.ndarray, offsets: np.ndarray, boundary_token
) -> tuple[np.ndarray, ...]:
    """Return (previous tokens, tokens, offsets), padding each text with ``boundary_token``."""
    tokens = np.insert(values, offsets[1:], boundary_token)
    return np.roll(tokens, 1), tokens, offsets + np.arange(len(offsets))


def remove_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove the given byte spans from ``text``. The spans must be in ascending order."""
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
