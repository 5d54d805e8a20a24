"""Compute token counts and IDs with a map-side two-tier lookup, without shuffling pre-tokens.

The first tier is a broadcast hash table of frequent pre-tokens. The second is a per-worker cache
populated by the tokenizer library. Both are optimisations only: results always match the library.
"""

import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length, make_valid_utf8

from cineshard.llm.arrays import concat_ranges, prefix_sums, segment_sums
from cineshard.llm.batches import (
    Batches,
    Lexicon,
    to_byte_buffers,
    to_binary_array,
    chunk_by_text_size,
    combine_counts,
)
from cineshard.llm.corpus import doc_id, share, text_bytes
from cineshard.llm.pretokens import PreTokenizer, validate_byte_level
from cineshard.operators.shaping import repartition_for_parallelism

_WARM_UP_TASKS = 4

# Longer pre-tokens are re-encoded in each batch to bound the memory used by both tiers.
_ENTRY_BYTES = 64

_ENTRY_SCHEMA = "piece binary, count bigint, ids binary"


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizable_text() -> Column:
    """Return the document text as a binary column, with invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(text_bytes().cast("string")).cast("binary").alias("text")


class TokenLookup:
    """Map pre-tokens to token IDs using a table of frequent pre-tokens and a per-worker cache.

    ``frequent_pieces`` holds each ``piece`` with its ``ids``, packed as 32-bit integers.
    """

    def __init__(
        self, definition: str, frequent_pieces: pa.Table, cache_entries: int = 300_000
    ):
        self._definition = definition
        self._frequent = Lexicon(frequent_pieces["piece"].combine_chunks())
        packed, bounds = to_byte_buffers(frequent_pieces["ids"].combine_chunks())
        self._ids = packed.view(np.uint32)
        self._bounds = (bounds // 4).astype(np.int32)
        self._cache_entries = cache_entries
        self._cache: dict[bytes, bytes] = {}

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer(self._definition)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces = self._splitter.split(texts)
        _, lengths, _ = self._locate(pieces.distinct)
        return segment_sums(lengths[pieces.codes], pieces.bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each text."""
        pieces = self._splitter.split(texts)
        starts, lengths, fallback_ids = self._locate(pieces.distinct)
        lengths = lengths[pieces.codes]
        ids = np.concatenate([self._ids, fallback_ids])[
            concat_ranges(starts[pieces.codes], lengths)
        ]
        return ids, prefix_sums(segment_sums(lengths, pieces.bounds))

    def _locate(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's start offset and token count, plus the IDs for table misses.

        Offsets index into the table's IDs concatenated with the IDs for the misses.
        """
        entry_indices = self._frequent.find(pieces)
        starts = self._bounds[entry_indices].astype(np.int64)
        lengths = self._bounds[entry_indices + 1] - starts
        misses = np.flatnonzero(entry_indices < 0)
        packed, bounds = to_byte_buffers(self._through_cache(pieces.take(misses)))
        starts[misses] = len(self._ids) + bounds[:-1] // 4
        lengths[misses] = np.diff(bounds) // 4
        return starts, lengths, packed.view(np.uint32)

    def _through_cache(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's packed IDs, evicting the older half of the cache on overflow."""
        keys = pieces.to_numpy(zero_copy_only=False).tolist()
        missing_keys = [key for key in keys if key not in self._cache]
        ids, bounds = self._splitter.encode(pa.array(missing_keys, pa.binary()))
        packed = ids.tobytes()
        self._cache.update(
            zip(
                missing_keys,
                (packed[start:end] for start, end in pairwise((4 * bounds).tolist())),
            )
        )
        encoded = pa.array([self._cache[key] for key in keys], pa.binary())
        for oversized_index in np.flatnonzero(
            np.diff(to_byte_buffers(pieces)[1]) > _ENTRY_BYTES
        ):
            del self._cache[keys[oversized_index]]
        if len(self._cache) > self._cache_entries:
            n_to_evict = len(self._cache) - self._cache_entries // 2
            self._cache = dict(islice(self._cache.items(), n_to_evict, None))
        return encoded


def build_lookup(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    table_entries: int = 1 << 18,
    warm_up_documents: int = 20_000,
) -> Broadcast:
    """Broadcast a ``TokenLookup`` with at most ``table_entries`` pre-tokens.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer; only the driver reads it. The
    table is a cache, warmed from a random sample of about ``warm_up_documents`` documents. The
    choice of sample does not affect token counts.
    """
    definition = Path(tokenizer_path or get_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    validate_byte_level(definition)
    sample_fraction = min(1.0, warm_up_documents / max(documents.count(), 1))
    candidates = (
        documents.sample(sample_fraction, seed=0)
        .select(tokenizable_text())
        .repartition(_WARM_UP_TASKS)
        .mapInArrow(
            partial(_find_frequent_pretokens, definition, table_entries), _ENTRY_SCHEMA
        )
        .toArrow()
    )
    codes = candidates["piece"].combine_chunks().dictionary_encode().indices.to_numpy()
    top_codes = np.argsort(-np.bincount(codes, candidates["count"].to_numpy()))[
        :table_entries
    ]
    frequent_pieces = candidates.take(np.unique(codes, return_index=True)[1][top_codes])
    return share(documents.sparkSession, TokenLookup(definition, frequent_pieces))


def _find_frequent_pretokens(
    definition: str, entries: int, batches: Batches
) -> Batches:
    """Yield a partition's most frequent pre-tokens with their token IDs, excluding singletons."""
    pretokenizer = PreTokenizer(definition)
    chunks = (
        pretokenizer.split(chunk["text"]) for chunk in chunk_by_text_size(batches)
    )
    counts = (
        pa.record_batch({"piece": p.distinct, "count": np.bincount(p.codes)})
        for p in chunks
    )
    top_pieces = pa.record_batch(
        [[], []], pa.schema({"piece": pa.binary(), "count": pa.int64()})
    )
    for partial_counts in combine_counts(counts, "piece"):
        (merged,) = combine_counts(
            [pa.concat_batches([top_pieces, partial_counts])], "piece"
        )
        top_pieces = merged.take(np.argsort(-merged["count"].to_numpy())[:entries])
    within_size_limit = np.diff(to_byte_buffers(top_pieces["piece"])[1]) <= _ENTRY_BYTES
    top_pieces = top_pieces.filter(
        within_size_limit & (top_pieces["count"].to_numpy() > 1)
    )
    ids, bounds = pretokenizer.encode(top_pieces["piece"])
    yield top_pieces.append_column("ids", to_binary_array(ids, 4 * bounds))


def token_count(lookup: Broadcast) -> Column:
    """Return a column counting the tokens in each document's full text, without BOS or EOS."""

    @arrow_udf("bigint")
    def count_tokens_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_by_text_size(
            pa.record_batch({"text": texts}) for texts in text_arrays
        ):
            yield pa.array(lookup.value.count(chunk["text"]))

    return count_tokens_udf(tokenizable_text()).alias("n_tokens")


def count_tokens(documents: DataFrame, lookup: Broadcast | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    Null or empty texts have zero tokens, long texts are never truncated, and a special token's
    string counts as one token. IDs may be null or duplicated, other columns are ignored, and empty
    input returns no rows. If ``lookup`` is omitted, one is built for the default tokenizer.
    """
    n_bytes = length(text_bytes()).cast("bigint").alias("n_bytes")
    n_tokens = token_count(lookup or build_lookup(documents))
    return repartition_for_parallelism(documents.select("doc_id", "text")).select(
        doc_id(), n_bytes, n_tokens
    )
