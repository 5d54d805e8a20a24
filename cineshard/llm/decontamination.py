"""Detect and remove benchmark contamination using a suffix automaton of the benchmark items.

The automaton is broadcast so that documents can be scanned without a shuffle. A benchmark too large
for one automaton is split into blocks, each requiring one pass over the documents. The per-block
automata are built in parallel and materialized, then collected and broadcast one at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cineshard.llm.arrays import HashIndex, merge_spans, mix64, owners
from cineshard.llm.batches import (
    NOT_ALPHANUMERIC,
    SPANS,
    Lexicon,
    TokenizedTexts,
    to_byte_buffers,
    split_words,
    chunk_by_text_size,
    remove_spans,
)
from cineshard.llm.corpus import (
    doc_id,
    row_key,
    share,
    broadcast_pickled,
    split_by_bloom_filter,
    text_bytes,
    with_offsets,
)
from cineshard.llm.suffix_automaton import SuffixAutomaton
from cineshard.operators.shaping import evaluate_once, repartition_for_parallelism
from cineshard.sources.workspace import Snapshots, materialize

_MATCH_RESULT_SCHEMA = f"""struct<n_words: bigint, n_hit: bigint, longest_match: bigint,
    item_ids: array<string>, word_spans: {SPANS}, rest: binary>"""

# Automata are stored in parts of this size because Parquet is read thousands of rows at a time.
_PART_BYTES = 4096


@dataclass(frozen=True)
class ContaminationLimits:
    """Thresholds for treating a word sequence shared with a benchmark item as contamination.

    A match must span ``window`` words, or the fraction ``item_coverage`` of the item if that is
    shorter. Each automaton holds ``block_bytes`` of items, plus at most one more item.
    """

    window: int = 10
    item_coverage: float = 1.0
    block_bytes: int = 2 << 20

    def __post_init__(self):
        if self.window < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "window must be positive, and item_coverage above 0 and at most 1"
            )


@dataclass
class _Hits:
    spans: list[tuple[int, int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)
    longest_match: int = 0


class _Matcher:
    """Search index for one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[str | None, bytes]], limits: ContaminationLimits
    ):
        self._item_ids = [item_id for item_id, _ in items]
        words = split_words(
            pa.array([text for _, text in items], pa.binary()), NOT_ALPHANUMERIC
        )
        item_indices = owners(words.bounds)
        coverage_words = np.ceil(
            np.round(np.diff(words.bounds) * limits.item_coverage, 9)
        )
        window_sizes = np.minimum(coverage_words, limits.window).astype(np.int64)
        sequences = [
            part.tolist() for part in np.split(words.codes, words.bounds[1:])[:-1]
        ]
        self._automaton = SuffixAutomaton(sequences, window_sizes.tolist())
        self._lexicon = Lexicon(words.distinct)
        bigram_hashes = _hash_pairs(words.codes[:-1], words.codes[1:])
        self._pairs = HashIndex(
            np.unique(bigram_hashes[item_indices[1:] == item_indices[:-1]])
        )
        # Minimum window size per word. The last entry is a sentinel for out-of-vocabulary words.
        self._narrowest = np.full(len(words.distinct) + 1, np.iinfo(np.int64).max)
        np.minimum.at(self._narrowest, words.codes, window_sizes[item_indices])

    def search(self, words: TokenizedTexts, hits: dict[int, _Hits]) -> None:
        """Find the matching windows in each text and add them to ``hits`` in place."""
        word_ids = self._lexicon.find(words.distinct)[words.codes]
        starts, ends = self._stretches(word_ids, words.bounds)
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        for text_index, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            matches = list(self._automaton.windows(word_ids[start:end].tolist()))
            if not matches:
                continue
            text_hits, offset = hits.setdefault(text_index, _Hits()), start - int(
                words.bounds[text_index]
            )
            text_hits.spans += [
                (first + offset, last + offset) for first, last, _, _ in matches
            ]
            text_hits.longest_match = max(
                text_hits.longest_match, *(length for *_, length in matches)
            )
            for window in {window for _, _, window, _ in matches}:
                text_hits.item_ids.update(
                    self._item_ids[i] for i in self._automaton.items_with(window)
                )

    def _stretches(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of segments long enough to contain a match.

        The automaton loses its context at any bigram that appears in no item, so the input can
        safely be split there. Most of the resulting segments are too short to need scanning.
        """
        in_vocab = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        is_split = np.ones(len(word_ids) + 1, bool)
        is_split[in_vocab + 1] = (
            self._pairs.find(_hash_pairs(word_ids[in_vocab], word_ids[in_vocab + 1]))
            < 0
        )
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        long_enough = np.diff(splits) >= np.minimum.reduceat(
            self._narrowest[word_ids], splits[:-1]
        )
        return splits[:-1][long_enough], splits[1:][long_enough]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Return one row per document describing its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    word is a *hit* if it is part of a match that meets ``limits``. The result has ``doc_id``,
    ``n_words``, ``n_hit``, ``longest_match`` (longest qualifying match, in words), ``item_ids``
    (sorted strings), the matched ``word_spans``, and ``clean_text`` (the text without those spans).

    Null texts have no words, and items without words match nothing. Item ids are deduplicated;
    items with a null id still match but are not listed. Document ids may be null or duplicated,
    other columns are ignored, and an empty benchmark produces no hits.
    """
    scanned = _scan_documents(
        repartition_for_parallelism(documents.select(doc_id(), "text")),
        benchmark,
        limits,
    )
    clean_text = coalesce(col("found.rest").cast("string"), "document.text")
    return scanned.select(
        "document.doc_id", "found.*", clean_text.alias("clean_text")
    ).drop("rest")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination``, preserving all columns.

    Documents whose fraction of hit words exceeds ``max_hit_ratio`` are dropped. Clean documents,
    including null texts, are unchanged. If present, ``n_chars`` is updated for modified texts. Only
    the input text is scanned, so matches created by removing a span are not detected.
    """
    scanned = evaluate_once(
        _scan_documents(documents, benchmark, limits), ["document"], [col("found")]
    )
    clean_text = col("found.rest").cast("string")
    cleaned = col("document").withField("text", coalesce(clean_text, "document.text"))
    if "n_chars" in documents.columns:
        length = F.length(clean_text).cast(documents.schema["n_chars"].dataType)
        cleaned = cleaned.withField("n_chars", coalesce(length, "document.n_chars"))
    retained = scanned.where(col("found.n_hit") <= max_hit_ratio * col("found.n_words"))
    return retained.select(cleaned.alias("document")).select("document.*")


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, limits: ContaminationLimits
) -> DataFrame:
    """Return each input row as a ``document`` struct, with its match results in ``found``."""
    keyed = documents.select(row_key(), text_bytes(), struct("*").alias("document"))
    null_result = lit(None).cast(_MATCH_RESULT_SCHEMA)
    matchers = _broadcast_matchers(benchmark, limits)
    scanned = _search_block(keyed.withColumn("found", null_result), next(matchers))
    snapshots = Snapshots()
    for matcher in matchers:
        matched = evaluate_once(scanned, ["row"], [col("found")]).where(
            "found.n_hit > 0"
        )
        prior_results = snapshots.advance(matched.dropDuplicates(["row"]))
        candidates, unmatched = split_by_bloom_filter(keyed, prior_results, "row")
        combined = candidates.join(prior_results, "row", "left").unionByName(
            unmatched.withColumn("found", null_result)
        )
        scanned = _search_block(combined, matcher)
    return scanned


def _broadcast_matchers(
    benchmark: DataFrame, limits: ContaminationLimits
) -> Iterator[Broadcast]:
    """Yield a broadcast matcher per block, or one empty matcher if there are no items."""

    def build_matcher(items: pa.Table) -> pa.Table:
        pairs = list(zip(items["item_id"].to_pylist(), items["text"].to_pylist()))
        pickled = cloudpickle.dumps(_Matcher(pairs, limits))
        starts = range(0, len(pickled), _PART_BYTES)
        return pa.table(
            {
                "block": pa.repeat(items["block"][0], len(starts)),
                "start": starts,
                "part": [pickled[start : start + _PART_BYTES] for start in starts],
            }
        )

    spark = benchmark.sparkSession
    schema = "block bigint, start bigint, part binary"
    blocks = _assign_blocks(benchmark, limits.block_bytes).groupBy("block")
    serialized = materialize(blocks.applyInArrow(build_matcher, schema))
    block_ids = sorted(
        row.block for row in serialized.where("start = 0").select("block").collect()
    )
    if not block_ids:
        yield share(spark, _Matcher([], limits))
    for block_id in block_ids:
        parts = sorted(
            serialized.where(col("block") == block_id).select("start", "part").collect()
        )
        yield broadcast_pickled(spark, b"".join(part for _, part in parts))


def _assign_blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each item to a ``block`` by its starting byte offset in the concatenated benchmark."""
    row_id = monotonically_increasing_id().alias("number")
    # Materialize so that the generated ids are stable across reads.
    items = materialize(
        benchmark.select(row_id, col("item_id").cast("string"), text_bytes())
    )
    item_offsets = with_offsets(
        items.withColumn("size", F.length("text") + 1), "number", "size"
    )
    return item_offsets.select(
        "item_id", "text", floor(col("offset") / block_bytes).alias("block")
    )


def _search_block(df: DataFrame, matcher: Broadcast) -> DataFrame:
    """Match each ``text`` against one block of items and merge the results into ``found``."""
    result_type = to_arrow_type(DataType.fromDDL(_MATCH_RESULT_SCHEMA))

    @arrow_udf(_MATCH_RESULT_SCHEMA)
    def search_block(texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        chunks = chunk_by_text_size(
            [pa.record_batch({"text": texts, "earlier": prior_results})]
        )
        results = [
            result for chunk in chunks for result in _match_chunk(chunk, matcher.value)
        ]
        return pa.array(results, result_type)

    return df.withColumn("found", search_block("text", "found"))


def _match_chunk(chunk: pa.RecordBatch, matcher: _Matcher) -> Iterator[tuple]:
    words = split_words(chunk["text"], NOT_ALPHANUMERIC)
    text_starts = to_byte_buffers(chunk["text"])[1]
    hits = {}
    for text_index, prior in enumerate(chunk["earlier"].to_pylist()):
        if prior and prior["n_hit"]:
            spans = [(span["start"], span["end"]) for span in prior["word_spans"]]
            hits[text_index] = _Hits(
                spans, set(prior["item_ids"]), prior["longest_match"]
            )
    matcher.search(words, hits)
    for text_index, n_words in enumerate(np.diff(words.bounds).tolist()):
        if text_index not in hits:
            yield n_words, 0, 0, [], [], None
            continue
        text_hits = hits[text_index]
        first_word = words.bounds[text_index]
        starts, ends = merge_spans(*np.array(text_hits.spans).T)
        byte_spans = np.stack(
            [words.starts[first_word + starts], words.ends[first_word + ends - 1]],
            axis=1,
        )
        clean_text = remove_spans(
            chunk["text"][text_index].as_py(),
            (byte_spans - text_starts[text_index]).tolist(),
        )
        spans = list(zip(starts.tolist(), ends.tolist()))
        item_ids = sorted(text_hits.item_ids - {None})
        yield n_words, int(
            (ends - starts).sum()
        ), text_hits.longest_match, item_ids, spans, clean_text


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left.astype(np.int64) << 32 | right)
