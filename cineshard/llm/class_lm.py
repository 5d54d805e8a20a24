"""Perplexity scoring with a Brown class-based bigram model.

A token's probability is P(class | previous class) * P(word | class). Both factors use additive
smoothing. Texts are split on whitespace, ASCII letters are lowercased, and one end token is
appended to each text.

The full vocabulary counts stay in a DataFrame. Only the most frequent words are broadcast; the rest
are looked up with a join. Rare words cannot be clustered individually, so words with the same
suffix are clustered as one unit.
"""

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    monotonically_increasing_id,
    shiftrightunsigned,
)

from cineshard.llm.arrays import segment_sums
from cineshard.llm.batches import (
    WHITE_SPACE,
    Batches,
    Lexicon,
    bigrams,
    to_list_array,
    split_words,
    hash_strings,
    chunk_by_text_size,
    combine_counts,
)
from cineshard.llm.corpus import collect_most_frequent, doc_id, share, text_bytes
from cineshard.llm.exchange import exchange_classes
from cineshard.operators.shaping import repartition_for_parallelism
from cineshard.operators.skew import salted_join
from cineshard.sources.workspace import materialize

_SUFFIX_BUCKETS = 1023
_SUFFIX_BYTES = 3

# Longer words are never broadcast, which keeps the broadcast size bounded.
_BROADCAST_WORD_BYTES = 64

_BIGRAM_BATCH_SIZE = 4_000_000


@dataclass(frozen=True)
class Settings:
    """Model settings: the number of ``classes``, the ``smoothing`` constant and training limits.

    The ``clustered_words`` most frequent words are clustered individually over ``sweeps`` passes.
    Beyond those, ``broadcast_words`` only controls how many counts are available without a join.
    """

    classes: int = 64
    smoothing: float = 0.5
    clustered_words: int = 4096
    sweeps: int = 6
    broadcast_words: int = 1 << 19

    def __post_init__(self):
        if self.classes < 2 or self.smoothing <= 0:
            raise ValueError(
                "the model needs two classes and a positive smoothing constant"
            )
        if not 0 <= self.clustered_words <= min(self.broadcast_words, 1 << 15):
            raise ValueError(
                "clustered_words may exceed neither broadcast_words nor 32,768"
            )


class _CommonWords:
    """A ranked table of the most frequent words that maps any word to its clustering *unit*."""

    def __init__(self, table: pa.Table, num_clustered: int):
        table = table.sort_by([("count", "descending"), ("word", "ascending")])
        self.lexicon = Lexicon(table["word"].combine_chunks())
        self.counts = np.append(table["count"].to_numpy(), 0)
        self._clustered = min(num_clustered, len(table))
        self.units = 1 + self._clustered + _SUFFIX_BUCKETS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's clustering unit and count. Words not in the table have count 0."""
        ranks = self.lexicon.find(words)
        suffix_ids = (
            hash_strings(pc.binary_slice(words, -_SUFFIX_BYTES, 2**31 - 1))
            % _SUFFIX_BUCKETS
        )
        has_own_unit = (ranks >= 0) & (ranks < self._clustered)
        units = np.where(
            has_own_unit, ranks, self._clustered + suffix_ids.astype(np.int64)
        )
        return (1 + units).astype(np.uint32), self.counts[ranks]


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    ``vocabulary`` holds the ``count`` of every training ``word``. ``texts`` is the number of
    training texts. ``tokens`` and ``types`` are the total and distinct token counts, including end
    tokens. ``transitions`` holds the class transition probabilities, and ``class_mass`` the
    smoothed count of each class.
    """

    vocabulary: DataFrame
    common_words: Broadcast
    all_words_common: bool
    texts: int
    tokens: int
    types: int
    class_of_unit: np.ndarray
    transitions: np.ndarray
    class_mass: np.ndarray
    smoothing: float


def fit_class_model(docs_df: DataFrame, settings: Settings = Settings()) -> ClassModel:
    """Count all words and bigrams in the documents, and cluster the words into classes.

    A null text counts as a single end token, and duplicate rows are each counted. With empty
    input, all classes are equally likely.
    """
    texts_df = repartition_for_parallelism(docs_df.select("text")).select(text_bytes())
    partial_counts_df = texts_df.mapInArrow(_count_words, "word binary, count bigint")
    vocab_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_words, num_types = vocab_df.agg(F.sum("count"), count("*")).fillna(0).first()
    short_words_df = vocab_df.filter(length("word") <= _BROADCAST_WORD_BYTES)
    common = _CommonWords(
        collect_most_frequent(short_words_df, settings.broadcast_words),
        settings.clustered_words,
    )
    common_bc = share(docs_df.sparkSession, common)

    bigrams_df = _count_unit_bigrams(texts_df, common_bc)
    unit_to_class, counts = exchange_classes(
        bigrams_df, common.units, settings.classes, settings.sweeps
    )
    smoothed = counts + settings.smoothing
    # Every class except the end token's reserves one vocabulary slot for unseen words.
    class_sizes = (
        _count_words_per_class(vocab_df, common_bc, unit_to_class, settings.classes) + 1
    )
    num_end_tokens = int(counts[:, 0].sum())
    return ClassModel(
        vocabulary=vocab_df,
        common_words=common_bc,
        all_words_common=len(common.counts) - 1 == num_types,
        texts=num_end_tokens,
        tokens=num_words + num_end_tokens,
        types=num_types + (num_end_tokens > 0),
        class_of_unit=unit_to_class,
        transitions=smoothed / smoothed.sum(axis=1, keepdims=True),
        class_mass=counts.sum(axis=0) + settings.smoothing * class_sizes,
        smoothing=settings.smoothing,
    )


def score_documents(docs_df: DataFrame, model: ClassModel) -> DataFrame:
    """Return one row per input row, with the log10 probability of the full text as ``score``.

    The result also has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), per-token
    ``perplexity``, and ``base_score`` from an add-one unigram baseline. A null or empty text counts
    as a single end token, and identical texts get the same score. Ids may be null or duplicated,
    other columns are ignored, and empty input produces no rows.
    """
    schema = """doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double,
        rare array<binary>"""
    texts_df = repartition_for_parallelism(docs_df.select("doc_id", "text")).select(
        doc_id(), text_bytes()
    )
    scored_df = texts_df.mapInArrow(_make_common_word_scorer(model), schema)
    if not model.all_words_common:
        scored_df = _adjust_for_rare_words(scored_df, model)
    unigram_log_norm = col("n_tokens") * log10(model.tokens + model.types + 1)
    return scored_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (col("base_score") - unigram_log_norm).alias("base_score"),
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _count_words(batches: Batches) -> Batches:
    chunks = (
        split_words(chunk["text"], WHITE_SPACE) for chunk in chunk_by_text_size(batches)
    )
    counts = (
        pa.record_batch({"word": w.distinct, "count": np.bincount(w.codes)})
        for w in chunks
    )
    return combine_counts(counts, "word", 1_000_000)


def _count_unit_bigrams(texts_df: DataFrame, common_words: Broadcast) -> DataFrame:
    def aggregate_pairs(parts: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.record_batch({"pair": pairs.view(np.int32), "count": counts})

    def count_partition(batches: Batches) -> Batches:
        buffered = []
        for chunk in chunk_by_text_size(batches):
            words = split_words(chunk["text"], WHITE_SPACE)
            units, _ = common_words.value.look_up(words.distinct)
            left, right, _ = bigrams(units[words.codes], words.bounds, 0)
            buffered.append(left << 16 | right)
            if sum(map(len, buffered)) >= _BIGRAM_BATCH_SIZE:
                yield aggregate_pairs(buffered)
                buffered = []
        if buffered:
            yield aggregate_pairs(buffered)

    counts_df = (
        texts_df.mapInArrow(count_partition, "pair int, count bigint")
        .groupBy("pair")
        .sum("count")
    )
    left = shiftrightunsigned("pair", 16)
    right = col("pair").bitwiseAND(0xFFFF)
    return counts_df.select(left, right, "sum(count)").toDF("left", "right", "count")


def _count_words_per_class(
    vocab_df: DataFrame,
    common_words: Broadcast,
    unit_to_class: np.ndarray,
    num_classes: int,
) -> np.ndarray:
    """Return the number of distinct words in each class."""

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            units, _ = common_words.value.look_up(batch["word"])
            word_counts = np.bincount(unit_to_class[units], minlength=num_classes)
            yield pa.record_batch(
                {"class": np.arange(num_classes), "words": word_counts}
            )

    class_sizes = np.zeros(num_classes)
    counts_df = vocab_df.select("word").mapInArrow(
        count_partition, "class bigint, words bigint"
    )
    for word_class, num_words in counts_df.groupBy("class").sum("words").collect():
        class_sizes[word_class] = num_words
    return class_sizes


def _make_common_word_scorer(model: ClassModel):
    """Build a scorer that treats non-broadcast words as unseen and lists them in ``rare``."""
    common_words = model.common_words
    unit_to_class = model.class_of_unit
    end_count = model.texts
    log_weights = np.log10(model.transitions / model.class_mass)
    smoothing = model.smoothing

    def score_partition(batches: Batches) -> Batches:
        for chunk in chunk_by_text_size(batches):
            words = split_words(chunk["text"], WHITE_SPACE)
            units, counts = common_words.value.look_up(words.distinct)
            rare_idx = np.flatnonzero((counts == 0)[words.codes])
            # The end token takes the next unused dictionary code.
            prev_tokens, tokens, offsets = bigrams(
                words.codes, words.bounds, len(counts)
            )
            classes = np.append(unit_to_class[units], 0)
            counts = np.append(counts, end_count)
            log_probs = (
                log_weights[classes[prev_tokens], classes[tokens]]
                + np.log10(counts + smoothing)[tokens]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": segment_sums((counts > 0)[tokens], offsets),
                    "base_score": segment_sums(
                        np.log10(counts + 1)[tokens], offsets, float
                    ),
                    "score": segment_sums(log_probs, offsets, float),
                    "rare": to_list_array(
                        words.distinct.take(words.codes[rare_idx]),
                        np.searchsorted(rare_idx, words.bounds),
                    ),
                }
            )

    return score_partition


def _adjust_for_rare_words(scored_df: DataFrame, model: ClassModel) -> DataFrame:
    """Adjust the scores for rare words that appear in the training vocabulary."""
    scored_df = materialize(
        scored_df.withColumn("number", monotonically_increasing_id())
    )
    rare_words_df = scored_df.select("number", explode("rare").alias("word"))
    deltas = {
        "n_known": count("*"),
        "base_score": F.sum(F.log10(col("count") + 1)),
        "score": F.sum(F.log10(col("count") / model.smoothing + 1)),
    }
    known_by_doc = salted_join(rare_words_df, model.vocabulary, "word").groupBy(
        "number"
    )
    deltas_df = known_by_doc.agg(
        *(delta.alias(f"more_{name}") for name, delta in deltas.items())
    )
    joined_df = scored_df.join(deltas_df, "number", "left").fillna(
        0, [f"more_{name}" for name in deltas]
    )
    return joined_df.withColumns(
        {name: col(name) + col(f"more_{name}") for name in deltas}
    )
