"""Toxicity scoring with a pair of Kneser-Ney language models, one toxic and one non-toxic.

A text is toxic if the toxic model assigns it, or its worst passage, the higher log-likelihood per
token. The passage matters because one insult barely changes the average of a long text. A logistic
regression, fitted on held-out labelled documents, maps both log-likelihood ratios to a score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    broadcast,
    col,
    count,
    count_if,
    exp,
    lit,
    pmod,
    shiftright,
    signum,
    struct,
    when,
    xxhash64,
)

from cineshard.llm.arrays import mix64, owners
from cineshard.llm.batches import Batches, chunk_by_text_size
from cineshard.llm.corpus import collect_most_frequent, doc_id, share, text_bytes
from cineshard.llm.kneser_ney import KneserNeyPair, bigram_keys, hashed_bigrams
from cineshard.operators.shaping import evaluate_once, repartition_for_parallelism
from cineshard.sources.workspace import materialize

_LIKELIHOODS_SCHEMA = (
    "struct<toxic_likelihood: double, ordinary_likelihood: double, passage_gap: double>"
)

# One fold of the labelled documents is held out for calibration; the rest train the models.
_FOLDS = 6

# Prior calibration weights: a toxic text needs a log-likelihood ratio of a few nats, in a passage
# or overall.
_PRIOR_WEIGHTS = (4.0, 1.0, -3.0)

# Columns with an n-gram's distinct context counts and distinct text counts, per class.
_CONTEXT_COUNT_COLUMNS = ("in_toxic", "in_ordinary")
_TEXT_COUNT_COLUMNS = ("toxic_texts", "ordinary_texts")


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters for the language models.

    At most ``max_labelled`` labelled ids are sampled by hash, half from each class. The models are
    pruned to ``max_words`` words, as many stems, and ``max_bigrams`` bigrams. An n-gram gets
    class-specific counts if a G-test on its distinct contexts reaches ``min_evidence``. Unless one
    class uses it ``min_ratio`` times as often as the other, the same test on its document
    frequency must agree, since a few long texts can repeat a word in many contexts. Counting
    contexts rather than occurrences keeps near-duplicates of one toxic text from biasing its other
    words; exact duplicates count once.
    """

    max_labelled: int = 40_000
    max_words: int = 1 << 18
    max_bigrams: int = 1 << 18
    discount: float = 0.75
    min_evidence: float = 20.0
    min_ratio: float = 10.0
    passage_tokens: int = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast language models, with ``weights`` for both log-likelihood ratios and an intercept."""

    models: Broadcast
    passage_tokens: int
    weights: tuple[float, float, float]

    def likelihoods(self) -> Column:
        models = self.models
        passage_tokens = self.passage_tokens

        @arrow_udf(_LIKELIHOODS_SCHEMA)
        def compare_models(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in chunk_by_text_size(
                pa.record_batch({"text": texts}) for texts in text_batches
            ):
                likelihoods = models.value.compare(chunk["text"], passage_tokens)
                yield pa.record_batch(likelihoods).to_struct_array()

        return compare_models(text_bytes()).alias("likelihoods")

    def score(self, likelihoods: Column) -> Column:
        logit = sum(
            weight * feature
            for weight, feature in zip(self.weights, _build_features(likelihoods))
        )
        return 1 / (1 + exp(-logit))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Labels with a null in either column are ignored, and an id with conflicting labels is toxic.
    Without examples of both classes the two models are identical, and no text is toxic.
    """
    examples = materialize(
        repartition_for_parallelism(documents.select(doc_id(), text_bytes())).join(
            broadcast(_sample_balanced_labels(labels, settings.max_labelled)), "doc_id"
        )
    )
    is_calibration = pmod(xxhash64("text"), lit(_FOLDS)) == 0
    models = share(
        documents.sparkSession,
        _fit_language_models(examples.filter(~is_calibration), settings),
    )
    uncalibrated = ToxicityModel(models, settings.passage_tokens, _PRIOR_WEIGHTS)
    likelihoods_df = examples.filter(is_calibration).select(
        "doc_id", "toxic", uncalibrated.likelihoods()
    )
    features_df = likelihoods_df.groupBy("doc_id", "toxic").agg(
        *map(F.max, _build_features(col("likelihoods")))
    )
    targets, *features = (
        np.array(features_df.drop("doc_id").collect(), float).reshape(-1, 4).T
    )
    weights = _fit_logistic_regression(
        np.stack(features, axis=1), targets, np.array(uncalibrated.weights)
    )
    return ToxicityModel(models, settings.passage_tokens, tuple(weights.tolist()))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the underlying likelihoods for each input row.

    The score depends only on the full text, so identical texts tie and other columns are ignored.
    A null or empty text is scored as its end token. Ids may be null or duplicated; an empty input
    returns no rows.
    """
    texts = repartition_for_parallelism(documents.select("doc_id", "text"))
    score = model.score(col("likelihoods")).alias("score")
    return texts.select(doc_id(), model.likelihoods()).select(
        "doc_id", score, "likelihoods.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, with all columns unchanged."""
    scored = evaluate_once(
        documents, [struct("*").alias("document")], [model.likelihoods()]
    )
    return scored.filter(model.score(col("likelihoods")) < threshold).select(
        "document.*"
    )


def _build_features(likelihoods: Column) -> list[Column]:
    """Build the calibration features: two log-likelihood ratios and an intercept.

    The passage's ratio is per token; the full text's is per 100 tokens and asinh-scaled. Both are
    rounded so that a score does not depend on the text's position in its batch.
    """
    text_log_ratio = (
        likelihoods["toxic_likelihood"] - likelihoods["ordinary_likelihood"]
    )
    return [
        F.round(likelihoods["passage_gap"], 6),
        asinh(F.round(100 * text_log_ratio, 6)),
        lit(1.0),
    ]


def _sample_balanced_labels(labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.select(
        doc_id(), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic_sample, non_toxic_sample = (
        labels_by_id.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(limit // 2)
        for label in (True, False)
    )
    return toxic_sample.unionByName(non_toxic_sample)


def _count_trigrams(batches: Batches) -> Batches:
    """Count each trigram (an ``earlier`` word and a bigram) per class, one chunk at a time.

    ``texts``, ``word_texts`` and ``stem_texts`` count only the first occurrence per text of the
    bigram, its last word and that word's stem, respectively.
    """
    for chunk in chunk_by_text_size(batches, 4 << 20):
        previous, tokens, offsets = hashed_bigrams(chunk["text"])
        text_indices = owners(offsets)
        keys = {
            "earlier": np.where(previous == 0, 0, np.roll(tokens, 2)),
            "previous": previous,
            "word": tokens,
            "toxic": chunk["toxic"].to_numpy(zero_copy_only=False)[text_indices],
        }
        bigrams = bigram_keys(previous, tokens)
        hashes = (
            mix64(mix64(bigrams).view(np.int64) + keys["earlier"]) << 1 | keys["toxic"]
        )
        _, first_indices, trigram_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        occurrences = {
            "count": trigram_ids,
            "texts": trigram_ids[_find_first_occurrences(bigrams, text_indices)],
            "word_texts": trigram_ids[_find_first_occurrences(tokens, text_indices)],
            "stem_texts": trigram_ids[
                _find_first_occurrences(tokens >> 32, text_indices)
            ],
        }
        yield pa.record_batch(
            {name: values[first_indices] for name, values in keys.items()}
            | {
                name: np.bincount(ids, minlength=len(first_indices))
                for name, ids in occurrences.items()
            }
        )


def _find_first_occurrences(keys: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence in each text."""
    return np.unique(mix64(keys).view(np.int64) + text_indices, return_index=True)[1]


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Return each bigram's ``count`` and its per-class counts of texts and distinct preceding words.

    Both aggregations share one shuffle, in which a bigram has a row per class, context and chunk.
    """
    schema = """earlier bigint, previous int, word bigint, toxic boolean,
        count bigint, texts bigint, word_texts bigint, stem_texts bigint"""
    class_filters = (col("toxic"), ~col("toxic"))
    return (
        examples.mapInArrow(_count_trigrams, schema)
        .repartition("previous", "word")
        .groupBy("previous", "word", "earlier", "toxic")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("count", "texts", "word_texts", "stem_texts")
            )
        )
        .groupBy("previous", "word")
        .agg(
            F.sum("count").alias("count"),
            *(
                count_if(in_class).alias(name)
                for name, in_class in zip(_CONTEXT_COUNT_COLUMNS, class_filters)
            ),
            *(
                F.sum(when(in_class, col(f"{prefix}texts")).otherwise(0)).alias(
                    prefix + name
                )
                for prefix in ("", "word_", "stem_")
                for name, in_class in zip(_TEXT_COUNT_COLUMNS, class_filters)
            ),
        )
    )


def _fit_language_models(examples: DataFrame, settings: Settings) -> KneserNeyPair:
    bigrams = materialize(_count_bigrams(examples.select("text", "toxic").distinct()))
    words = materialize(
        bigrams.groupBy("word").agg(
            F.sum("count").alias("count"),
            *(count_if(col(name) > 0).alias(name) for name in _CONTEXT_COUNT_COLUMNS),
            *(F.sum(f"word_{name}").alias(name) for name in _TEXT_COUNT_COLUMNS),
            *(
                F.sum(f"stem_{name}").alias(f"stem_{name}")
                for name in _TEXT_COUNT_COLUMNS
            ),
            count("*").alias("contexts"),
        )
    )
    stems = words.groupBy(shiftright("word", 32).alias("stem")).agg(
        *(F.sum(name).alias(name) for name in ("count", *_CONTEXT_COUNT_COLUMNS)),
        *(F.sum(f"stem_{name}").alias(name) for name in _TEXT_COUNT_COLUMNS),
    )
    word_base_rates = _compute_toxic_base_rates(words)
    bigram_base_rates = _compute_toxic_base_rates(bigrams)
    toxic_share = word_base_rates[_CONTEXT_COUNT_COLUMNS]
    bigrams = _with_polarity(bigrams, bigram_base_rates, toxic_share, settings)
    words, stems = (
        _with_polarity(df, word_base_rates, toxic_share, settings)
        for df in (words, stems)
    )
    common_cols = ("word", "count", "lean", "worth")
    return KneserNeyPair(
        collect_most_frequent(
            words.select("contexts", *common_cols), settings.max_words, "worth"
        ),
        collect_most_frequent(
            bigrams.select("previous", *common_cols).filter("count > 1"),
            settings.max_bigrams,
            "worth",
        ),
        collect_most_frequent(
            stems.select("stem", "count", "lean").dropna(), settings.max_words
        ),
        bigrams.count(),
        toxic_share,
        settings.discount,
    )


def _compute_toxic_base_rates(ngrams: DataFrame) -> dict[tuple[str, str], float]:
    """Return the overall toxic share of context and text counts, smoothed to avoid 0 and 1."""
    sums = (
        ngrams.agg(
            *(F.sum(n).alias(n) for n in _CONTEXT_COUNT_COLUMNS + _TEXT_COUNT_COLUMNS)
        )
        .fillna(0)
        .first()
    )
    return {
        (toxic_col, non_toxic_col): (sums[toxic_col] + 0.5)
        / (sums[toxic_col] + sums[non_toxic_col] + 1)
        for toxic_col, non_toxic_col in (_CONTEXT_COUNT_COLUMNS, _TEXT_COUNT_COLUMNS)
    }


def _signed_g_statistic(count_cols: tuple[str, str], base_rate: float) -> Column:
    """Return the G statistic against ``base_rate``, negated if the observed toxic share is lower."""
    toxic_count, non_toxic_count = map(col, count_cols)
    total_count = toxic_count + non_toxic_count

    def g_term(observed: Column, expected_share: float) -> Column:
        return when(
            observed > 0, observed * F.log(observed / (total_count * expected_share))
        ).otherwise(0)

    sign = signum(toxic_count - base_rate * total_count)
    return (
        2
        * sign
        * (g_term(toxic_count, base_rate) + g_term(non_toxic_count, 1 - base_rate))
    )


def _with_polarity(
    ngrams: DataFrame,
    base_rates: dict[tuple[str, str], float],
    neutral: float,
    settings: Settings,
) -> DataFrame:
    """Add each n-gram's polarity (``lean``) and pruning priority (``worth``).

    Polarity is the toxic share of the n-gram's contexts, rescaled so that the base rate maps to
    ``neutral``. It is null unless the difference from the base rate is significant.
    """
    toxic = col("in_toxic") / base_rates[_CONTEXT_COUNT_COLUMNS]
    non_toxic = col("in_ordinary") / (1 - base_rates[_CONTEXT_COUNT_COLUMNS])
    context_g_stat, text_g_stat = (
        _signed_g_statistic(cols, base_rates[cols])
        for cols in (_CONTEXT_COUNT_COLUMNS, _TEXT_COUNT_COLUMNS)
    )
    meets_min_ratio = F.abs(F.log((toxic + 1) / (non_toxic + 1))) >= log(
        settings.min_ratio
    )
    has_text_evidence = signum(context_g_stat) * text_g_stat >= settings.min_evidence
    is_significant = (F.abs(context_g_stat) >= settings.min_evidence) & (
        meets_min_ratio | has_text_evidence
    )
    polarity = when(
        is_significant, neutral * toxic / (neutral * toxic + (1 - neutral) * non_toxic)
    )
    # Boost discriminative n-grams so that they survive pruning.
    priority = col("count") * when(col("lean").isNull(), 1).otherwise(1000)
    return ngrams.withColumn("lean", polarity).withColumn("worth", priority)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, with a unit Gaussian prior at ``prior``."""
    weights = prior.copy()
    for _ in range(100 if 0 < targets.sum() < len(targets) else 0):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (probabilities - targets) + weights - prior
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights
