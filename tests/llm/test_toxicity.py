import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from cineshard.llm.corpus import text_bytes
from cineshard.llm.kneser_ney import KneserNeyPair, hashed_bigrams
from cineshard.llm.toxicity import (
    Settings,
    _count_bigrams,
    _fit_language_models,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    sorted_tuples,
    generate_text,
    make_df,
)

# Synthetic insults. The last one is toxic only as a bigram, not as individual words.
INSULTS = ("grobnak", "skarvling", "skarvlish", "wet sock")


def make_text(seed, toxic):
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 100).split()
    for term in ["wet", "sock"] + rng.choices(INSULTS, k=toxic):
        words.insert(
            rng.randrange(len(words)), f"{term} {generate_text(rng.random(), 1)}"
        )
    return " ".join(words)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_text(n, n % 5 == 0)) for n in range(1000)]
    labels = [(n, int(n % 5 == 0)) for n in range(1000)] + [
        (None, 1),
        (3, None),
        (5, 0),
        (5, 1),
    ]
    duplicates = [(2000 + n, "a grobnak with an umbrella") for n in range(30)]
    labels += [(doc_id, 1) for doc_id, _ in duplicates] + [(9001, 0), (9004, 0)]
    return fit_toxicity(
        make_documents_df(spark, rows + duplicates + edge_case_rows()),
        make_labels_df(spark, labels),
    )


def predict_toxicity(spark, model, texts):
    scored_df = score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
    return [row.score >= 0.5 for row in sorted(scored_df.collect())]


def test_accuracy_on_held_out_documents(spark, model):
    labels = [n % 2 == 0 for n in range(200)]
    predictions = predict_toxicity(
        spark, model, [make_text(5000 + n, toxic) for n, toxic in enumerate(labels)]
    )
    assert np.mean(np.equal(predictions, labels)) >= 0.97


def test_rare_ngrams_use_backoff(spark, model):
    expected_by_text = {
        f"{generate_text(1, 20_000)} grobnak {generate_text(2, 20_000)}": True,
        "ka skarvlinesque lo": True,
        "ka with an umbrella lo": False,
        "entirely unseen words": False,
    }
    assert predict_toxicity(spark, model, list(expected_by_text)) == list(
        expected_by_text.values()
    )


def test_context_counts_are_exact(spark):
    rows = [(f"w{n % 300} of the", False) for n in range(600)]
    rows += [(f"w{n} of the", True) for n in range(70)]
    examples_df = make_df(spark, rows, text=pa.string(), toxic=pa.bool_()).repartition(
        3
    )
    bigrams_df = _count_bigrams(examples_df.select(text_bytes(), "toxic")).filter(
        "in_toxic > 1"
    )
    assert sorted_tuples(
        bigrams_df.select("count", "in_toxic", "in_ordinary").collect()
    ) == [(670, 70, 300)]


@pytest.mark.parametrize("toxic_every, copies", [(25, 0), (8, 500)])
def test_common_bigrams_stay_neutral_under_class_imbalance(spark, toxic_every, copies):
    def add_common_bigrams(text):
        return " of the ".join([*generate_text(text, 8).split(), text])

    rows = [
        (n, add_common_bigrams(make_text(n, n % toxic_every == 0))) for n in range(1000)
    ]
    rows += [
        (1000 + n, add_common_bigrams(make_text(99, False))) for n in range(copies)
    ]
    labels = [(n, int(n < 1000 and n % toxic_every == 0)) for n, _ in rows]
    fitted_model = fit_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )
    (nontoxic_log_probs, toxic_log_probs), _ = (
        fitted_model.models.value.log_probabilities(pa.array([b"of the of ka"]))
    )
    assert np.abs(toxic_log_probs - nontoxic_log_probs).max() < 0.5
    texts = [
        add_common_bigrams(f"{generate_text(n, 30)} {'grobnak' * (n % 2)} ka")
        for n in range(2000, 2100)
    ]
    assert predict_toxicity(spark, fitted_model, texts) == [False, True] * 50


def test_moderate_class_association_requires_high_document_frequency(spark):
    def make_document(n):
        extra_words = ["blarg"] * (n % 4 == 0 or n % 5 == 0)
        extra_words += ["topic"] * (40 if n % 200 == 0 else n % 5 == 1)
        parts = (
            f"{generate_text(100 * n + i, 6)} {word}"
            for i, word in enumerate(extra_words, 1)
        )
        return " ".join([*parts, generate_text(100 * n, 30)])

    rows = [(make_document(n), n % 4 == 0) for n in range(1200)]
    class_bigrams = (set(), set())
    for text, label in rows:
        class_bigrams[label].update(pairwise(["", *text.split(), ""]))
    continuation_probs = [
        sum(word == "blarg" for _, word in bigrams) / len(bigrams)
        for bigrams in class_bigrams
    ]
    # Smoothing redistributes the discounted probability mass identically in both models.
    vocab_size = len({word for bigrams in class_bigrams for _, word in bigrams})
    smoothing = (
        Settings.discount
        * vocab_size
        / (len(class_bigrams[0] | class_bigrams[1]) + vocab_size)
    )
    expected = (continuation_probs[1] / continuation_probs[0] + smoothing) / (
        1 + smoothing
    )

    examples_df = make_df(spark, rows, text=pa.string(), toxic=pa.bool_())
    models = _fit_language_models(examples_df.select(text_bytes(), "toxic"), Settings())
    texts = pa.array([b"unseen blarg", b"unseen topic"])
    (nontoxic_log_probs, toxic_log_probs), offsets = models.log_probabilities(texts)
    widespread_ratio, bursty_ratio = np.exp(toxic_log_probs - nontoxic_log_probs)[
        offsets[:-1] + 1
    ]
    assert widespread_ratio == pytest.approx(expected, rel=0.02)
    assert bursty_ratio == pytest.approx(1, abs=0.1)


def test_probabilities_sum_to_one_in_both_models(spark):
    rng = random.Random(0)
    words = ["a", "b", "c", "d", "e"]
    rows = [(n, " ".join(rng.choices(words[n % 2 :], k=9))) for n in range(60)]
    fitted_model = fit_toxicity(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(n, n % 2) for n in range(60)]),
    )
    for context in ("a", "e", "unseen"):
        texts = pa.array(
            [f"{context} {word}" for word in [*words, "unseen", ""]], pa.binary()
        )
        log_probs, offsets = fitted_model.models.value.log_probabilities(texts)
        assert np.exp(log_probs[:, offsets[:-1] + 1]).sum(axis=1) == pytest.approx(
            [1, 1]
        )


def test_word_hash_collision_keeps_probabilities_positive():
    texts = pa.array([b"a b", b"a c"])
    common_hash, next_hash = hashed_bigrams(texts)[1][:2]
    nulls = pa.nulls(2, pa.float64())
    unigrams = {
        "word": [common_hash, common_hash ^ 1 << 40],
        "count": [1, 1],
        "contexts": [1, 1],
    }
    bigrams = {
        "previous": [common_hash.astype(np.int32)],
        "word": [next_hash],
        "count": [500],
    }
    stems = pa.table({"stem": pa.array([], pa.int64()), "lean": nulls[:0]})
    tables = (
        pa.table(unigrams | {"lean": nulls}),
        pa.table(bigrams | {"lean": nulls[:1]}),
        stems,
    )
    log_probs, _ = KneserNeyPair(*tables, 10, 0.1, 0.75).log_probabilities(texts)
    assert (np.isfinite(log_probs) & (log_probs <= 0)).all()


def test_edge_case_rows_are_scored_and_retained(spark, model):
    documents_df = make_documents_df(
        spark, [*edge_case_rows(), (1, make_text(1, True))]
    )
    scores = score_toxicity(documents_df, model).collect()
    assert len(scores) == documents_df.count() and all(
        0 <= row.score <= 1 for row in scores
    )
    nontoxic_rows = [row for row in documents_df.collect() if row.doc_id != 1]
    assert sorted_tuples(drop_toxic(documents_df, model).collect()) == sorted_tuples(
        nontoxic_rows
    )


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)]])
def test_drops_no_documents_when_a_training_class_is_missing(spark, marks):
    documents_df = make_documents_df(
        spark, [(1, "grobnak"), (2, make_text(2, True)), (3, None)]
    )
    fitted_model = fit_toxicity(documents_df, make_labels_df(spark, marks))
    assert drop_toxic(documents_df, fitted_model).count() == 3
    assert score_toxicity(make_documents_df(spark, []), fitted_model).collect() == []
