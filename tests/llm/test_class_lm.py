import random
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from cineshard.llm.class_lm import Settings, fit_class_model, score_documents
from tests.llm.support import make_documents_df, edge_case_rows, generate_text


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def brute_force(training_rows, rows, model):
    """Compute reference scores from raw counts, using the model's word-to-class assignments."""
    words = sorted({word for _, text in rows for word in tokenize(text)[:-1]})
    unit_ids, _ = model.common_words.value.look_up(pa.array(words))
    class_by_word = dict(zip(words, model.class_of_unit[unit_ids].tolist())) | {None: 0}
    word_counts = Counter(word for _, text in training_rows for word in tokenize(text))
    transition_counts = Counter()
    class_counts = Counter()
    class_vocab_sizes = Counter()
    for _, text in training_rows:
        transition_counts.update(pairwise([0, *map(class_by_word.get, tokenize(text))]))
    for word, count in word_counts.items():
        class_counts[class_by_word[word]] += count
        class_vocab_sizes[class_by_word[word]] += word is not None
    alpha = model.smoothing
    n_classes = len(model.transitions)
    total_tokens = word_counts.total()
    for doc_id, text in rows:
        tokens, score = tokenize(text), 0.0
        for prev_word, word in pairwise([None, *tokens]):
            a = class_by_word[prev_word]
            b = class_by_word[word]
            score += log10(
                (transition_counts[a, b] + alpha)
                / (class_counts[a] + alpha * n_classes)
            )
            score += log10(
                (word_counts[word] + alpha)
                / (class_counts[b] + alpha * (class_vocab_sizes[b] + 1))
            )
        unigram_score = sum(
            log10((word_counts[word] + 1) / (total_tokens + len(word_counts) + 1))
            for word in tokens
        )
        yield doc_id, len(tokens), sum(
            word_counts[word] > 0 for word in tokens
        ), unigram_score, score


@pytest.mark.parametrize("broadcast_words", [100, 1 << 19])
def test_scores_match_brute_force(large_spark, broadcast_words):
    training_rows = edge_case_rows() + [(n, generate_text(n, 40)) for n in range(30)]
    rows = training_rows + [
        (100 + n, f"{generate_text(-n, 50 + n)} Unseen{n}") for n in range(1, 6)
    ]
    settings = Settings(
        classes=6, clustered_words=50, sweeps=1, broadcast_words=broadcast_words
    )
    model = fit_class_model(make_documents_df(large_spark, training_rows), settings)
    scored_rows = (
        score_documents(make_documents_df(large_spark, rows), model)
        .drop("perplexity")
        .collect()
    )
    results = (scored_rows, brute_force(training_rows, rows, model))
    for actual, expected in zip(
        *(sorted(result, key=lambda row: repr(row[:3])) for result in results)
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=1e-9)
    assert len(scored_rows) == len(rows)


def test_exchange_clustering_separates_parts_of_speech(spark):
    rng = random.Random(0)
    word_groups = [
        [f"{role}{n}" for n in range(12)] for role in ("subject", "verb", "object")
    ]
    texts = [
        [rng.choice(group) for _ in range(10) for group in word_groups]
        for _ in range(220)
    ]
    training_rows = [(n, " ".join(words)) for n, words in enumerate(texts[20:])]
    model = fit_class_model(
        make_documents_df(spark, training_rows), Settings(classes=6)
    )
    look_up = model.common_words.value.look_up
    classes = [
        set(model.class_of_unit[look_up(pa.array(group, pa.binary()))[0]])
        for group in word_groups
    ]
    assert sum(map(len, classes)) == len(set.union(*classes))

    held_out = [(0, " ".join(words)) for words in texts[:20]]
    shuffled = [(1, " ".join(rng.sample(words, len(words)))) for words in texts[:20]]
    for row in score_documents(
        make_documents_df(spark, held_out + shuffled), model
    ).collect():
        assert (row.score > row.base_score + 10) == (row.doc_id == 0)


def test_fits_and_scores_empty_input(spark):
    model = fit_class_model(make_documents_df(spark, []), Settings(sweeps=1))
    assert (model.tokens, model.types) == (0, 0)
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    row = score_documents(make_documents_df(spark, [(1, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert np.isfinite(row.score) and row.score < 0
