"""Check queries with default parameters against Python references on a full sample corpus."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cineshard.llm import queries
from cineshard.llm.token_counts import get_tokenizer_path
from tests.llm.support import sorted_tuples


@pytest.fixture(scope="module")
def texts(sample_dir):
    """Return each document's UTF-8 bytes, keyed by doc_id in ascending order."""
    table = pq.read_table(os.path.join(sample_dir, "documents.parquet")).sort_by(
        "doc_id"
    )
    text_by_id = {
        row["doc_id"]: (row["text"] or "").encode() for row in table.to_pylist()
    }
    assert len(text_by_id) == len(table)
    return text_by_id


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return {
        doc_id: tokenizer.encode(text.decode(), add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def test_shards_have_balanced_sizes_and_contiguous_slots(spark, sample_dir, texts):
    assignments = queries.balanced_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted_tuples(row[:3] for row in assignments) == sorted_tuples(expected)
    shards = [[row for row in assignments if row.shard == shard] for shard in range(8)]
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows))) for rows in shards
    )
    sizes = [sum(row.size for row in rows) for rows in shards]
    assert max(sizes) < 1.02 * min(sizes)


def test_counts_all_near_duplicate_links(spark, sample_dir, texts):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = text.lower().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    actual = {
        row.doc_id: row
        for row in queries.near_duplicate_classes(spark, sample_dir).collect()
    }
    assert actual.keys() == texts.keys() and any(row.n_links for row in actual.values())
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        neighbours = [
            other_id
            for other_id, n in overlaps.items()
            if 9 * n >= 4 * (len(shingles) + len(shingle_sets[other_id]))
        ]
        assert actual[doc_id].n_links == len(neighbours) - 1
        assert {actual[other_id].class_id for other_id in neighbours} == {
            actual[doc_id].class_id
        }


def test_class_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_dir, texts
):
    tokens = {doc_id: [*text.lower().split(), None] for doc_id, text in texts.items()}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    word_counts = Counter(
        token for doc_id in texts.keys() - held_out_ids for token in tokens[doc_id]
    )
    total_tokens = word_counts.total()
    scored_rows = queries.class_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scored_rows) == list(texts)
    for row in scored_rows:
        frequencies = [word_counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(frequencies),
            np.count_nonzero(frequencies),
            total_tokens,
        )
        unigram_score = sum(
            log10((count + 1) / (total_tokens + len(word_counts) + 1))
            for count in frequencies
        )
        assert row.base_score == pytest.approx(unigram_score)
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_removes_exactly_the_bytes_in_duplicate_windows(spark, sample_dir, texts):
    def hash_windows(text):
        return np.fromiter(
            (hash(text[start : start + 400]) for start in range(len(text) - 399)),
            np.int64,
        )

    window_hashes = [hash_windows(text) for text in texts.values()]
    unique_hashes, counts = np.unique(np.concatenate(window_hashes), return_counts=True)
    expected = []
    for (doc_id, text), doc_hashes in zip(texts.items(), window_hashes):
        removed_mask = np.zeros(len(text), bool)
        for start in np.flatnonzero(
            counts[np.searchsorted(unique_hashes, doc_hashes)] > 1
        ):
            removed_mask[start : start + 400] = True
        n_spans = np.count_nonzero(np.diff(removed_mask.astype(int), prepend=0) == 1)
        retained_digest = hashlib.sha256(
            np.frombuffer(text, np.uint8)[~removed_mask]
        ).hexdigest()
        expected.append(
            (doc_id, len(text), int(removed_mask.sum()), int(n_spans), retained_digest)
        )
    assert sorted_tuples(
        queries.repeated_substrings(spark, sample_dir).collect()
    ) == sorted_tuples(expected)


def test_stored_token_ids_match_reference_tokenizer(spark, sample_dir, token_ids):
    expected, offset = [], 0
    for doc_id, ids in token_ids.items():
        stored_ids = np.array([*ids, 0], "<u4")
        expected.append((doc_id, offset, len(stored_ids), zlib.crc32(stored_ids)))
        offset += len(stored_ids)
    assert sorted_tuples(
        queries.stored_token_ids(spark, sample_dir).collect()
    ) == sorted_tuples(expected)


def test_token_counts_match_reference_tokenizer(spark, sample_dir, texts, token_ids):
    expected = [
        (doc_id, len(texts[doc_id]), len(ids), len(ids) > 1024)
        for doc_id, ids in token_ids.items()
    ]
    assert sorted_tuples(
        queries.token_counts(spark, sample_dir).collect()
    ) == sorted_tuples(expected)
