from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from cineshard.llm.corpus import BLOOM_FILTER_WORDS_SETTING
from cineshard.llm.exact_dedup import drop_exact_copies, find_exact_duplicates
from tests.llm.support import make_documents_df, edge_case_rows, sorted_tuples

ROWS = [
    *edge_case_rows(),
    *((n, "the hot text") for n in range(100, 160)),
    *[(1, "a"), (2, "A"), (3, "a "), (4, "a"), (5, "b")],
]


def brute_force(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id)


def collect_decisions(duplicates_df):
    return sorted_tuples(
        duplicates_df.select("doc_id", "keep_id", "group_size", "kept").collect()
    )


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_keeps_one_row_per_distinct_text(large_spark, keep, choose):
    duplicates_df = find_exact_duplicates(make_documents_df(large_spark, ROWS), keep)
    assert collect_decisions(duplicates_df) == sorted_tuples(brute_force(ROWS, choose))


def test_resolves_hash_collisions_by_comparing_bytes(spark):
    def one_bit_hash(text):
        return (length(text) % 2).cast("string").cast("binary")

    duplicates_df = find_exact_duplicates(
        make_documents_df(spark, ROWS), hash_of=one_bit_hash
    )
    assert collect_decisions(duplicates_df) == sorted_tuples(brute_force(ROWS, min))


@pytest.mark.parametrize("sieve_words", [1, 4096])
def test_deduplication_preserves_full_rows(spark, sieve_words):
    session = spark.newSession()
    session.conf.set(BLOOM_FILTER_WORDS_SETTING, str(sieve_words))
    input_df = make_documents_df(session, ROWS)
    deduplicated_df = drop_exact_copies(input_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == input_df.columns
    assert set(rows) <= set(input_df.collect())
    expected = [
        (doc_id,) for doc_id, _, _, is_kept in brute_force(ROWS, min) if is_kept
    ]
    assert sorted_tuples((row.doc_id,) for row in rows) == sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
