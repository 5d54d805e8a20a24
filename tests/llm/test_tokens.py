from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cineshard.llm.grammar import Grammar, compress
from cineshard.llm.token_counts import (
    TokenLookup,
    build_lookup,
    count_tokens,
    get_tokenizer_path,
)
from cineshard.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    sorted_tuples,
    generate_text,
)

REFERENCE_TOKENIZER = Tokenizer.from_file(get_tokenizer_path())
FREQUENT_PIECES = pa.Table.from_pylist(
    [
        {
            "piece": piece.encode(),
            "ids": np.uint32(REFERENCE_TOKENIZER.encode(piece).ids).tobytes(),
        }
        for piece in (" a", "'s", "\n", "漢")
    ]
)
TINY_LOOKUP = TokenLookup(
    Path(get_tokenizer_path()).read_text("utf-8"), FREQUENT_PIECES, cache_entries=8
)
PIECES = (
    *("a", "B", "s", "'", "'s", "'ll", "1", "²", "é", "😀", "漢", ".", "\0", "́"),
    *(" ", " ", "\n", "\t", "\r", "\xa0", "　", "\x1c", "\x85"),
    *("<|endoftext|>", "<|endof", "text|>", "long" * 20),
)
PHRASES = st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=4)
ROWS = edge_case_rows() + [
    (n * 37 % 101, f"It's {generate_text(n, n)} <|endoftext|>") for n in range(80)
]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(PIECES)).map("".join) | st.text(), min_size=1))
def test_both_lookup_tiers_match_reference_tokenizer(texts):
    text_array = pa.array(texts).cast(pa.binary())
    ids, offsets = TINY_LOOKUP.encode(text_array)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )
    assert TINY_LOOKUP.count(text_array).tolist() == np.diff(offsets).tolist()


def test_token_counts_match_reference_without_shuffle(spark):
    documents_df = make_documents_df(spark, ROWS)
    counts_df = count_tokens(documents_df, build_lookup(documents_df, table_entries=50))
    expected = [
        (i, len((text or "").encode()), len(library_ids(text))) for i, text in ROWS
    ]
    assert sorted_tuples(counts_df.collect()) == sorted_tuples(expected)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        build_lookup(
            make_documents_df(spark, []), get_tokenizer_path("word_bpe_49k.json")
        )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(PHRASES, st.integers(1, 20))),
    st.integers(0, 100),
    st.integers(1, 100),
)
def test_grammar_round_trip_and_range_decoding(runs, start, length):
    ids = [token_id for phrase, repeats in runs for token_id in phrase * repeats]
    grammar = Grammar.from_bytes(compress(np.array(ids, np.uint32)).to_bytes())
    assert grammar.decode().tolist() == ids
    assert (
        grammar.decode_range(start, start + length).tolist()
        == ids[start : start + length]
    )


def test_repeated_phrases_compress_to_nested_rules():
    phrase = np.random.default_rng(0).integers(0, 50_000, 300)
    grammar = compress(np.tile(phrase, 200))
    assert grammar.lengths.max() >= 300
    assert len(grammar.to_bytes()) < 0.05 * 2 * 300 * 200


def test_rejects_truncated_grammar():
    with pytest.raises(ValueError):
        Grammar.from_bytes(compress(np.arange(9)).to_bytes()[:-1])


def test_token_files_round_trip_in_doc_id_order(large_spark, tmp_path):
    output_dir = str(tmp_path)
    write_token_files(
        make_documents_df(large_spark, ROWS), output_dir, end_id=0, shard_bytes=2000
    )
    stored_rows = sorted(
        read_token_files(large_spark, output_dir).collect(), key=lambda row: row.start
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    expected = [(doc_id, library_ids(text) + [0]) for doc_id, text in ROWS]
    assert sorted_tuples(
        zip((row.doc_id for row in stored_rows), ids)
    ) == sorted_tuples(expected)
    sorted_doc_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None] * 3 + sorted_doc_ids
    assert [row.start for row in stored_rows] == np.cumsum([0, *map(len, ids)])[
        :-1
    ].tolist()

    chunks = sorted(read_token_range(large_spark, output_dir, 700, 5000).collect())
    assert [token_id for chunk in chunks for token_id in chunk.ids] == sum(ids, [])[
        700:5000
    ]
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(large_spark, ROWS), output_dir, end_id=0)


def test_empty_input_returns_no_counts_or_tokens(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    lookup = build_lookup(empty_df)
    assert count_tokens(empty_df, lookup).collect() == []
    write_token_files(empty_df, str(tmp_path), end_id=0, lookup=lookup)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert read_token_range(spark, str(tmp_path), 0, 10).collect() == []
