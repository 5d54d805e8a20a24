import math
import os
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cineshard.llm.decontamination import (
    ContaminationLimits,
    decontaminate,
    find_contamination,
)
from cineshard.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    sorted_tuples,
    generate_text,
    make_df,
)

LONG_ITEM_TEXT = generate_text("item", 40)
BENCHMARK_ITEMS = [
    (10, LONG_ITEM_TEXT),
    (10, LONG_ITEM_TEXT),
    (9, " ".join(LONG_ITEM_TEXT.split()[5:20])),
    (3, "Brief, é item!"),
    (4, "lone"),
    (None, "without any id"),
    (5, None),
    (6, "?!"),
]
ROWS = [
    *edge_case_rows(),
    (
        1,
        f"{generate_text(1, 80)} {LONG_ITEM_TEXT.replace('k', 'K').replace(' ', ', ')}\n{generate_text(2, 9)}",
    ),
    (2, " ".join(LONG_ITEM_TEXT.split()[:9])),
    (3, " ".join(LONG_ITEM_TEXT.split()[9:19])),
    (4, "A BRIEF é item, and lone words without any id; brief É item alone"),
]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, limits):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        width = min(limits.window, math.ceil(len(words) * limits.item_coverage))
        for start in range(len(words) - width + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def make_benchmark_df(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


WORDS = st.lists(st.integers(0, 2), max_size=12)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(WORDS, st.integers(1, 5)), min_size=1, max_size=5), WORDS)
def test_automaton_finds_all_windows_and_longest_matches(items, text):
    automaton = SuffixAutomaton(*zip(*items))

    def contains(item, ngram):
        return any(
            item[start : start + len(ngram)] == ngram for start in range(len(item) + 1)
        )

    assert [length for _, length in automaton.matching_lengths(text)] == [
        max(
            n
            for n in range(end + 1)
            if any(contains(item, text[end - n : end]) for item, _ in items)
        )
        for end in range(1, len(text) + 1)
    ]
    windows = automaton.windows(text)
    actual = {
        (start, end, item_idx)
        for start, end, window, _ in windows
        for item_idx in automaton.items_with(window)
    }
    assert actual == {
        (start, start + width, item_idx)
        for item_idx, (item, width) in enumerate(items)
        for start in range(len(text) - width + 1)
        if contains(item, text[start : start + width])
    }


@pytest.mark.parametrize(
    "limits",
    [
        ContaminationLimits(),
        ContaminationLimits(block_bytes=200),
        ContaminationLimits(13, 0.5),
    ],
)
def test_contamination_matches_brute_force(spark, limits):
    result_df = find_contamination(
        make_documents_df(spark, ROWS),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        limits,
    )
    summary = result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sorted_tuples(summary) == sorted_tuples(
        brute_force(ROWS, BENCHMARK_ITEMS, limits)
    )


def test_automata_are_built_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()
    limits = ContaminationLimits(block_bytes=400)

    def build_on_executor(items, widths):
        assert os.getpid() != driver_pid
        return SuffixAutomaton(items, widths)

    monkeypatch.setattr(
        "cineshard.llm.decontamination.SuffixAutomaton", build_on_executor
    )
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS).repartition(3)
    result_df = find_contamination(make_documents_df(spark, ROWS), benchmark_df, limits)
    summary = result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sorted_tuples(summary) == sorted_tuples(
        brute_force(ROWS, BENCHMARK_ITEMS, limits)
    )


def test_removes_contaminated_spans_and_preserves_clean_documents(spark):
    input_df = make_documents_df(spark, ROWS)
    cleaned_df = decontaminate(input_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert cleaned_df.dtypes == input_df.dtypes
    before = input_df.collect()
    after = cleaned_df.collect()
    changed = {row.doc_id: row for row in after if row not in before}
    assert changed[1].text == f"{generate_text(1, 80)} \n{generate_text(2, 9)}"
    assert changed[4].text == "A , and  words ; brief É item alone"
    assert all(row.n_chars == len(row.text) for row in changed.values())
    unchanged = [row for row in before if row.doc_id not in (1, 3, 4)]
    assert sorted_tuples(row for row in after if row in before) == sorted_tuples(
        unchanged
    )


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    actual = find_contamination(
        make_documents_df(spark, ROWS), make_benchmark_df(spark, [])
    ).collect()
    assert [row.n_hit for row in actual] == [0] * len(ROWS)
    null_row = find_contamination(
        make_documents_df(spark, [(1, None)]), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).first()
    assert (null_row.n_words, null_row.n_hit, null_row.clean_text) == (0, 0, None)
