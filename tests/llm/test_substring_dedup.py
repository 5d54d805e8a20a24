import random
import re
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from cineshard.llm import substring_dedup
from cineshard.llm.substring_dedup import remove_repeats
from cineshard.llm.suffix_sort import HashedSuffixes, sort_suffixes
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    sorted_tuples,
    generate_text,
)
from tests.support import physical_plan


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                removed_mask[start : start + window] = True
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        yield doc_id, len(text), n_spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def run_substring_dedup(spark, rows, **kwargs):
    result = remove_repeats(make_documents_df(spark, rows), **kwargs).collect()
    return sorted_tuples(
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept)) for row in result
    )


@pytest.mark.parametrize("base, collides", [(0x2545F4914F6CDD1D, False), (1, True)])
def test_suffix_sort_handles_hash_collisions(base, collides):
    text = bytes(random.Random(0).choices(b"\0ab", k=300))
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(300)
    ends = np.full(300, 300)
    group_offsets = np.array([0, 1, 100, 300])
    expected = sorted(
        range(300),
        key=lambda start: (
            np.searchsorted(group_offsets, start, "right"),
            text[start:],
        ),
    )
    hash_order = HashedSuffixes(data, starts, ends, base).merge_sort(group_offsets)
    assert (hash_order.tolist() != expected) == collides
    order, lcp = sort_suffixes(data, starts, ends, group_offsets, base)
    assert order.tolist() == expected
    adjacent_pairs = zip(expected[100:], expected[101:])
    assert lcp[101:].tolist() == [
        len(commonprefix([text[a:], text[b:]])) for a, b in adjacent_pairs
    ]


def test_removes_only_duplicate_substrings_of_at_least_400_bytes(spark):
    rng = random.Random(1)
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399)
    )
    base_text = generate_text("base", 600)
    rows = [
        *edge_case_rows(),
        (1, f"<{at_threshold}>{generate_text(1, 50)}[{below_threshold}]"),
        (2, f"({below_threshold}){generate_text(2, 50)}{at_threshold}"),
        (3, at_threshold[:200]),
        (4, at_threshold[200:]),
        (5, "x" * 400),
        (6, "y" * 401),
        (7, "é漢 " * 3000),
        (8, f"{generate_text(3, 100)}|{generate_text(4, 20)}|{generate_text(3, 100)}"),
        *((10 + n, apply_random_edits(base_text, n, 8)) for n in range(4)),
    ]
    assert run_substring_dedup(spark, rows) == sorted_tuples(brute_force(rows, 400))


@pytest.mark.parametrize("window, group_limit", [(1, 1000), (14, 1000), (24, 3)])
def test_highly_repetitive_text_matches_brute_force(large_spark, window, group_limit):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 120)))) for n in range(40)]
    rows += [
        (n, f"{rows[n][1][:9]}a common line of text{generate_text(n, 3)}")
        for n in range(30)
    ]
    actual = run_substring_dedup(
        large_spark, rows, window=window, group_limit=group_limit
    )
    assert actual == sorted_tuples(brute_force(rows, window))


def test_hot_key_segments_are_selected_once_per_level(spark, monkeypatch):
    plans = []
    original_materialize = substring_dedup.materialize

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(substring_dedup, "materialize", materialize_spy)
    rows = [(n, generate_text("copied", 150)) for n in range(30)] + [
        (30, generate_text("alone", 150))
    ]
    assert run_substring_dedup(spark, rows, group_limit=10) == sorted_tuples(
        brute_force(rows, 400)
    )
    # Expect two semi joins: one for duplicate seeds and one for hot seeds (oversized groups).
    assert (
        len(re.findall(r"\[seed#\d+L\], \[seed#\d+L\], LeftSemi", "".join(plans))) == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []
