import random
from collections import Counter, defaultdict

import pyarrow as pa
from tokenizers import Tokenizer

from cineshard.llm.packing import pack_best_fit, pack_documents, pack_items
from cineshard.llm.token_counts import get_tokenizer_path
from tests.llm.support import make_documents_df, edge_case_rows, make_df

ITEM_SCHEMA = {
    "doc_id": pa.int64(),
    "n_tokens": pa.int64(),
    "source": pa.string(),
    "cluster": pa.int64(),
}


def brute_force(items, capacity):
    bins = []
    for size, source_mask, cluster_mask in items:
        candidate_bins = [
            (capacity - sum(item[0] for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate(bins)
            if sum(item[0] for item in bin_items) + size <= capacity
            and not any(
                item[1] & source_mask or item[2] & cluster_mask for item in bin_items
            )
        ]
        remaining_capacity, bin_id = min(candidate_bins, default=(capacity, len(bins)))
        if not candidate_bins:
            bins.append([])
        bins[bin_id].append((size, source_mask, cluster_mask))
        yield bin_id, capacity - remaining_capacity


def collect_and_validate_bins(chunks, capacity):
    bins = defaultdict(list)
    for chunk in chunks:
        bins[chunk.bin_id].append(chunk)
    assert sorted(bins) == list(range(len(bins)))
    for bin_chunks in bins.values():
        offset = 0
        for chunk in sorted(
            bin_chunks, key=lambda chunk: (chunk.bin_offset, chunk.n_tokens)
        ):
            assert chunk.bin_offset == offset
            offset += chunk.n_tokens
        assert offset <= capacity
        for column in ("source", "cluster"):
            labels = [
                chunk[column] for chunk in bin_chunks if chunk[column] is not None
            ]
            assert len(labels) == len(set(labels))
    return bins


def test_assigns_each_item_to_best_fit_bin_without_conflicts():
    rng = random.Random(0)
    items = [
        (rng.randint(1, 60), rng.choice([0, 1, 1, 2, 4, 8]), rng.choice([0, 0, 1, 2]))
        for _ in range(400)
    ]
    assert pack_best_fit(*zip(*items), 100) == list(brute_force(items, 100))


def test_skips_best_fit_bin_on_conflict():
    assert pack_best_fit([7, 6, 3], [1, 2, 1], [0, 0, 0], 10) == [
        (0, 0),
        (1, 0),
        (1, 6),
    ]


def test_multiple_pools_pack_all_tokens_with_little_padding(large_spark):
    rng = random.Random(1)
    sources = [f"s{n % 20}" if n % 3 else "hot" for n in range(2000)]
    items = [
        (n, rng.randint(1, 150), source, n // 2) for n, source in enumerate(sources)
    ]
    items += [(None, None, None, None), (-1, 0, None, None), (-2, 1000, "hot", None)]
    items += [(-3, 40, None, None)] * 700
    chunks = pack_items(
        make_df(large_spark, items, **ITEM_SCHEMA), 100, pool_size=500
    ).collect()
    token_counts, expected = Counter(), Counter()
    for chunk in chunks:
        token_counts[chunk.doc_id] += chunk.n_tokens
    for doc_id, length, _, _ in items:
        expected[doc_id] += length or 0
    assert dict(token_counts) == dict(expected)
    assert len(chunks) == sum(
        max(1, -(-(length or 0) // 100)) for _, length, _, _ in items
    )
    assert (
        100 * len(collect_and_validate_bins(chunks, 100)) < 1.05 * token_counts.total()
    )


def test_packs_edge_case_documents_without_losing_tokens(spark):
    chunks = pack_documents(make_documents_df(spark, edge_case_rows()), 512).collect()
    collect_and_validate_bins(chunks, 512)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = sum(
        len(tokenizer.encode(text or "").ids) + 1 for _, text in edge_case_rows()
    )
    assert sum(chunk.n_tokens for chunk in chunks) == expected
    assert sum(chunk.piece == 0 for chunk in chunks) == len(edge_case_rows())


def test_empty_input_returns_no_bins(spark):
    assert pack_items(make_df(spark, [], **ITEM_SCHEMA), 100).collect() == []
