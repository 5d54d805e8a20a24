import pyarrow as pa
import pytest

from cineshard.llm import link_counts
from cineshard.llm.chosen_path import SearchConfig
from cineshard.llm.jaccard_join import jaccard_join
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    sorted_tuples,
    generate_text,
    make_df,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if 9 * len(left & right) >= 4 * (len(left) + len(right))
        }
        for left in shingle_sets
    ]
    for (doc_id, _), neighbours in zip(rows, adjacency):
        component = set()
        while component != (
            expanded := neighbours.union(*(adjacency[node] for node in component))
        ):
            component = expanded
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        yield doc_id, min(ids, default=None), len(neighbours) - 1, len(component)


def run_jaccard_join(spark, rows, *args, **kwargs):
    result_df = jaccard_join(make_documents_df(spark, rows), *args, **kwargs)
    return sorted_tuples(
        result_df.select("doc_id", "class_id", "n_links", "class_size").collect()
    )


def make_corpus():
    base = generate_text("base", 300)
    chain = generate_text("chain", 400).split()
    header = generate_text("header", 60)
    return [
        *edge_case_rows(),
        *((n, apply_random_edits(base, n, n % 9)) for n in range(70)),
        *((100 + n, " ".join(chain[8 * n : 8 * n + 100])) for n in range(20)),
        *((200 + n, f"{header} {generate_text(n, 50)}") for n in range(40)),
        *(
            (250 + n, apply_random_edits(generate_text("long", 9000), n, 50))
            for n in range(3)
        ),
        (300, "Two  Words"),
        (301, "two\nwords"),
        (302, "two words more"),
    ]


def test_link_counts_and_components_match_brute_force(spark):
    assert run_jaccard_join(spark, make_corpus()) == sorted_tuples(
        brute_force(make_corpus())
    )


def test_bucket_splitting_and_tiling_preserve_all_links(large_spark):
    actual = run_jaccard_join(
        large_spark, make_corpus(), SearchConfig(bucket_limit=8), tile_bytes=30_000
    )
    assert actual == sorted_tuples(brute_force(make_corpus()))


def test_meets_target_recall_at_similarity_threshold(spark):
    texts = [[f"w{pair}x{word}" for word in range(54)] for pair in range(600)]
    rows = [(pair, " ".join(words)) for pair, words in enumerate(texts)]
    rows += [
        (1000 + pair, " ".join(words[: 44 - pair % 2]))
        for pair, words in enumerate(texts)
    ]
    n_links_by_id = {
        doc_id: n_links for doc_id, _, n_links, _ in run_jaccard_join(spark, rows)
    }
    assert sum(n_links_by_id[pair] for pair in range(0, 600, 2)) >= 0.99 * 300
    assert sum(n_links_by_id[pair] for pair in range(1, 600, 2)) == 0


def test_skips_tiling_for_near_identical_and_partially_overlapping_texts(
    spark, monkeypatch
):
    passage = generate_text("passage", 200)
    texts = [f"{passage} tight{n}" for n in range(300)]
    texts += [f"{passage} {generate_text(n, 80)}" for n in range(300)]
    schema = dict.fromkeys(("neighbourhood", "set", "copies"), pa.int64()) | {
        "text": pa.binary()
    }
    members_df = make_df(
        spark, [(0, n, 2, text.encode()) for n, text in enumerate(texts)], **schema
    )
    original_compare_tiles = link_counts._compare_tiles
    tiled_row_counts = []

    def compare_tiles_spy(tiled_df, *args):
        tiled_row_counts.append(tiled_df.count())
        return original_compare_tiles(tiled_df, *args)

    monkeypatch.setattr(link_counts, "_compare_tiles", compare_tiles_spy)
    links = link_counts.count_links(members_df, 0.8, 5, tile_bytes=100_000).collect()
    assert sorted_tuples(links) == sorted_tuples((n, 2 * 299, 0) for n in range(300))
    assert tiled_row_counts == [0]


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError):
        SearchConfig(recall=1.0)


def test_empty_input_returns_no_rows(spark):
    assert run_jaccard_join(spark, []) == []
