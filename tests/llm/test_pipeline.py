import os

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cineshard.llm import queries, statements
from tests.llm.support import (
    BENCHMARK_TEXT,
    apply_random_edits,
    edge_case_rows,
    sorted_tuples,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    # "grobnak" is a made-up word that stands in for a toxic term.
    toxic_rows = [
        (500 + n, f"{generate_text(-n, 20)} grobnak {generate_text(n + 0.5, 20)}")
        for n in range(1, 30)
    ]
    rows = [
        *((n, generate_text(n, 200)) for n in range(100)),
        *toxic_rows,
        *edge_case_rows(),
        (600, generate_text(7, 200)),
        (601, apply_random_edits(generate_text(8, 200), 0, 2)),
        (602, f"{generate_text(602, 100)} {BENCHMARK_TEXT}"),
        (603, BENCHMARK_TEXT),
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows, dict(toxic_rows))


def test_pipeline_applies_every_stage(spark, planted_dir, tmp_path):
    packed_rows = corpus_pipeline.run(spark, planted_dir, str(tmp_path)).collect()
    tables = [pq.read_table(f"{planted_dir}/documents.parquet")]
    tables += [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == tables[0].column_names for table in tables)
    ids_by_stage = [set(table["doc_id"].to_pylist()) for table in tables]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(range(501, 530)), {600, 9002}, {601, 9003}, {603}]
    assert not any(
        BENCHMARK_TEXT in (text or "") for text in tables[-1]["text"].to_pylist()
    )
    packed_doc_ids = [(row.doc_id,) for row in packed_rows if row.piece == 0]
    assert sorted_tuples(packed_doc_ids) == sorted_tuples(
        zip(tables[-1]["doc_id"].to_pylist())
    )

    resumed_df = corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    assert sorted_tuples(resumed_df.collect()) == sorted_tuples(packed_rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize("folder", ["planted_dir", "sample_dir"])
@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicates, statements.EXACT_DUPLICATES_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["exact_duplicates", "benchmark_contamination"],
)
def test_queries_match_reference_sql(spark, request, folder, query, statement):
    corpus_dir = request.getfixturevalue(folder)
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.register(
                name, pq.read_table(os.path.join(corpus_dir, f"{name}.parquet"))
            )
        assert sorted_tuples(query(spark, corpus_dir).collect()) == sorted_tuples(
            conn.sql(statement).fetchall()
        )
