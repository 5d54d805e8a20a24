"""Check that operators that assign row IDs are deterministic when shuffle files are lost mid-run."""

from cineshard.llm import queries
from cineshard.session import run_concurrently
from tests.llm.support import edge_case_rows, sorted_tuples, generate_text, write_corpus
from tests.support import shuffle_files_vanishing

QUERIES = (
    queries.balanced_shards,
    queries.exact_duplicates,
    queries.packed_sequences,
    queries.stored_token_ids,
)


def test_shuffle_file_loss_does_not_change_results(large_spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        edge_case_rows() + [(n, generate_text(n % 3 and n, 50)) for n in range(200)],
    )

    def run_query(query):
        return sorted_tuples(query(large_spark, corpus_dir).collect())

    baseline = run_concurrently(large_spark, run_query, QUERIES)
    with shuffle_files_vanishing(large_spark):
        assert run_concurrently(large_spark, run_query, QUERIES) == baseline
