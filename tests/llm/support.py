"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the columns the operators add.
CONFLICTING_COLUMNS = (
    "row",
    "hash",
    "count",
    "size",
    "kept",
    "keeper",
    "document",
    "found",
    "score",
    "set",
    "shard",
    "n_tokens",
    "cluster",
    "likelihoods",
    "sieve_word",
    "seed",
    "start",
    "a.b c",
)

_SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra", "so", "ti", "vé", "ßu", "do", "zy")


def generate_text(seed, n_words):
    """Generate random text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows():
    """Return (doc_id, text) rows with nulls, blanks, duplicate IDs and texts, and a very long text."""
    duplicate_text = generate_text("shared", 90)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (None, None),
        (None, generate_text("no id", 30)),
        (None, duplicate_text),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, generate_text("same id", 30)),
        (-5, "One\x00TWO 漢字 😀 x"),
        (2**62 + 1, generate_text("long", 60_000)),
    ]


def make_document_table(rows):
    records = [
        (
            doc_id,
            text,
            None if n % 5 == 0 else "xx",
            [None, "hot", "hot", f"s{n % 7}"][n % 4],
        )
        + (None if text is None else len(text),)
        for n, (doc_id, text) in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
    )


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text) rows, adding columns with conflicting names."""
    df = spark.createDataFrame(make_document_table(rows))
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


BENCHMARK_TEXT = generate_text("item", 30)


def write_corpus(corpus_dir, rows, toxic_ids=()):
    table = make_document_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    toxic_labels = pa.array(
        [int(doc_id in toxic_ids) for doc_id, _ in rows], pa.int32()
    )
    pq.write_table(table, corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": table["doc_id"], "toxic": toxic_labels}),
        corpus_dir / "labels.parquet",
    )
    benchmark_table = pa.table(
        {"item_id": [1, 2, None], "text": [BENCHMARK_TEXT, None, "one two"]}
    )
    pq.write_table(benchmark_table, corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def make_df(spark, rows, **types):
    columns = list(zip(*rows)) or [[]] * len(types)
    return spark.createDataFrame(pa.table(list(map(list, columns)), pa.schema(types)))


def sorted_tuples(rows):
    return sorted((tuple(row) for row in rows), key=repr)
