"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the previous stage's output and the data folder, which also contains
``labels`` and ``benchmark``. All but the last preserve their input columns, including extra ones.
All handle nulls in any column, empty and very long texts, duplicate rows and empty input, which
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cineshard.llm.corpus import read_table
from cineshard.llm.decontamination import decontaminate
from cineshard.llm.exact_dedup import drop_exact_copies
from cineshard.llm.jaccard_join import drop_near_copies
from cineshard.llm.packing import pack_documents
from cineshard.llm.toxicity import drop_toxic, fit_toxicity
from cineshard.sources.output import OutputFolder
from cineshard.sources.workspace import frees_scratch


@frees_scratch
def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the folder's labelled documents.

    Identical texts get the same prediction.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(*training_tables))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null and empty texts are treated as equal."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates. Blank texts form one cluster."""
    return drop_near_copies(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Null texts stay null."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences. Null or empty texts still get an EOS token."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the folder's ``documents`` and return the final stage's output.

    Each stage's output is written as Parquet under its name and read back by the next stage. Pass
    the ``output_dir`` of an interrupted run to resume it, skipping completed stages.
    """
    output = OutputFolder.given_or_new(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output.has(name):
            output.save(name, stage(spark, docs, sf_dir))
        docs = spark.read.parquet(output.path(name))
    return docs
