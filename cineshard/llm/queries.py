"""Queries that apply each operator to a data folder and return one summary row per document.

The folder contains the ``documents``, ``labels`` and ``benchmark`` tables as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from cineshard.llm.class_lm import fit_class_model, score_documents
from cineshard.llm.corpus import read_table, text_bytes
from cineshard.llm.decontamination import find_contamination
from cineshard.llm.exact_dedup import find_exact_duplicates
from cineshard.llm.jaccard_join import jaccard_join
from cineshard.llm.packing import pack_documents
from cineshard.llm.sharding import SlotMapStore, assign_shards
from cineshard.llm.substring_dedup import remove_repeats
from cineshard.llm.token_counts import count_tokens
from cineshard.llm.token_files import read_token_files, write_token_files
from cineshard.llm.toxicity import fit_toxicity, score_toxicity
from cineshard.sources.workspace import new_output_path


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC32 of ``doc_id`` modulo ``num_folds`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def balanced_shards(spark: SparkSession, data: str) -> DataFrame:
    """Assign each document a ``shard``, out of eight balanced by bytes, and a ``slot`` within it."""
    assignments = assign_shards(
        read_table(spark, data, "documents"), 8, SlotMapStore(spark)
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def near_duplicate_classes(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, data, "documents")).drop("row", "keeper")


def class_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log10 probability under a class model trained on 6/7 of the corpus."""
    documents = read_table(spark, data, "documents")
    held_out = in_fold(7, 2)
    model = fit_class_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels to measure accuracy."""
    documents = read_table(spark, data, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity(documents, read_table(spark, data, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_substrings(spark: SparkSession, data: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return removal statistics per document."""
    return remove_repeats(read_table(spark, data, "documents"), window=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, data: str) -> DataFrame:
    """Write token files with end-of-document id 0, read them back and checksum each document."""
    folder = new_output_path(spark, "tokens")
    write_token_files(read_table(spark, data, "documents"), folder, end_id=0)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def benchmark_contamination(spark: SparkSession, data: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram or by an entire shorter item."""
    tables = (read_table(spark, data, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 1,024-token context."""
    counts = count_tokens(read_table(spark, data, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > 1024)


def packed_sequences(spark: SparkSession, data: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's placement."""
    return pack_documents(read_table(spark, data, "documents"), capacity=2048)


def exact_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the one with the largest id as kept."""
    documents = read_table(spark, data, "documents")
    duplicates = find_exact_duplicates(
        documents, "largest", details=sha2(text_bytes(), 256)
    )
    return duplicates.drop("row", "keeper").withColumnRenamed("details", "text_sha256")
