"""Exact deduplication by 128-bit content hash, verified byte by byte.

Documents are grouped by hash without shuffling their text. Only texts in groups of two or more are
then re-read and compared. Groups with a hash collision are split by their full text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
    when,
)

from cineshard.llm.corpus import (
    deduplicate_groups,
    row_key,
    split_by_bloom_filter,
    text_bytes,
)
from cineshard.operators.skew import salted_join
from cineshard.sources.workspace import frees_scratch, materialize


def content_hash(text: Column) -> Column:
    """Return the 128-bit MD5 digest. Collisions, even deliberate ones, only affect performance."""
    return unhex(md5(text))


def find_exact_duplicates(
    documents: DataFrame,
    keep: str = "smallest",
    *,
    details: Column | None = None,
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size`` and a ``kept`` flag.

    Among byte-identical texts, the document with the ``"smallest"`` or ``"largest"`` id is kept.
    Null and empty texts are treated as equal. A null id is kept only if its group has no other id.
    If several rows in a group share the kept id, exactly one is kept. Empty input returns no rows.

    ``row`` is the document's key and ``keeper`` is the key of the kept document. Other input
    columns are ignored, but the ``details`` expression is passed through to the output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    details = (lit(0) if details is None else details).alias("details")
    texts = documents.select(row_key(), text_bytes(), details)
    texts = texts.withColumn("hash", hash_of(col("text")))
    rows, groups = _group_by_hash(texts, keep)
    collisions = _find_hash_collisions(texts, rows, groups)
    if not collisions.isEmpty():
        flagged = salted_join(texts, collisions, "hash", "left", hot_in=rows)
        exact_key = when(col("texts") > 1, concat("hash", "text")).otherwise(
            col("hash")
        )
        rows, groups = _group_by_hash(flagged.withColumn("hash", exact_key), keep)
    canonical_key = coalesce("best.row", "row")
    return salted_join(rows, groups, "hash", "left").select(
        "row.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        coalesce(col("best.number") == col("number"), lit(True)).alias("kept"),
        "row",
        canonical_key.alias("keeper"),
        "details",
    )


@frees_scratch
def drop_exact_copies(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, preserving all columns."""
    duplicates = find_exact_duplicates(documents, keep).filter("group_size > 1")
    return deduplicate_groups(
        documents, materialize(duplicates.select("row", "keeper"))
    )


def _group_by_hash(texts: DataFrame, keep: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows with unique ids and no text, and the hash groups with multiple rows."""
    row_id = monotonically_increasing_id().alias("number")
    rows = materialize(texts.select("row", "hash", "details", row_id))
    id_is_null = col("row.doc_id").isNull()
    agg_fn, nulls_last = (
        (F.min, id_is_null) if keep == "smallest" else (F.max, ~id_is_null)
    )
    canonical_row = agg_fn(struct(nulls_last.alias("rank"), "row", "number"))
    groups = rows.groupBy("hash").agg(
        count("*").alias("size"), canonical_row.alias("best")
    )
    return rows, materialize(groups.filter("size > 1"))


def _find_hash_collisions(
    texts: DataFrame, rows: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the hashes shared by more than one distinct text."""
    candidates, _ = split_by_bloom_filter(texts.select("hash", "text"), groups, "hash")
    members = salted_join(
        candidates, groups.select("hash"), "hash", "left_semi", hot_in=rows
    )
    distinct_counts = members.groupBy("hash").agg(count_distinct("text").alias("texts"))
    return materialize(distinct_counts.filter("texts > 1"))
