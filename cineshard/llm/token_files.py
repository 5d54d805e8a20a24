"""Read and write token IDs, compressed with one Re-Pair grammar per shard.

The output folder holds two Parquet tables, so Spark can write to any store and retry any task:

- ``shards`` has one row per shard of whole documents: the binary ``grammar``, the ``doc_ids`` and
  their ``doc_lengths``, and the shard's token range within its partition (``part``).
- ``parts`` has the ``offset`` of each partition: the token count of all preceding partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, xxhash64

from cineshard.llm.arrays import prefix_sums
from cineshard.llm.batches import (
    Batches,
    to_list_array,
    to_binary_array,
    chunk_by_text_size,
)
from cineshard.llm.corpus import doc_id, with_offsets
from cineshard.llm.grammar import Grammar, compress
from cineshard.llm.token_counts import build_lookup, tokenizable_text
from cineshard.sources.output import OutputFolder
from cineshard.sources.schemas import to_ddl

_SHARDS_SCHEMA = {
    "part": "bigint",
    "start": "bigint",
    "n_tokens": "bigint",
    "doc_ids": "array<bigint>",
    "doc_lengths": "array<bigint>",
    "grammar": "binary",
}
_PARTS_SCHEMA = {"part": "bigint", "offset": "bigint", "n_tokens": "bigint"}

# Rows are large, so the writer must check the row group size after every row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    *,
    lookup: Broadcast | None = None,
    shard_bytes: int = 2 << 20,
) -> None:
    """Write each document's token IDs followed by ``end_id``, in ascending ``doc_id`` order.

    A shard holds about ``shard_bytes`` of text, or more if its last document is long. Null or empty
    texts produce only ``end_id``. Null IDs sort first, ties are broken by text hash, and duplicate
    rows are all written. Other columns are ignored. Empty input produces a folder with no shards.
    The files are committed together, and existing files are never overwritten.
    """
    spark = documents.sparkSession
    output = OutputFolder(spark, folder)
    output.refuse_existing(["shards", "parts"])
    lookup = lookup or build_lookup(documents)

    def compress_partition(batches: Batches) -> Batches:
        start = 0
        for shard in chunk_by_text_size(batches, shard_bytes):
            ids, bounds = lookup.value.encode(shard["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            shard_bounds = np.array([0, len(shard)])
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "start": [start],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array(shard["doc_id"], shard_bounds),
                    "doc_lengths": to_list_array(np.diff(bounds) + 1, shard_bounds),
                    "grammar": [compress(ids).to_bytes()],
                }
            )
            start += len(ids)

    sorted_docs = documents.select(doc_id(), tokenizable_text()).orderBy(
        "doc_id", xxhash64("text")
    )
    shards = sorted_docs.mapInArrow(compress_partition, to_ddl(_SHARDS_SCHEMA))
    with output.commit() as staging:
        shards.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(staging.path("shards"))
        written_shards = spark.read.schema(to_ddl(_SHARDS_SCHEMA)).parquet(
            staging.path("shards")
        )
        part_sizes = written_shards.groupBy("part").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        with_offsets(part_sizes, "part", "n_tokens").write.parquet(
            staging.path("parts")
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    Token IDs are packed as unsigned little-endian 32-bit integers.
    """

    def decode(batches: Batches) -> Batches:
        for shard, grammar in _deserialize_grammars(batches):
            lengths = shard["doc_lengths"].values.to_numpy()
            bounds = prefix_sums(lengths)
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"].values,
                    "start": shard["start"].as_py() + bounds[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary_array(
                        grammar.decode().astype("<u4", copy=False), 4 * bounds
                    ),
                }
            )

    output = OutputFolder(spark, folder)
    shards = _with_global_offsets(
        output.read("shards", _SHARDS_SCHEMA), _read_parts(output)
    )
    return shards.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per shard.

    Only partitions that overlap the range are read, and only the symbols inside it are expanded.
    """

    def decode(batches: Batches) -> Batches:
        for shard, grammar in _deserialize_grammars(batches):
            shard_start = shard["start"].as_py()
            ids = grammar.decode_range(start - shard_start, stop - shard_start).astype(
                np.int64
            )
            yield pa.record_batch({"start": [max(start, shard_start)], "ids": [ids]})

    def filter_overlapping(df: DataFrame, start_col: str) -> DataFrame:
        end = least(col(start_col) + col("n_tokens"), lit(stop))
        return df.filter(greatest(start_col, lit(start)) < end)

    output = OutputFolder(spark, folder)
    parts = filter_overlapping(_read_parts(output), "offset")
    min_part, max_part = map(lit, parts.agg(F.min("part"), F.max("part")).first())
    shards = output.read("shards", _SHARDS_SCHEMA).filter(
        col("part").between(min_part, max_part)
    )
    overlapping_shards = filter_overlapping(
        _with_global_offsets(shards, parts), "start"
    ).select("start", "grammar")
    return overlapping_shards.mapInArrow(decode, "start bigint, ids array<bigint>")


def _read_parts(output: OutputFolder) -> DataFrame:
    if not output.has("parts"):
        raise FileNotFoundError(f"{output.root} holds no token files")
    return output.read("parts", _PARTS_SCHEMA)


def _with_global_offsets(shards: DataFrame, parts: DataFrame) -> DataFrame:
    """Convert each shard's ``start`` from a partition-relative to a global token offset.

    ``parts`` is small enough to broadcast: it has at most one row per shuffle partition.
    """
    joined = shards.join(broadcast(parts.select("part", "offset")), "part")
    return joined.withColumn("start", col("start") + col("offset"))


def _deserialize_grammars(
    batches: Batches,
) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            yield shard, Grammar.from_bytes(shard["grammar"].as_py())
