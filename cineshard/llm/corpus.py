"""DataFrame helpers for keying documents and avoiding shuffles of their text."""

import pickle

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log2,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from cineshard.operators.shaping import repartition_for_parallelism

# Config key for the Bloom filter size in 64-bit words. Each word is broadcast as one row.
BLOOM_FILTER_WORDS_SETTING = "spark.cineshard.llm.sieveWords"
_DEFAULT_BLOOM_FILTER_WORDS = 1 << 19

# Above this many keys per word, the false positive rate is too high for the filter to help.
_KEYS_PER_WORD = 32

_ROWS_PER_WINDOW = 4096

_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory.

    Also caps Arrow batches at a few megabytes, unless the session already sets a limit.
    With Spark's default, a task can hold several copies of 64 MB of text off-heap.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, str(4 << 20))
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


ROW_KEY_FIELD = "row struct<doc_id: bigint, text_hash: bigint>"


def row_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or not unique.

    Rows share a key only if they have the same id and text.
    """
    return struct(doc_id(), xxhash64(text_bytes()).alias("text_hash")).alias("row")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each document's ``row`` key and its ``text`` as bytes."""
    return repartition_for_parallelism(documents.select("doc_id", "text")).select(
        row_key(), text_bytes()
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows where it is not.

    A subsequent join only needs to shuffle the candidates. ``keys_df`` should be materialized.
    The Bloom filter has a fixed size; if ``keys_df`` would saturate it, all rows are candidates.
    """
    num_words = int(
        df.sparkSession.conf.get(
            BLOOM_FILTER_WORDS_SETTING, str(_DEFAULT_BLOOM_FILTER_WORDS)
        )
    )
    if keys_df.count() > num_words * _KEYS_PER_WORD:
        return df, df.filter(lit(False))
    word_index = pmod(xxhash64(key), lit(num_words))
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {n}) & 63))"
        for n in (46, 52, 58)
    )
    mask = expr(" | ".join(bit_exprs))
    bloom_filter = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("sieve_word"), "left")
    may_match = coalesce("sieve_bits", lit(0)).bitwiseAND(mask) == mask
    return probed.filter(may_match).select(df.columns), probed.filter(
        ~may_match
    ).select(df.columns)


def deduplicate_groups(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Drop all but one document from each duplicate group, preserving all columns.

    ``members`` is a materialized table that maps each ``row`` key in a group of two or more to
    ``keeper``, the key to retain. Ties between rows with that key are broken by a hash of the row.
    """
    keyed = documents.select(row_key(), struct("*").alias("document"))
    candidates, unmatched = split_by_bloom_filter(keyed, members, "row")
    deduplicated = candidates.groupBy("row").agg(
        min_by("document", xxhash64(col("document").cast("string"))).alias("document")
    )
    retained = deduplicated.join(members.filter("row != keeper"), "row", "left_anti")
    return unmatched.unionByName(retained).select("document.*")


def with_offsets(df: DataFrame, order_col: str, size_col: str) -> DataFrame:
    """Add an ``offset`` column: the exclusive prefix sum of ``size_col``, ordered by ``order_col``.

    ``order_col`` must be unique and fairly dense. The single-partition window only processes one
    subtotal per 4,096 values.
    """

    def exclusive_sum(window: Window) -> Column:
        return F.sum(size_col).over(window) - col(size_col)

    blocked = df.withColumn("block", floor(col(order_col) / _ROWS_PER_WINDOW))
    block_totals = blocked.groupBy("block").agg(F.sum(size_col).alias(size_col))
    block_offsets = block_totals.select(
        "block", exclusive_sum(Window.orderBy("block")).alias("offset")
    )
    local_offset = exclusive_sum(Window.partitionBy("block").orderBy(order_col))
    return (
        blocked.join(block_offsets, "block")
        .withColumn("offset", col("offset") + local_offset)
        .drop("block")
    )


def collect_most_frequent(
    df: DataFrame, limit: int, count_col: str = "count"
) -> pa.Table:
    """Collect up to ``limit`` rows with the highest ``count_col``, without splitting ties."""
    band = floor(8 * log2(count_col))
    min_band, total_rows = None, 0
    for band_id, num_rows in sorted(df.groupBy(band).count().collect(), reverse=True):
        total_rows += num_rows
        if total_rows > limit:
            break
        min_band = band_id
    return df.filter(band >= lit(min_band)).toArrow()


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its code. Each worker unpickles it only once."""
    return broadcast_pickled(spark, cloudpickle.dumps(model))


def broadcast_pickled(spark: SparkSession, pickled: bytes) -> Broadcast:
    """Broadcast an already pickled model, deserializing it only where it is used."""
    return spark.sparkContext.broadcast(_PickledPayload(pickled))


class _PickledPayload:
    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
