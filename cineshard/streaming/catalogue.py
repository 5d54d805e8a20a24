"""Streaming jobs for new catalogue rows and their updates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cineshard.fragments.files import append_to_fragments, read_fragments
from cineshard.fragments.placement import (
    FRAGMENT_KEY,
    build_fragment_rows,
    get_fragments,
)
from cineshard.jobs.corrections import StoredCatalogue
from cineshard.operators.shaping import estimated_bytes
from cineshard.operators.totals import deduplicate_with_counts
from cineshard.sources.output import StagingArea, OutputFolder
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import Snapshots, create_scratch_folder
from cineshard.streaming.batches import (
    apply_each_batch_once,
    read_raw_stream,
    run_stream,
)
from cineshard.views.catalogue import restrict_to_movies

# Config key for the target size of a credits bucket: the bytes scanned to look up one movie.
BUCKET_BYTES_SETTING = "spark.cineshard.streaming.creditBucketBytes"
_BUCKET_BYTES = 256 << 20


def write_credit_buckets(tables: Tables) -> Callable[[DataFrame], DataFrame]:
    """Write the raw credits bucketed by id. Return a function that reads given movies' buckets."""
    spark = tables.spark
    credits = tables.raw("credits")
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(_BUCKET_BYTES)))
    num_buckets = estimated_bytes(credits) // bucket_bytes + 1

    def compute_bucket(id_col: str) -> Column:
        return pmod(xxhash64(id_col), lit(num_buckets)).alias("bucket")

    folder = f"{create_scratch_folder(spark).path}/credits"
    bucketed_df = credits.select("*", compute_bucket("id"))
    bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    stored_df = spark.read.schema(bucketed_df.schema).parquet(folder)

    def read_credit_buckets(movies: DataFrame) -> DataFrame:
        bucket_ids = [
            bucket
            for (bucket,) in movies.select(compute_bucket("movie_id"))
            .distinct()
            .collect()
        ]
        return stored_df.filter(col("bucket").isin(bucket_ids)).drop("bucket")

    return read_credit_buckets


def stream_movies_to_fragments(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Append new movie rows to their target fragments. Return row counts per fragment and movie.

    ``output_dir`` may already contain a deployment of other rows. Credits are snapshotted at the
    start of the run, and each micro-batch reads only the buckets for its own movies.
    """
    tables = Tables.open(spark, data)
    output = OutputFolder.given_or_new(spark, output_dir, "sites")
    fragments = get_fragments(tables.sites)
    snapshots = Snapshots()
    read_credit_buckets = write_credit_buckets(tables)

    def process_batch(batch_df: DataFrame, batch_id: int, staging: StagingArea) -> None:
        batch_tables = tables.replacing(credits=read_credit_buckets(batch_df))
        fragment_rows = build_fragment_rows(
            restrict_to_movies(batch_tables, batch_df), store=snapshots.advance
        )
        append_to_fragments(fragment_rows, fragments, staging)

    movies = read_raw_stream(tables, "movies").drop(
        "overview", "revenue", "tagline", "title"
    )
    apply_each_batch_once(movies, output, process_batch)
    stored_df = read_fragments(spark, output.root, fragments)
    return deduplicate_with_counts(
        stored_df.select(*FRAGMENT_KEY, "movie_id"), "row_count"
    )


def stream_movie_updates(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Merge new updates into the catalogue stored in ``output_dir``, and return it.

    The merge is idempotent, so replaying a batch after a restart is safe.
    """
    tables = Tables.open(spark, data)
    output = OutputFolder.given_or_new(spark, output_dir, "stored-catalogue")
    catalogue = StoredCatalogue.open_or_create(output, tables)
    updates = read_raw_stream(tables, "movie_updates")
    run_stream(
        updates.writeStream.foreachBatch(lambda batch_df, _: catalogue.merge(batch_df)),
        output,
    )
    return catalogue.read()
