"""Streaming jobs for the search log."""

from pyspark.sql import DataFrame, SparkSession

from cineshard.domain import NO_PREFERENCE
from cineshard.operators.arrays import count_items, fill_empty_items
from cineshard.operators.shaping import repartition_for_parallelism
from cineshard.sources.output import StagingArea, OutputFolder
from cineshard.sources.schemas import CLEAN
from cineshard.sources.tables import CLEAN_SUFFIX, Data, Tables
from cineshard.streaming.batches import (
    RunningTotals,
    apply_each_batch_once,
    read_raw_stream,
    run_stream,
)
from cineshard.views.audience import requests_by_location


def stream_clean_queries(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Append new requests to the clean queries table in ``output_dir``, and return that table.

    Spark's file sink keeps a log of committed files, so readers never see a failed batch's output.
    """
    tables = Tables.open(spark, data)
    output = OutputFolder.given_or_new(spark, output_dir, "clean-requests")
    table_name = f"queries.{CLEAN_SUFFIX}"
    requests = repartition_for_parallelism(
        read_raw_stream(tables, "queries"), sized_like=tables.raw("queries")
    )
    clean_df = tables.replacing(queries=requests).stored("queries").clean()
    run_stream(
        clean_df.writeStream.format("parquet").option("path", output.path(table_name)),
        output,
    )
    return output.read(table_name, CLEAN["queries"])


def stream_genre_demand(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Aggregate new requests into ``genre_demand``, which counts mentions by location and genre."""
    tables = Tables.open(spark, data)
    output = OutputFolder.given_or_new(spark, output_dir, "genre-demand")
    keys = {"user_location": "string", "genre": "string"}
    demand = RunningTotals(output, "genre_demand", keys, ("mentions",))

    def process_batch(batch_df: DataFrame, batch_id: int, staging: StagingArea) -> None:
        request_counts = requests_by_location(
            tables.replacing(queries=batch_df), "genres"
        )
        genres = fill_empty_items("genres", NO_PREFERENCE)
        mentions = count_items(
            request_counts, genres, "requests", "genre", by=["user_location"]
        )
        demand.add(mentions.withColumnRenamed("requests", "mentions"), staging)

    apply_each_batch_once(
        read_raw_stream(tables, "queries").select("user_id", "genres"),
        output,
        process_batch,
    )
    return demand.read()
