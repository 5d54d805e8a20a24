"""Streaming jobs for ticket purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from cineshard.jobs.ticket_lines import with_ticket_fields
from cineshard.plans.insights.cities import filter_known_locations, with_city_shares
from cineshard.sources.filesystem import FileSystem
from cineshard.sources.output import StagingArea, OutputFolder
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import Snapshots
from cineshard.streaming.batches import (
    RunningTotals,
    apply_each_batch_once,
    read_raw_stream,
)
from cineshard.views.audience import purchases_by_location

# Table of processed message ids, partitioned by sale date and batch.
_LEDGER = "messages"


def stream_ticket_shares(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Add new purchases to ``ticket_totals`` by location and city. Return totals with shares."""
    tables = Tables.open(spark, data)
    output = OutputFolder.given_or_new(spark, output_dir, "ticket-shares")
    keys = {"user_location": "string", "city": "string"}
    totals = RunningTotals(output, "ticket_totals", keys, ("tickets",))

    def process_batch(batch_df: DataFrame, number: int, staging: StagingArea) -> None:
        batch_totals = purchases_by_location(tables.replacing(tickets=batch_df), "city")
        totals.add(filter_known_locations(batch_totals), staging)

    purchases = read_raw_stream(tables, "tickets").select(
        "user_id", "city", "number_of_tickets"
    )
    apply_each_batch_once(purchases, output, process_batch)
    return with_city_shares(totals.read())


def _deduplicate_messages(batch_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Return the batch's distinct messages that are not yet in the ledger.

    A redelivered message keeps its original sale date, so only the partitions for the batch's
    dates are listed and read. The ledger is first semi-joined to the batch's ids, rather than
    anti-joined directly, so that a small batch does not trigger a shuffle of the ledger.
    """
    messages = batch_df.withColumn("sale_date", to_date("sold_at"))
    batch_partitions = (
        messages.selectExpr("concat('sale_date=', sale_date)").distinct().collect()
    )
    existing_partitions = set(output.names_in(_LEDGER)).intersection(
        name for (name,) in batch_partitions
    )
    if not existing_partitions:
        return messages.distinct()
    reader = batch_df.sparkSession.read.schema("message_id bigint").options(
        recursiveFileLookup=True
    )
    processed_ids = reader.parquet(
        *(output.path(f"{_LEDGER}/{name}") for name in sorted(existing_partitions))
    )
    duplicate_ids = processed_ids.join(
        messages.select("message_id").distinct(), "message_id", "left_semi"
    )
    return messages.distinct().join(duplicate_ids, "message_id", "left_anti")


def _append_to_ledger(messages: DataFrame, number: int, staging: StagingArea) -> None:
    folder = staging.scratch_path()
    message_ids = messages.select("message_id", "sale_date").hint(
        "rebalance", "sale_date"
    )
    message_ids.write.partitionBy("sale_date").parquet(folder)
    fs = FileSystem(messages.sparkSession, folder)
    for name in fs.children(folder):
        if name.startswith("sale_date="):
            fs.move(
                f"{folder}/{name}", staging.path(f"{_LEDGER}/{name}/batch={number}")
            )


def stream_daily_city_sales(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Aggregate new point-of-sale messages into ``daily_sales`` by day and city, and return it.

    Invalid messages go to ``quarantine``. Messages may be redelivered arbitrarily late, so
    deduplication cannot use a watermark. Processed ids are tracked in a ledger table, which,
    unlike streaming state, can grow without burdening the executors.
    """
    output = OutputFolder.given_or_new(spark, output_dir, "daily-sales")
    keys = {"sale_date": "date", "city": "string"}
    sales = RunningTotals(output, "daily_sales", keys, ("purchases", "tickets"))
    snapshots = Snapshots()

    def process_batch(batch_df: DataFrame, number: int, staging: StagingArea) -> None:
        new_messages = snapshots.advance(
            with_ticket_fields(_deduplicate_messages(batch_df, output))
        )
        _append_to_ledger(new_messages, number, staging)
        invalid_df = new_messages.filter("malformed").select(*batch_df.columns)
        invalid_df.write.parquet(staging.path(f"quarantine/batch={number}"))
        valid_df = new_messages.filter("NOT malformed")
        sales.add(
            valid_df.selectExpr(
                *keys, "1 AS purchases", "number_of_tickets AS tickets"
            ),
            staging,
        )

    apply_each_batch_once(
        read_raw_stream(Tables.open(spark, data), "ticket_feed"), output, process_batch
    )
    return sales.read()
