"""Read a raw table as a stream and apply its micro-batches to stored tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cineshard.operators.totals import union_and_sum
from cineshard.sources.csv_files import CsvDialect
from cineshard.sources.output import StagingArea, OutputFolder
from cineshard.sources.schemas import RAW, Schema, to_ddl
from cineshard.sources.tables import Tables

# Config key for the maximum files per micro-batch, which limits the work lost on failure.
FILES_PER_BATCH_SETTING = "spark.cineshard.streaming.filesPerBatch"
_FILES_PER_BATCH = 10_000

# Config key for the trigger interval, such as "1 minute". If set, the job keeps polling for files.
INTERVAL_SETTING = "spark.cineshard.streaming.interval"

# By default Spark silently skips new files with a timestamp over a week older than the latest.
_MAX_FILE_AGE = "100000d"


def read_raw_stream(tables: Tables, name: str) -> DataFrame:
    """Read a raw table's files as a stream, using the table's declared schema.

    All CSV files must have the same header and line ending. The stream fails on the first mismatch.
    """
    spark = tables.spark
    file_format = tables.raw_format(name)
    if file_format is None:
        return tables.raw(name)
    max_files = spark.conf.get(FILES_PER_BATCH_SETTING, str(_FILES_PER_BATCH))
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files, maxFileAge=_MAX_FILE_AGE
    )
    # Use a glob pattern so that the path can be either a single file or a folder.
    path = f"{tables.folder}/{{{name}.{file_format}}}"
    if file_format == "parquet":
        return reader.schema(to_ddl(RAW[name])).parquet(path)
    header = spark.read.text(path, lineSep="\n").first()
    dialect = CsvDialect(header.value if header else ",".join(RAW[name]), RAW[name])
    return dialect.conform(reader.options(**dialect.options).csv(path, dialect.schema))


def run_stream(writer: DataStreamWriter, output: OutputFolder) -> None:
    """Run a stream from its checkpoint in ``output``, by default until all files are processed."""
    interval = output.spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = writer.trigger(**trigger).start(
        checkpointLocation=output.path("_checkpoint")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_each_batch_once(
    stream_df: DataFrame,
    output: OutputFolder,
    batch_fn: Callable[[DataFrame, int, StagingArea], None],
) -> None:
    """Call ``batch_fn`` with each new micro-batch, its id and a staging area to write to.

    Each batch's writes form a single commit labelled with the batch id. Spark replays a batch if
    it stopped before checkpointing it, so batches that are already committed are skipped.
    """

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if not output.has_committed(label):
            with output.commit(label) as staging:
                batch_fn(batch_df, batch_id, staging)

    run_stream(stream_df.writeStream.foreachBatch(apply_once), output)


@dataclass(frozen=True)
class RunningTotals:
    """A stored table of sums, updated incrementally by each micro-batch.

    Micro-batches use the same aggregation code as full tables, so they get adaptive query
    execution and skew handling. A stateful streaming aggregation would get neither.
    """

    output: OutputFolder
    name: str
    keys: Schema
    amounts: tuple[str, ...]

    def read(self) -> DataFrame:
        schema = {**self.keys, **dict.fromkeys(self.amounts, "bigint")}
        return self.output.read(self.name, schema)

    def add(self, subtotals: DataFrame, staging: StagingArea) -> None:
        dfs = [self.read(), subtotals.select(*self.keys, *self.amounts)]
        union_and_sum(dfs, list(self.keys)).write.parquet(staging.path(self.name))
