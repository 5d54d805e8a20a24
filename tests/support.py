"""Helpers for building small test datasets and comparing results."""

import threading
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cineshard.expected_sql import get_expected_sql, with_parsed_tables
from cineshard.sources.schemas import RAW

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class Stop(Exception):
    """Raised by a test to fail a job at a specific point."""


def write_tables(
    data_dir: Path, files: int = 1, **tables: Sequence[Sequence | Mapping]
) -> str:
    """Append Parquet files to raw tables. Rows are tuples or dicts; omitted columns are null."""
    for name, rows in tables.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in RAW[name].items()}
        )
        records = [
            row if isinstance(row, Mapping) else dict(zip(RAW[name], row))
            for row in rows
        ]
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        for index in range(files):
            part = pa.Table.from_pylist(records[index::files], schema)
            pq.write_table(part, table_dir / "_unfinished")
            (table_dir / "_unfinished").rename(table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


def make_record_cell(*names: str | None, **extra_fields: object) -> str:
    """Return a stringified list of records, one per name."""
    return str(
        [
            {"id": index, **extra_fields, "name": name}
            for index, name in enumerate(names)
        ]
    )


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(
        map(_to_comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _run_duckdb_query(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in RAW:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.execute(statement).fetchall()


def get_expected_rows(data_dir: str, query_name: str) -> Counter:
    """Run a query's reference SQL on the tables in ``data_dir`` and return a multiset of rows."""
    return bag(_run_duckdb_query(data_dir, get_expected_sql(query_name)))


def sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement on the raw and parsed tables in ``data_dir`` and return its rows."""
    return _run_duckdb_query(data_dir, with_parsed_tables(statement))


def apply_column_function(
    spark, function, values: Sequence, dtype: str = "string"
) -> list:
    """Apply a column function to each of ``values`` and collect the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(function(df["value"])).collect()]


@contextmanager
def configured(spark, setting: str, value: object):
    spark.conf.set(setting, str(value))
    try:
        yield
    finally:
        spark.conf.unset(setting)


@contextmanager
def shuffle_files_vanishing(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    executor_id = spark_env.executorId()
    stop_event = threading.Event()

    def drop_map_outputs_periodically():
        for _ in range(20):
            if stop_event.wait(1.0):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(executor_id)

    fault_injector = threading.Thread(target=drop_map_outputs_periodically)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def total_io_megabytes(spark) -> float:
    """Return a local session's cumulative shuffle write, disk spill and output size in MB."""
    metrics = spark.sparkContext._jsc.sc().env().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    metric_names = ("shuffleBytesWritten", "diskBytesSpilled", "bytesWritten")
    return sum(registry.counter(name).getCount() for name in metric_names) / 1e6


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
