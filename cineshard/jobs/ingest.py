"""Ingest raw CSV files into clean, typed tables.

Raw tables stored in another format, such as a Parquet archive, are first staged as CSV, so that
all input goes through the same loaders and can be passed downstream as a regular CSV source.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cineshard.operators.shaping import constant_rows, repartition_for_parallelism
from cineshard.operators.totals import union_and_sum, deduplicate_with_counts, stack
from cineshard.session import run_concurrently
from cineshard.sources.csv_files import read_csv, read_written_csv, write_csv
from cineshard.sources.output import OutputFolder
from cineshard.sources.schemas import CLEAN, CREDIT_DELIVERIES, RAW, id_column
from cineshard.sources.tables import CLEAN_SUFFIX, LOOKALIKE_TEXTS, Data, Tables
from cineshard.sources.workspace import create_scratch_folder
from cineshard.views.catalogue import base_rows

MERGED_CREDITS = "credits.csv"


def ensure_csv_source(tables: Tables, table_names: Sequence[str]) -> Tables:
    """Return ``tables`` with the named raw tables read from CSV, staging gzipped CSV if needed."""

    def stage_as_csv(name: str) -> DataFrame:
        path = f"{create_scratch_folder(tables.spark).path}/{name}.csv"
        write_csv(repartition_for_parallelism(tables.raw(name)), path, compressed=True)
        return read_csv(tables.spark, path, RAW[name])

    parts = [part for name in table_names for part in tables.raw_parts(name)]
    non_csv = [name for name in parts if tables.raw_format(name) != "csv"]
    staged = dict(
        zip(non_csv, run_concurrently(tables.spark, stage_as_csv, non_csv), strict=True)
    )
    csv_tables = tables.replacing(**staged)
    # DataFrame overrides also take precedence over an earlier run's clean tables in this folder.
    return csv_tables.replacing(**{name: csv_tables.raw(name) for name in table_names})


def _load(spark: SparkSession, data: Data, name: str) -> DataFrame:
    return ensure_csv_source(Tables.open(spark, data), [name]).stored(name).clean()


def load_users(spark: SparkSession, data: Data) -> DataFrame:
    """Load the users files as a typed table, preserving every source row and value."""
    return _load(spark, data, "users")


def load_tickets(spark: SparkSession, data: Data) -> DataFrame:
    """Load the purchase files as a typed table, preserving every source row and value."""
    return _load(spark, data, "tickets")


def load_credits(spark: SparkSession, data: Data) -> DataFrame:
    """Load the credits with parsed actor and director names; unparsable cells become ``['-']``."""
    return _load(spark, data, "credits")


def load_queries(spark: SparkSession, data: Data) -> DataFrame:
    """Load the search logs with parsed lists and a from-year; unparsable cells become ``['-']``."""
    return _load(spark, data, "queries")


def load_movies(spark: SparkSession, data: Data) -> DataFrame:
    """Load the catalogue with name lists, a release year and placeholders for missing values."""
    return _load(spark, data, "movies")


def merge_credit_files(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    *,
    compressed: bool = False,
) -> DataFrame:
    """Union the two credits sources by column name and write the result to ``credits.csv``.

    The files in that folder are gzipped if ``compressed`` is true.
    """
    csv_tables = ensure_csv_source(Tables.open(spark, data), CREDIT_DELIVERIES)
    output = OutputFolder.given_or_new(spark, output_dir, "merged")
    with output.commit() as staging:
        merged_df = stack(map(csv_tables.raw, CREDIT_DELIVERIES))
        write_csv(merged_df, staging.path(MERGED_CREDITS), compressed=compressed)
    return read_written_csv(spark, output.path(MERGED_CREDITS), RAW["credits"])


def write_clean_tables(tables: Tables, output: OutputFolder) -> Tables:
    """Clean the five source tables, write them in one all-or-nothing commit, and return them."""
    with output.commit() as staging:

        def write_table(name: str) -> None:
            tables.stored(name).clean().write.parquet(
                staging.path(f"{name}.{CLEAN_SUFFIX}")
            )

        run_concurrently(tables.spark, write_table, CLEAN)
        tables.lookalike_texts().write.parquet(staging.path(LOOKALIKE_TEXTS))
    return Tables(tables.spark, output.root)


def extract_and_clean(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Write the five cleaned datasets to ``output_dir`` and return row and id counts per table.

    Queries can then use ``output_dir`` as their data source and skip parsing.
    """
    csv_tables = ensure_csv_source(Tables.open(spark, data), list(CLEAN))
    cleaned = write_clean_tables(
        csv_tables, OutputFolder.given_or_new(spark, output_dir, "clean")
    )
    ids_df = stack(
        cleaned.stored(name).rows.selectExpr(
            f"'{name}' AS table_name", f"{id_column(name)} AS id"
        )
        for name in CLEAN
    )
    id_counts_df = deduplicate_with_counts(ids_df, "row_count").selectExpr(
        "table_name",
        "row_count",
        "if(id IS NULL, row_count, 0) AS null_ids",
        "if(id IS NULL, 0, 1) AS distinct_ids",
    )
    table_names_df = constant_rows(
        spark, {"table_name": "string"}, [(name,) for name in CLEAN]
    )
    return union_and_sum([id_counts_df, table_names_df], ["table_name"])


def catalogue_with_credits(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Join every movies row to the people in each of its credits rows; save as ``catalogue``."""
    movie_columns = [name for name in CLEAN["movies"] if name != "movie_id"]
    joined_df = base_rows(Tables.open(spark, data), *movie_columns)
    return OutputFolder.given_or_new(spark, output_dir, "catalogue").save(
        "catalogue", joined_df
    )
