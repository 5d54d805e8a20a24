"""Flatten the nested records in cast, crew and catalogue columns into separate tables.

Cleaning keeps only names; these queries keep every field.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, posexplode, when

from cineshard.functions.cells import parse_records
from cineshard.operators.shaping import repartition_for_parallelism
from cineshard.operators.totals import union_and_sum, deduplicate_with_counts
from cineshard.sources.tables import Data, Tables

# Mappings from record keys to output column names, per record type.
CAST_COLUMNS = {
    "cast_id": "cast_id",
    "character": "character_name",
    "credit_id": "credit_id",
    "gender": "gender",
    "id": "person_id",
    "name": "name",
    "order": "billing_order",
    "profile_path": "profile_path",
}
CREW_COLUMNS = {
    "credit_id": "credit_id",
    "department": "department",
    "gender": "gender",
    "id": "person_id",
    "job": "job",
    "name": "name",
    "profile_path": "profile_path",
}

# Maps each record column in the movies table to the key that holds its code.
CODE_KEYS = {
    "genres": "id",
    "production_companies": "id",
    "production_countries": "iso_3166_1",
    "spoken_languages": "iso_639_1",
}


def _explode_credit_records(
    tables: Tables, cell: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    records = posexplode(parse_records(col(cell), list(column_mapping))).alias(
        "at", "record"
    )
    return (
        repartition_for_parallelism(tables.raw("credits"))
        .select("id", records)
        .selectExpr(
            "id AS movie_id",
            "at + 1 AS record_no",
            *(f"record.`{key}` AS {column}" for key, column in column_mapping.items()),
        )
    )


def parse_cast_records(spark: SparkSession, data: Data) -> DataFrame:
    """Explode each parseable cast cell into one row per record, with its 1-based position."""
    return _explode_credit_records(Tables.open(spark, data), "cast_list", CAST_COLUMNS)


def parse_crew_records(spark: SparkSession, data: Data) -> DataFrame:
    """Explode each parseable crew cell into one row per record, regardless of job."""
    return _explode_credit_records(Tables.open(spark, data), "crew_list", CREW_COLUMNS)


def movie_record_lookups(spark: SparkSession, data: Data) -> DataFrame:
    """Count occurrences of each (code, name) pair for genres, companies, countries and languages."""
    movies = Tables.open(spark, data).raw("movies")
    distinct_cells = deduplicate_with_counts(
        movies.unpivot([], list(CODE_KEYS), "source_column", "cell"), "records"
    )
    keys = ["name", *sorted(set(CODE_KEYS.values()))]
    records = distinct_cells.select(
        "source_column", "records", inline(parse_records(col("cell"), keys))
    )
    code = coalesce(
        *(
            when(col("source_column") == name, col(key))
            for name, key in CODE_KEYS.items()
        )
    )
    lookup_rows = records.select("source_column", code.alias("code"), "name", "records")
    return union_and_sum([lookup_rows], ["source_column", "code", "name"])
