"""Storage footprint of a fragment design and the cost of migrating to another design."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, octet_length, zeroifnull

from cineshard.domain import Site
from cineshard.fragments.placement import (
    FILE_COLUMNS,
    FRAGMENT_KEY,
    target_fragments,
    file_value,
    get_fragments,
    mask_excluded_columns,
)
from cineshard.functions.measures import percent
from cineshard.operators.shaping import constant_rows
from cineshard.operators.skew import salted_join
from cineshard.operators.totals import union_and_sum, with_group_total
from cineshard.plans.design.optimizer import optimize_fragment_design
from cineshard.sources.schemas import LIST
from cineshard.sources.tables import Data, Tables, read_sites
from cineshard.views.catalogue import credited_movies


def _column_bytes(name: str) -> Column:
    return octet_length(file_value(name).cast("string"))


def fragment_column_sizes(spark: SparkSession, data: Data) -> DataFrame:
    """Return column sizes for each non-empty fragment, in bytes and as a ``pct`` of the site total.

    Large columns that a site's users rarely query are good candidates for remote storage.
    """
    tables = Tables.open(spark, data)
    people_cols = ("actors", "director")
    credits = (
        tables.stored("credits")
        .clean()
        .groupBy(col("id").alias("movie_id"))
        .agg(
            count("*").alias("rows"),
            *(F.sum(_column_bytes(name)).alias(name) for name in people_cols),
        )
    )
    movies = tables.stored("movies").clean()
    movie_cols = [name for name in FILE_COLUMNS if name not in people_cols]
    sizes = salted_join(movies, credits, "movie_id", hot_in=tables.movies()).select(
        target_fragments(tables.sites).alias("destinations"),
        *((_column_bytes(name) * col("rows")).alias(name) for name in movie_cols),
        *people_cols,
    )
    fragment_sizes = sizes.select(inline("destinations"), *FILE_COLUMNS)
    column_sizes = (
        mask_excluded_columns(
            union_and_sum([fragment_sizes], list(FRAGMENT_KEY)), tables.sites
        )
        .unpivot(list(FRAGMENT_KEY), list(FILE_COLUMNS), "column_name", "bytes")
        .filter("bytes IS NOT NULL")
    )
    with_totals = with_group_total(column_sizes, "bytes", ["site"], "whole")
    return with_totals.withColumn("pct", percent("bytes", "whole")).drop("whole")


def _column_changes(tables: Tables, proposed_sites: Sequence[Site]) -> DataFrame:
    """Return the ``added_columns`` and ``dropped_columns`` of every fragment in either design."""
    old_columns, new_columns = (
        {fragment.key: fragment.columns for fragment in get_fragments(sites)}
        for sites in (tables.sites, proposed_sites)
    )
    changes = [
        (
            *key,
            [
                name
                for name in new_columns.get(key, ())
                if name not in old_columns.get(key, ())
            ],
            [
                name
                for name in old_columns.get(key, ())
                if name not in new_columns.get(key, ())
            ],
        )
        for key in old_columns | new_columns
    ]
    schema = {**FRAGMENT_KEY, "added_columns": LIST, "dropped_columns": LIST}
    return constant_rows(tables.spark, schema, changes)


def redeployment_moves(
    spark: SparkSession, data: Data, proposed_rules: str | None = None
) -> DataFrame:
    """Return each fragment's kept, added and dropped row counts and column changes for a proposal.

    ``proposed_rules`` is the path to a Parquet table with the site_rules schema. If omitted, the
    design returned by ``optimize_fragment_design`` is used.
    """
    tables = Tables.open(spark, data)
    if proposed_rules is None:
        rules = optimize_fragment_design(spark, tables)
    else:
        rules = spark.read.parquet(proposed_rules)
    proposed_sites = read_sites(rules)

    old_fragments = target_fragments(tables.sites)
    new_fragments = target_fragments(proposed_sites)
    row_changes = (
        credited_movies(tables, "release_year", "cities", "spoken_languages")
        .select(old_fragments.alias("old"), new_fragments.alias("new"), "base_rows")
        .selectExpr("*", "explode(array_union(old, new)) AS place")
        .selectExpr(
            "place.*",
            "if(array_contains(old, place) AND array_contains(new, place), base_rows, 0) AS kept",
            "if(array_contains(old, place), 0, base_rows) AS added",
            "if(array_contains(new, place), 0, base_rows) AS dropped",
        )
    )
    change_counts = union_and_sum([row_changes], list(FRAGMENT_KEY))
    return (
        _column_changes(tables, proposed_sites)
        .join(change_counts, list(FRAGMENT_KEY), "left")
        .select(
            *FRAGMENT_KEY,
            *(
                zeroifnull(status).alias(f"{status}_rows")
                for status in ("kept", "added", "dropped")
            ),
            "added_columns",
            "dropped_columns",
        )
    )
