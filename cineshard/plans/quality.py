"""Data quality reports on what cleaning and joins would silently drop, replace or duplicate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cineshard.functions.cells import list_has_items, records_have_items
from cineshard.functions.measures import total
from cineshard.operators.shaping import (
    constant_rows,
    evaluate_once,
    repartition_for_parallelism,
)
from cineshard.operators.totals import union_and_sum, stack
from cineshard.session import run_concurrently
from cineshard.sources.output import OutputFolder
from cineshard.sources.schemas import id_column
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import materialize

# The semi-structured columns of the raw tables.
LIST_COLUMNS = {
    "movies": ("cities",),
    "queries": (
        "genres",
        "lang",
        "actors",
        "director",
        "cities",
        "country",
        "from_realese_date",
        "production_company",
    ),
}
RECORD_COLUMNS = {
    "movies": (
        "genres",
        "production_companies",
        "production_countries",
        "spoken_languages",
    ),
    "credits": ("cast_list", "crew_list"),
}
_SEMI_STRUCTURED_COLUMNS = {
    table: (*RECORD_COLUMNS.get(table, ()), *LIST_COLUMNS.get(table, ()))
    for table in ("movies", "credits", "queries")
}
_CELL_CLASSES = {
    "null_cells": "cell IS NOT NULL AND cell.has_items IS NULL AND cell.raw_text IS NULL",
    "unreadable_cells": "cell.raw_text IS NOT NULL",
    "empty_cells": "NOT cell.has_items",
    "filled_cells": "cell.has_items",
}

# Per entity: its join key column in each table, and its foreign keys as (child, parent) tables.
_ID_COLUMNS = {
    "user": {"queries": "user_id", "tickets": "user_id", "users": "user_id"},
    "movie": {"tickets": "movie_id", "movies": "movie_id", "credits": "id"},
}
_FOREIGN_KEYS = {
    "user": (("queries", "users"), ("tickets", "users")),
    "movie": (("tickets", "movies"), ("credits", "movies"), ("movies", "credits")),
}


def _profile_cells(tables: Tables, table: str) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``row_id`` and the parse status of each ``cell``.

    The result is materialized so that counting and quarantining share one pass over the raw text.
    It stays small because only unparseable cells retain their ``raw_text`` and row id.
    """
    parse_checks = []
    for name in _SEMI_STRUCTURED_COLUMNS[table]:
        has_items = (
            records_have_items
            if name in RECORD_COLUMNS.get(table, ())
            else list_has_items
        )
        parse_checks.append(has_items(col(name)).alias(f"{name}_has_items"))
    checked_rows = evaluate_once(
        repartition_for_parallelism(tables.raw(table)), ["*"], parse_checks
    )
    unparseable_text_exprs = {
        name: f"if({name}_has_items IS NULL, {name}, NULL)"
        for name in _SEMI_STRUCTURED_COLUMNS[table]
    }
    profile = checked_rows.selectExpr(
        f"nvl2(coalesce({', '.join(unparseable_text_exprs.values())}), {id_column(table)}, NULL) AS row_id",
        *(
            f"struct({name}_has_items AS has_items, {text_expr} AS raw_text) AS {name}"
            for name, text_expr in unparseable_text_exprs.items()
        ),
    )
    cells = materialize(profile).unpivot(
        "row_id", list(_SEMI_STRUCTURED_COLUMNS[table]), "column_name", "cell"
    )
    return cells.withColumn("table_name", lit(table))


def unreadable_cell_report(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Count null, unparseable, empty and populated cells per semi-structured column.

    Unparseable cells are quarantined in the ``unreadable_cells`` table in ``output_dir``.
    """
    tables = Tables.open(spark, data)
    cells = stack(
        run_concurrently(
            spark, lambda table: _profile_cells(tables, table), _SEMI_STRUCTURED_COLUMNS
        )
    )
    key_schema = {"table_name": "string", "column_name": "string"}
    unparseable_cells = cells.select(*key_schema, "row_id", "cell.raw_text").filter(
        "raw_text IS NOT NULL"
    )
    OutputFolder.given_or_new(spark, output_dir, "quarantine").save(
        "unreadable_cells", unparseable_cells
    )

    columns = [
        (table, name)
        for table, names in _SEMI_STRUCTURED_COLUMNS.items()
        for name in names
    ]
    class_counts = [
        count_if(expr(condition)).alias(name)
        for name, condition in _CELL_CLASSES.items()
    ]
    return (
        stack([cells, constant_rows(spark, key_schema, columns)])
        .groupBy(*key_schema)
        .agg(*class_counts)
    )


def _foreign_key_counts(child: str, parent: str) -> Column:
    has_key = col("key").isNotNull()
    joined_row_count = F.sum(when(has_key, col(child) * col(parent)))
    return struct(
        lit(f"{child}_{parent}").alias("link"),
        total(child).alias("child_rows"),
        total(child, where=~has_key).alias("null_key_rows"),
        total(child, where=has_key & (col(parent) == 0)).alias("orphan_rows"),
        total(child, where=has_key & (col(parent) > 1)).alias("multiplied_rows"),
        coalesce(joined_row_count, lit(0)).alias("joined_rows"),
    )


def key_integrity_report(spark: SparkSession, data: Data) -> DataFrame:
    """Count the rows each inner join drops (null or orphan keys) or fans out (duplicate keys).

    All metrics are derived from each table's row count per key, without running the joins.
    """
    tables = Tables.open(spark, data)
    reports = []
    for entity, foreign_keys in _FOREIGN_KEYS.items():
        key_dfs = [
            tables.stored(table).rows.selectExpr(f"{column} AS key", f"1 AS {table}")
            for table, column in _ID_COLUMNS[entity].items()
        ]
        counts = array(
            *(_foreign_key_counts(child, parent) for child, parent in foreign_keys)
        )
        reports.append(
            union_and_sum(key_dfs, ["key"])
            .agg(counts.alias("links"))
            .select(inline("links"))
        )
    return stack(reports)


def tickets_outside_showing_cities(spark: SparkSession, data: Data) -> DataFrame:
    """Return sales of known movies in cities where the catalogue does not list them.

    Fragmentation uses those city lists, so a site may lack a movie that sells in its cities.
    """
    tables = Tables.open(spark, data)
    sales = (
        tables.tickets.filter("movie_id IS NOT NULL AND city IS NOT NULL")
        .groupBy("movie_id", "city")
        .agg(count("*").alias("purchases"), total("number_of_tickets").alias("tickets"))
    )
    screenings = tables.movies("cities").select(
        "movie_id", explode("cities").alias("city")
    )
    unmatched_sales = sales.join(
        screenings.distinct(), ["movie_id", "city"], "left_anti"
    )
    return unmatched_sales.join(tables.movies().distinct(), "movie_id", "left_semi")
