"""Apply the lossy legacy cleaning rules to raw tables, to reconcile results during a migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, col, inline, struct, when

from cineshard.domain import MISSING_ITEM
from cineshard.operators.shaping import evaluate_once, repartition_for_parallelism
from cineshard.operators.totals import stack
from cineshard.sources.cleaning import LEGACY_RULES, RULES, StoredTable
from cineshard.sources.schemas import list_columns
from cineshard.sources.tables import Data, Tables

# Placeholder values that the legacy rules insert into otherwise empty lists.
_PLACEHOLDERS = ("", MISSING_ITEM, "[]")


def _clean_with_legacy_rules(spark: SparkSession, data: Data, table: str) -> DataFrame:
    return StoredTable(
        table, Tables.open(spark, data).raw(table), LEGACY_RULES[table]
    ).clean()


def legacy_request_lists(spark: SparkSession, data: Data) -> DataFrame:
    """Parse request lists by removing spaces and single quotes and splitting on every comma."""
    year_array = when(col("from_year").isNotNull(), array("from_year"))
    return (
        _clean_with_legacy_rules(spark, data, "queries")
        .withColumn("from_year", year_array)
        .withColumnRenamed("from_year", "from_realese_date")
    )


def legacy_credit_names(spark: SparkSession, data: Data) -> DataFrame:
    """Split actors and directors on commas, discarding a cell if any name contains 'None'."""
    return _clean_with_legacy_rules(spark, data, "credits")


def legacy_movie_lists(spark: SparkSession, data: Data) -> DataFrame:
    """Split movie list columns on commas, discarding a cell if any record has a ``None`` value."""
    return _clean_with_legacy_rules(spark, data, "movies").select(
        "movie_id", *list_columns("movies")
    )


def _compare_cleaning_rules(tables: Tables, table: str) -> DataFrame:
    comparison_columns, count_exprs = [], []
    for name in list_columns(table):
        old_items = LEGACY_RULES[table][name].value
        for placeholder in _PLACEHOLDERS:
            old_items = array_remove(old_items, placeholder)
        new_items = array_remove(RULES[table][name].value, MISSING_ITEM)
        comparison_columns.append(
            struct(old_items.alias("old"), new_items.alias("new")).alias(name)
        )
        count_exprs.append(f"""struct(
                '{table}' AS table_name,
                '{name}' AS column_name,
                count(*) AS cells,
                count_if({name}.old != {name}.new) AS differing_cells,
                count_if(array_size({name}.old) != array_size({name}.new)) AS resized_cells
            )""")
    comparison = evaluate_once(
        repartition_for_parallelism(tables.raw(table)), [], comparison_columns
    )
    return comparison.selectExpr(f"array({', '.join(count_exprs)}) AS counts").select(
        inline("counts")
    )


def legacy_cleaning_impact(spark: SparkSession, data: Data) -> DataFrame:
    """Count the cells per list column where the legacy and current rules produce different items.

    ``resized_cells`` counts those where the number of items also differs. If a column has no
    differing cells, reports on it list the same items before and after a migration.
    """
    tables = Tables.open(spark, data)
    return stack(_compare_cleaning_rules(tables, table) for table in LEGACY_RULES)
