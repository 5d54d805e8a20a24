"""Requests and purchases aggregated by user location.

Requests are grouped by their stored values, which are parsed only after aggregation. A value that
was serialized in several ways therefore appears in several rows, which downstream queries must sum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    grouping,
    lit,
    map_from_arrays,
    to_json,
    when,
)

from cineshard.functions.measures import text_array
from cineshard.operators.shaping import repartition_for_parallelism
from cineshard.operators.skew import salted_join
from cineshard.operators.totals import COPIES, deduplicate_with_counts, sum_by_dimension
from cineshard.sources.tables import Tables


def distinct_user_locations(tables: Tables) -> DataFrame:
    """Return distinct ``user_id`` and ``user_location`` pairs, with row counts in ``copies``."""
    return deduplicate_with_counts(
        tables.users.select("user_id", "user_location").filter("user_id IS NOT NULL")
    )


def requests_by_location(
    tables: Tables, *fields: str, uses: Sequence[str] = ()
) -> DataFrame:
    """Count ``requests`` by ``user_location`` and ``fields``.

    For each field in ``uses``, also group by ``uses_FIELD``, which flags whether it is non-empty.
    """
    queries = tables.stored("queries")
    flags = queries.usage_flags(uses)
    facts = queries.rows.withColumns({**flags, "requests": lit(1)}).select(
        "user_id", *map(queries.source, fields), *flags, "requests"
    )
    totals = sum_by_dimension(
        facts, distinct_user_locations(tables), "user_id", ["requests"]
    )
    return queries.decode(totals, fields, keep=["user_location", *flags, "requests"])


def requests_by_location_per_field(
    tables: Tables, *fields: str, uses: Sequence[str] = ()
) -> DataFrame:
    """Count ``requests`` by ``user_location`` and each of ``fields`` separately, in one pass.

    ``field`` names the field that a row is grouped by; ignore the row's other fields. Rows where
    it is null are grouped by the ``uses_FIELD`` flags instead.
    """
    queries = tables.stored("queries")
    source_cols = {field: queries.source(field) for field in fields}
    flags = queries.usage_flags(uses)
    flagged_df = repartition_for_parallelism(queries.rows).withColumns(flags)
    # Serialize array columns as JSON, which roughly halves the data to shuffle and sort.
    dtypes = dict(queries.rows.dtypes)
    array_cols = [
        column for column in source_cols.values() if dtypes[column].startswith("array")
    ]
    flagged_df = flagged_df.withColumns(
        {column: to_json(column) for column in array_cols}
    )
    joined_df = salted_join(
        flagged_df, distinct_user_locations(tables), "user_id", hot_in=queries.rows
    )
    grouping_sets = [
        ("user_location", *flags),
        *(("user_location", column) for column in source_cols.values()),
    ]
    grouped_field = coalesce(
        *(when(grouping(column) == 0, field) for field, column in source_cols.items())
    )
    totals = joined_df.groupingSets(
        grouping_sets, "user_location", *flags, *source_cols.values()
    ).agg(grouped_field.alias("field"), F.sum(COPIES).alias("requests"))
    totals = totals.withColumns(
        {column: from_json(column, dtypes[column]) for column in array_cols}
    )
    return queries.decode(
        totals, fields, keep=["user_location", "field", *flags, "requests"]
    )


def purchases_by_location(tables: Tables, *columns: str) -> DataFrame:
    """Count ``purchases`` and sum ``tickets`` by ``user_location`` and ``columns``."""
    facts = tables.tickets.selectExpr(
        "user_id", *columns, "1 AS purchases", "number_of_tickets AS tickets"
    )
    return sum_by_dimension(
        facts, distinct_user_locations(tables), "user_id", ["purchases", "tickets"]
    )


def requests_by_site(
    tables: Tables, *fields: str, uses: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`requests_by_location`, by the ``site`` that serves the location."""
    return _map_location_to_site(
        tables, requests_by_location(tables, *fields, uses=uses)
    )


def purchases_by_site(tables: Tables, *columns: str) -> DataFrame:
    """Like :func:`purchases_by_location`, by the ``site`` that serves the location."""
    return _map_location_to_site(tables, purchases_by_location(tables, *columns))


def _map_location_to_site(tables: Tables, df: DataFrame) -> DataFrame:
    site_by_location = {site.home_location: site.name for site in tables.sites}
    site_lookup = map_from_arrays(
        text_array(site_by_location), text_array(site_by_location.values())
    )
    return (
        df.filter(col("user_location").isin(*site_by_location))
        .withColumn("site", site_lookup[col("user_location")])
        .drop("user_location")
    )
