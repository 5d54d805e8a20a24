"""Request routing: which sites can fully serve a request from their local fragments.

A request that omits the year or city filter could match movies that a site does not store, so no
site can fully serve it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from cineshard.fragments.placement import site_rule, site_rules
from cineshard.operators.totals import union_and_sum
from cineshard.sources.tables import Data, Tables
from cineshard.views.audience import requests_by_site

# SQL predicates for each way a site's ``rule`` can fail to cover a request.
_GAP_CONDITIONS = {
    "year_gap": "from_year IS NULL OR from_year < rule.min_year",
    "city_gap": "array_size(cities) = 0 OR array_size(array_except(cities, rule.cities)) > 0",
    "actor_gap": "uses_actors AND NOT rule.keeps_actors",
    "director_gap": "uses_director AND NOT (rule.keeps_director OR rule.director_table)",
}


def count_requests_by_routing_key(tables: Tables) -> DataFrame:
    """Count ``requests`` by ``site`` and the columns that determine routing.

    The routing columns are ``cities``, ``from_year``, ``uses_actors`` and ``uses_director``.
    """
    return requests_by_site(tables, "cities", "from_year", uses=("actors", "director"))


def route_requests(spark: SparkSession, data: Data) -> DataFrame:
    """Count each site's requests by the coverage gaps, if any, in its local fragments."""
    tables = Tables.open(spark, data)
    requests_with_rule = count_requests_by_routing_key(tables).withColumn(
        "rule", site_rule(tables.sites)
    )
    gap_exprs = [f"{condition} AS {gap}" for gap, condition in _GAP_CONDITIONS.items()]
    counts_by_gap = union_and_sum(
        [requests_with_rule.selectExpr("site", *gap_exprs, "requests")],
        ["site", *_GAP_CONDITIONS],
    )
    return counts_by_gap.withColumn("served_locally", ~greatest(*_GAP_CONDITIONS))


def remote_request_fallbacks(spark: SparkSession, data: Data) -> DataFrame:
    """Count the requests each site cannot serve locally, grouped by the fallback sites that can.

    An empty ``able_sites`` means the request requires the full catalogue.
    """
    tables = Tables.open(spark, data)
    any_gap = " OR ".join(_GAP_CONDITIONS.values())
    routed = (
        count_requests_by_routing_key(tables)
        .withColumn("rules", site_rules(tables.sites))
        .selectExpr(
            "site",
            f"sort_array(filter(rules, rule -> NOT ({any_gap})).site) AS able_sites",
            "requests",
        )
    )
    return union_and_sum(
        [routed.filter("NOT array_contains(able_sites, site)")], ["site", "able_sites"]
    )
