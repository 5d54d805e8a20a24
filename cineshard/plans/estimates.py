"""Sketch-based estimates that shuffle a few kilobytes per task instead of raw ids and names."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
)

from cineshard.functions.measures import total
from cineshard.operators.shaping import constant_rows
from cineshard.operators.skew import salted_join
from cineshard.operators.totals import COPIES, union_and_sum, deduplicate_with_counts
from cineshard.sources.tables import Data, Tables
from cineshard.views.audience import distinct_user_locations

# 2^14 HyperLogLog buckets: a standard error below 1%, and exact for small counts.
_SKETCH_BITS = 14

# The frequent-items sketch tracks this many names per potential heavy hitter, which keeps the
# count error below one seventh of the minimum share. Spark caps the sketch at one million names.
_TRACKED_PER_HEAVY_HITTER = 22.5
_MAX_TRACKED_NAMES = 1_000_000

# Pre-merge sketches into this many groups so that no single task receives every partial sketch.
_MERGE_GROUPS = 256


def approx_distinct_actors(spark: SparkSession, data: Data) -> DataFrame:
    """Count base rows and estimate distinct actors, per decade and overall (null decade)."""
    tables = Tables.open(spark, data)
    decade = (col("release_year") - col("release_year") % 10).alias("decade")
    movie_decades = deduplicate_with_counts(
        tables.movies("release_year").select("movie_id", decade)
    )
    roles = salted_join(
        tables.credits("actors"), movie_decades, "movie_id", hot_in=tables.credits()
    ).select("decade", COPIES, posexplode_outer("actors").alias("at", "actor"))
    sketches = roles.groupBy("decade").agg(
        total(COPIES, where=coalesce("at", lit(0)) == 0).alias("base_rows"),
        hll_sketch_agg("actor", _SKETCH_BITS).alias("actors"),
    )
    estimates = sketches.rollup("decade").agg(
        F.sum("base_rows").alias("base_rows"),
        hll_sketch_estimate(hll_union_agg("actors")).alias("actors_estimate"),
    )
    # A rollup of empty input produces no grand total row, so add one explicitly.
    return union_and_sum(
        [estimates, constant_rows(spark, {"decade": "int"}, [(None,)])], ["decade"]
    )


def approx_users_per_request_value(
    spark: SparkSession,
    data: Data,
    *,
    fields: Sequence[str] = ("genres", "lang", "cities"),
) -> DataFrame:
    """Count requests and estimate distinct users per location and requested item.

    Many requests from few users indicate a very active account rather than broad demand.
    """
    tables = Tables.open(spark, data)
    requested_items = (
        tables.requests(*fields)
        .unpivot("user_id", list(fields), "field_name", "items")
        .select("user_id", "field_name", explode(array_distinct("items")).alias("item"))
    )
    items_with_location = salted_join(
        deduplicate_with_counts(requested_items, "requests"),
        distinct_user_locations(tables),
        "user_id",
        hot_in=tables.requests(),
    )
    # Spark uses sort-based aggregation for many sketches; a high-cardinality first key is fastest.
    estimates = items_with_location.groupBy("item", "user_location", "field_name").agg(
        F.sum(col("requests") * col(COPIES)).alias("requests"),
        hll_sketch_estimate(hll_sketch_agg("user_id", _SKETCH_BITS)).alias(
            "users_estimate"
        ),
    )
    return estimates.select(
        "user_location", "field_name", "item", "requests", "users_estimate"
    )


def approx_heavy_requested_actors(
    spark: SparkSession, data: Data, *, min_share: float = 0.0075
) -> DataFrame:
    """Return the actors whose estimated share of search log mentions is at least ``min_share``."""
    share_lower_bound = _TRACKED_PER_HEAVY_HITTER / _MAX_TRACKED_NAMES
    if not share_lower_bound < min_share <= 1:
        raise ValueError(
            f"a sketch can only serve a min_share above {share_lower_bound} and up to 1"
        )
    max_items_tracked = ceil(_TRACKED_PER_HEAVY_HITTER / min_share)
    mentions = (
        Tables.open(spark, data)
        .requests("actors")
        .selectExpr("explode(actors) AS actor")
    )
    # Upper bound on how many names can reach min_share, with headroom for sketch overestimates.
    max_candidates = int(2 / min_share)
    partial_sketches = mentions.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(actor, {max_items_tracked}) AS sketch"),
        count("*").alias("mentions"),
    )
    combine_expr = f"approx_top_k_combine(sketch, {max_items_tracked})"
    # Group by a constant because Spark 4.1 fails to combine the sketches of an empty partition.
    top_actors = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_estimate({combine_expr}, {max_candidates}) AS top"),
        F.sum("mentions").alias("total_mentions"),
    )
    return top_actors.select(
        inline("top").alias("actor", "mentions_estimate"), "total_mentions"
    ).filter(col("mentions_estimate") >= min_share * col("total_mentions"))


def approx_user_activity_quantiles(
    spark: SparkSession, data: Data, *, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of requests per user by location, including users with no requests."""
    tables = Tables.open(spark, data)
    activity = distinct_user_locations(tables).join(
        deduplicate_with_counts(tables.requests(), "requests"), "user_id", "left"
    )
    quantiles = percentile_approx(
        coalesce("requests", lit(0)), [percentile / 100 for percentile in percentiles]
    )
    location_quantiles = activity.groupBy("user_location").agg(
        count("*").alias("users"),
        map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
    )
    return location_quantiles.select(
        "user_location",
        explode("quantiles").alias("quantile_pct", "requests_estimate"),
        "users",
    ).select("user_location", "quantile_pct", "users", "requests_estimate")
