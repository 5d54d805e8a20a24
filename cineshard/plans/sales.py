"""Ticket sales by location, and how purchases relate to user location and search history.

Refunds are purchases with a negative ticket count. Null ticket counts are ignored in sums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    arrays_overlap,
    bit_count,
    bit_or,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    get,
    grouping_id,
    least,
    lit,
    sqrt,
    when,
)

from cineshard.domain import CITIES
from cineshard.functions.measures import total
from cineshard.operators.ranking import top_per_group
from cineshard.operators.shaping import constant_rows
from cineshard.operators.skew import salted_join
from cineshard.operators.totals import (
    union_and_sum,
    stack,
    sum_by_dimension,
    with_group_total,
)
from cineshard.plans.insights.cities import purchase_matrix
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import materialize
from cineshard.views.audience import distinct_user_locations, purchases_by_location
from cineshard.views.catalogue import movie_actor_pairs, movie_genres
from cineshard.views.rollups import Rollups


def top_movies_by_city(
    spark: SparkSession, data: Data, *, places: int = 10
) -> DataFrame:
    """Return the best-selling movies per cinema city. Uncatalogued movies have a null title."""
    tables = Tables.open(spark, data)
    sales = (
        tables.tickets.filter(col("movie_id").isNotNull() & col("city").isin(*CITIES))
        .groupBy("city", "movie_id")
        .agg(total("number_of_tickets").alias("tickets"))
    )
    top_n = materialize(
        top_per_group(sales, ["city"], [desc("tickets"), "movie_id"], places)
    )
    matched_titles = salted_join(
        tables.movie_texts("title"), top_n, "movie_id", "left_semi"
    )
    titles = matched_titles.groupBy("movie_id").agg(F.min("title").alias("title"))
    return top_n.join(titles, "movie_id", "left").select(
        "city", "place", "movie_id", "title", "tickets"
    )


def cinema_sales_totals(spark: SparkSession, data: Data) -> DataFrame:
    """Roll up purchases, tickets and exact distinct buyers per cinema, per city and overall.

    Buyers are encoded as bitmaps of 64 consecutive user ids, which shuffles far fewer rows than
    one row per id.
    """
    tickets = Tables.open(spark, data).tickets.selectExpr(
        "city",
        "cinema_id",
        "shiftright(user_id, 6) AS word",
        "shiftleft(1L, int(user_id & 63)) AS buyers",
        "1 AS purchases",
        "number_of_tickets AS tickets",
    )
    agg_exprs = [
        F.sum("purchases").alias("purchases"),
        F.sum("tickets").alias("tickets"),
        bit_or("buyers").alias("buyers"),
    ]
    rollup_level = get(lit(["cinema", "city", "all"]), bit_count(grouping_id()))
    keys = ["word", "city", "cinema_id"]
    totals = (
        tickets.groupBy(*keys)
        .agg(*agg_exprs)
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(rollup_level.alias("total_level"), *agg_exprs)
        .withColumn("buyers", bit_count("buyers"))
        .drop("word")
    )
    # Ensure there is a grand total row even when there are no purchases.
    grand_total = constant_rows(spark, {"total_level": "string"}, [("all",)])
    return union_and_sum([totals, grand_total], ["total_level", "city", "cinema_id"])


def top_actors_by_tickets(
    spark: SparkSession, data: Data, *, places: int = 10
) -> DataFrame:
    """Return the top actors per user location, ranked by tickets sold for their movies."""
    tables = Tables.open(spark, data)
    sales = purchases_by_location(tables, "movie_id").drop("purchases")
    actor_sales = salted_join(
        movie_actor_pairs(tables), sales, "movie_id", hot_in=tables.credits()
    )
    actor_totals = union_and_sum(
        [actor_sales.drop("movie_id")], ["user_location", "actor"]
    )
    top_n = top_per_group(
        actor_totals, ["user_location"], [desc("tickets"), "actor"], places
    )
    return top_n.select("user_location", "place", "actor", "tickets")


def location_city_independence(spark: SparkSession, data: Data) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for purchases by user location and cinema city.

    A V near 0 indicates no association between where users live and where they buy. The statistics
    are null unless at least two locations and two cities have purchases.
    """
    crosstab = purchase_matrix(Rollups.of(spark, data))
    crosstab = with_group_total(crosstab, "purchases", ["user_location"], "of_location")
    crosstab = with_group_total(crosstab, "purchases", ["city"], "of_city")
    crosstab = with_group_total(crosstab, "of_location", ["city"], "whole")
    expected = col("of_location") / col("whole") * col("of_city")
    summary = crosstab.filter("of_location > 0 AND of_city > 0").agg(
        total("purchases").alias("purchases"),
        F.sum((col("purchases") - expected) ** 2 / expected).alias("chi_square"),
        (array_size(collect_set("user_location")) - 1).alias("free_rows"),
        (array_size(collect_set("city")) - 1).alias("free_columns"),
    )
    min_dof = least("free_rows", "free_columns")
    statistics = {
        "chi_square": col("chi_square"),
        "degrees_of_freedom": col("free_rows") * col("free_columns"),
        "cramers_v": sqrt(col("chi_square") / (col("purchases") * min_dof)),
    }
    return summary.select(
        "purchases",
        *(when(min_dof > 0, expr).alias(name) for name, expr in statistics.items()),
    )


def _search_histories(tables: Tables, genres: DataFrame) -> DataFrame:
    """Collect the all-time ``asked_genres`` and ``asked_cities`` of each user with a request.

    Only catalogue ``genres`` and cities with sales are kept. Other values cannot match a purchase,
    and dropping them bounds the array sizes regardless of how much free text a user submits.
    """
    fields = ["genres", "cities"]
    vocabulary = stack(
        [
            genres.selectExpr("'genres' AS field", "genre AS item"),
            tables.tickets.selectExpr("'cities' AS field", "city AS item"),
        ]
    )
    terms = (
        tables.requests(*fields)
        .unpivot("user_id", fields, "field", "items")
        .select("user_id", "field", explode("items").alias("item"))
    )
    # Both sides are plain scans, so AQE can split skewed partitions without re-parsing the input.
    known_terms = terms.join(
        materialize(vocabulary.distinct()), ["field", "item"], "left_semi"
    )
    user_terms = (
        stack([known_terms, tables.requests()]).filter("user_id IS NOT NULL").distinct()
    )
    return user_terms.groupBy("user_id").agg(
        *(
            collect_list(when(col("field") == name, col("item"))).alias(f"asked_{name}")
            for name in fields
        )
    )


def purchases_matching_requests(spark: SparkSession, data: Data) -> DataFrame:
    """Count purchases per user location whose genre or city is in the buyer's search history."""
    tables = Tables.open(spark, data)
    tickets = tables.tickets.filter("user_id IS NOT NULL").select(
        "user_id", "movie_id", "city"
    )
    genres = movie_genres(tables)
    genres_by_movie = genres.groupBy("movie_id").agg(
        collect_list("genre").alias("genres")
    )
    purchases = salted_join(tickets, genres_by_movie, "movie_id", "left")
    histories = _search_histories(tables, genres)
    conditions = {
        "purchases": lit(True),
        "by_searchers": col("asked_genres").isNotNull(),
        "genre_asked": arrays_overlap("genres", "asked_genres"),
        "city_asked": array_contains("asked_cities", col("city")),
    }
    match_flags = salted_join(
        purchases, histories, "user_id", "left", hot_in=tickets
    ).select(
        "user_id",
        *(condition.cast("int").alias(name) for name, condition in conditions.items()),
    )
    return sum_by_dimension(
        union_and_sum([match_flags], ["user_id"]),
        distinct_user_locations(tables),
        "user_id",
        list(conditions),
    )
