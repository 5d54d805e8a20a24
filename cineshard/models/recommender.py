"""Movie recommendations from a mixture model of user clusters.

A cluster (``taste``) is a distribution of purchases over movies, and each buyer is assigned to the
cluster that maximises the likelihood of their purchases. Clusters are seeded with the buyers of the
best-selling movies and refined by alternating assignment and re-estimation (hard EM). All buyers in
a cluster share one ranking, so their top unseen movies are found exactly without scoring every
buyer against every movie.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    col,
    collect_list,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    zip_with,
)

from cineshard.operators.ranking import top_per_group, with_row_numbers
from cineshard.operators.shaping import constant_rows
from cineshard.operators.skew import salted_join
from cineshard.operators.totals import stack
from cineshard.sources.output import OutputFolder
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import materialize

# Weight of global popularity in each cluster's rates, which keeps small clusters from overfitting.
_POPULARITY_SHARE = 0.3

# Number of top movies per cluster to use as candidates. Enough for all but the heaviest buyers.
SHORTLIST_SIZE = 500

_RECOMMENDATION_SCHEMA = {
    "user_id": "bigint",
    "place": "int",
    "movie_id": "bigint",
    "score": "double",
}


def is_held_out() -> Column:
    """Return whether a user-movie pair is in the 20% holdout set used for evaluation."""
    return expr("pmod(pmod(user_id, 1009) * pmod(movie_id, 1009), 1009) < 200")


def _cluster_array_sql(template: str, tastes: int) -> str:
    """Build a SQL array by formatting ``template`` with each cluster index as ``{taste}``."""
    return f"array({', '.join(template.format(taste=cluster) for cluster in range(tastes))})"


def _estimate_purchase_rates(
    purchases: DataFrame, members: DataFrame, tastes: int
) -> DataFrame:
    """Return each ``movie_id`` with ``rates``, its smoothed share of each cluster's purchases."""
    cluster_counts_sql = _cluster_array_sql("count_if(taste = {taste})", tastes)
    counts = materialize(
        salted_join(purchases, members, "user_id", "left")
        .groupBy("movie_id")
        .agg(F.count("*").alias("buyers"), expr(f"{cluster_counts_sql} AS bought"))
    )
    totals = counts.selectExpr(
        "sum(buyers)", _cluster_array_sql("sum(bought[{taste}])", tastes)
    )
    total_purchases, cluster_totals = totals.first()
    weights = lit([(1 - _POPULARITY_SHARE) / max(total, 1) for total in cluster_totals])
    popularity = col("buyers") * (_POPULARITY_SHARE / total_purchases)
    rates = zip_with(
        "bought", weights, lambda count, weight: count * weight + popularity
    )
    return counts.select("movie_id", rates.alias("rates"))


def _assign_clusters(purchases: DataFrame, rates: DataFrame, tastes: int) -> DataFrame:
    """Return each ``user_id``, its movie count (``bought``) and most likely cluster (``taste``)."""
    log_rates = rates.selectExpr(
        "movie_id", "transform(rates, rate -> ln(rate)) AS odds"
    )
    log_likelihoods = expr(_cluster_array_sql("sum(odds[{taste}])", tastes)).alias(
        "odds"
    )
    return (
        salted_join(purchases, log_rates, "movie_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("bought"), log_likelihoods)
        .selectExpr(
            "user_id",
            "bought",
            "int(array_position(odds, array_max(odds))) - 1 AS taste",
        )
    )


def fit_user_clusters(
    purchases: DataFrame, tastes: int, passes: int
) -> tuple[DataFrame, DataFrame]:
    """Fit each user's cluster (``taste``) and each movie's ``rates`` on distinct purchase pairs."""
    top_movies = (
        purchases.groupBy("movie_id")
        .count()
        .orderBy(desc("count"), "movie_id")
        .take(tastes)
    )
    seeds = [movie_id for movie_id, _ in top_movies]
    # Initialise each user from the least popular best-seller they bought, the most informative one.
    members = (
        purchases.filter(col("movie_id").isin(seeds))
        .groupBy("user_id")
        .agg(F.max(array_position(lit(seeds), col("movie_id")) - 1).alias("taste"))
    )
    rates = _estimate_purchase_rates(purchases, members, len(seeds))
    for _ in range(passes):
        members = materialize(_assign_clusters(purchases, rates, len(seeds)))
        rates = _estimate_purchase_rates(purchases, members, len(seeds))
    return members, rates


def _ranking_order() -> list[Column]:
    return [desc("score"), asc("movie_id")]


def _recommend_from_shortlists(
    members: DataFrame,
    scores: DataFrame,
    purchases: DataFrame,
    places: int,
    shortlist_size: int,
) -> DataFrame:
    """Recommend movies for users whose purchase count plus ``places`` fits within the shortlist."""
    shortlists = (
        top_per_group(scores, ["taste"], _ranking_order(), shortlist_size)
        .groupBy("taste")
        .agg(
            sort_array(collect_list(struct("place", "movie_id", "score"))).alias("best")
        )
        .selectExpr("taste", "best.movie_id AS movies", "best.score AS scores")
    )
    seen = (
        salted_join(purchases, members, "user_id")
        .groupBy("user_id", "taste")
        .agg(collect_list("movie_id").alias("seen"))
    )
    unseen_sql = f"array_except(slice(movies, 1, array_size(seen) + {places}), seen)"
    return (
        salted_join(seen, materialize(shortlists), "taste", hot_in=members)
        .selectExpr(
            "*", f"posexplode(slice({unseen_sql}, 1, {places})) AS (at, movie_id)"
        )
        .selectExpr(
            "user_id",
            "at + 1 AS place",
            "movie_id",
            "element_at(scores, int(array_position(movies, movie_id))) AS score",
        )
    )


def _recommend_from_full_rankings(
    members: DataFrame,
    scores: DataFrame,
    purchases: DataFrame,
    places: int,
    shortlist_size: int,
) -> DataFrame:
    """Recommend movies for any users, keeping purchases and candidates as rows, not arrays."""
    cluster_scores = salted_join(
        scores, members.select("taste").distinct(), "taste", "left_semi"
    )
    ranking = with_row_numbers(
        cluster_scores, ["taste"], _ranking_order()
    ).withColumnRenamed("place", "rank")
    max_rank_sql = f"bought + {places}"
    candidate_ranks = (
        members.selectExpr(
            "*", f"explode(sequence(1L, {max_rank_sql}, {shortlist_size}L)) AS start"
        )
        .repartition("user_id", "start")
        .selectExpr(
            "user_id",
            "taste",
            f"explode(sequence(start, least(start + {shortlist_size - 1}, {max_rank_sql}))) AS rank",
        )
    )
    seen = salted_join(purchases, members, "user_id", "left_semi")
    unseen = candidate_ranks.join(ranking, ["taste", "rank"]).join(
        seen, ["user_id", "movie_id"], "left_anti"
    )
    return top_per_group(unseen, ["user_id"], ["rank"], places).select(
        *_RECOMMENDATION_SCHEMA
    )


def recommend_top_unseen(
    members: DataFrame,
    rates: DataFrame,
    purchases: DataFrame,
    places: int,
    shortlist_size: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Return each user's top ``places`` movies by purchase rate, excluding those already bought.

    These are always within the first ``bought + places`` of the cluster's ranking, so the cost
    scales with the number of purchases. ``shortlist_size`` does not affect the result.
    """
    scores = rates.select("movie_id", posexplode("rates").alias("taste", "score"))
    is_heavy_buyer = col("bought") + places > shortlist_size
    results = [
        _recommend_from_shortlists(
            members.filter(~is_heavy_buyer), scores, purchases, places, shortlist_size
        )
    ]
    if not members.filter(is_heavy_buyer).isEmpty():
        results.append(
            _recommend_from_full_rankings(
                members.filter(is_heavy_buyer),
                scores,
                purchases,
                places,
                shortlist_size,
            )
        )
    return stack(results)


def recommend_movies(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    *,
    places: int = 10,
    tastes: int = 32,
    passes: int = 1,
    hold_out: bool = True,
) -> DataFrame:
    """Return the top ``places`` movies that each buyer has not bought, with their scores.

    With ``hold_out``, 20% of the purchases are treated as not made, so that the model can be
    evaluated by its hits among them. The model is saved as ``user_tastes`` and ``movie_rates``.
    """
    if passes < 1:
        raise ValueError("it takes at least one pass to give every buyer a taste")
    purchases = (
        Tables.open(spark, data)
        .tickets.filter(
            "number_of_tickets > 0 AND user_id IS NOT NULL AND movie_id IS NOT NULL"
        )
        .select("user_id", "movie_id")
    )
    purchases = materialize(
        (purchases.filter(~is_held_out()) if hold_out else purchases).distinct()
    )
    if purchases.isEmpty():
        return constant_rows(spark, _RECOMMENDATION_SCHEMA, [])
    members, rates = fit_user_clusters(purchases, tastes, passes)
    with OutputFolder.given_or_new(
        spark, output_dir, "recommender"
    ).commit() as staging:
        members.write.parquet(staging.path("user_tastes"))
        rates.write.parquet(staging.path("movie_rates"))
    return recommend_top_unseen(members, rates, purchases, places)
