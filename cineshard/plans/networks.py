"""Graph analysis of actors who have appeared in a movie together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.operators.centrality import co_membership_pagerank
from cineshard.operators.components import connected_components
from cineshard.operators.skew import salted_join
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import materialize
from cineshard.views.catalogue import movie_actor_pairs


def costar_components(spark: SparkSession, data: Data) -> DataFrame:
    """Return each actor's connected component, labelled by its minimum actor name, and its size.

    Components share no movies, so their credits could be stored separately. Linking a movie's
    actors to one representative produces the same components as linking all pairs.
    """
    roles = materialize(movie_actor_pairs(Tables.open(spark, data)))
    representatives = roles.groupBy("movie_id").agg(F.min("actor").alias("source"))
    edges = salted_join(roles, representatives, "movie_id").selectExpr(
        "source", "actor AS target"
    )
    return connected_components(edges).toDF("actor", "component", "component_size")


def actor_influence(
    spark: SparkSession, data: Data, *, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return the co-star count and PageRank of each actor with co-stars. Scores average 1.

    The credits of high-centrality actors are worth replicating to every site.
    """
    roles = movie_actor_pairs(Tables.open(spark, data)).toDF("group", "member")
    return co_membership_pagerank(roles, damping, tolerance).toDF(
        "actor", "costars", "score"
    )
