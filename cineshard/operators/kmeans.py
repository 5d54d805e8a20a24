"""K-means on sparse vectors of any dimensionality. Points and centroids are both DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    max_by,
    struct,
    when,
)

from cineshard.operators.skew import repeated_join
from cineshard.sources.workspace import Snapshots

_MAX_ITERATIONS = 100

# Reassign a point only if another centroid is closer by more than floating-point error.
_MARGIN = 1e-12


def sparse_kmeans(entries: DataFrame, k: int, tolerance: float = 0.02) -> DataFrame:
    """Assign each ``point`` a ``cluster``. All ``k`` clusters are used if there are enough points.

    ``entries`` must be materialized, with the columns ``point``, ``weight`` (of the point),
    ``dimension`` and ``value``. Iteration stops when the fraction of the total weight that is
    closer to another centroid is at most ``tolerance``.
    """
    state_snapshots = Snapshots()
    centroid_snapshots = Snapshots()
    state = state_snapshots.advance(_init_clusters_by_top_dimension(entries, k))
    with (
        repeated_join(entries, "point") as join_on_point,
        repeated_join(entries, "dimension") as join_on_dimension,
    ):
        for _ in range(_MAX_ITERATIONS):
            weight_if_moved = when(
                ~col("cluster").eqNullSafe(col("nearest")), col("weight")
            )
            totals = state.groupBy("nearest").agg(
                F.count("*"), F.sum("weight"), F.sum(weight_if_moved)
            )
            sizes, weights, moved_weight = [0] * k, [0] * k, 0
            for cluster, count, weight, incoming_weight in totals.collect():
                sizes[cluster], weights[cluster], moved_weight = (
                    count,
                    weight,
                    moved_weight + (incoming_weight or 0),
                )
            if moved_weight <= tolerance * sum(weights):
                break
            assignments = state.select(
                "point", _fill_empty_clusters(state, sizes, weights).alias("cluster")
            )
            weighted_value = col("weight") * col("value")
            means = (
                F.sum(when(col("cluster") == cluster, weighted_value).otherwise(0))
                / max(weight, 1)
                for cluster, weight in enumerate(weights)
            )
            centroids = (
                join_on_point(assignments)
                .groupBy("dimension")
                .agg(array(*means).alias("centre"))
            )
            centroids = centroid_snapshots.advance(centroids)
            distances = _compute_squared_distances(
                join_on_dimension(centroids), centroids, k
            )
            state = state_snapshots.advance(
                _with_nearest_cluster(distances.join(assignments, "point"), weights)
            )
    return state.select("point", "cluster")


def _init_clusters_by_top_dimension(entries: DataFrame, k: int) -> DataFrame:
    """Seed one cluster for each of the top ``k`` dimensions by weighted sum.

    A point is assigned to the one where its value is largest, or to the last if it is in none.
    """
    totals = entries.groupBy("dimension").agg(expr("sum(weight * value) AS mass"))
    top_dims = [
        row.dimension for row in totals.orderBy(desc("mass"), "dimension").take(k)
    ]
    cluster_id = when(lit(False), 0)
    for cluster, dimension in enumerate(top_dims):
        cluster_id = cluster_id.when(col("dimension") == dimension, cluster)
    best_cluster = max_by(
        cluster_id, when(cluster_id.isNotNull(), struct("value", cluster_id))
    )
    return entries.groupBy("point", "weight").agg(
        lit(None).cast("int").alias("cluster"),
        coalesce(best_cluster, lit(k - 1)).alias("nearest"),
        expr("sum(value * value) AS distance"),
    )


def _fill_empty_clusters(
    state: DataFrame, sizes: list[int], weights: list[int]
) -> Column:
    """Return each point's nearest cluster, with outliers reassigned to any empty clusters.

    Updates ``sizes`` and ``weights`` in place.
    """
    cluster = col("nearest")
    if 0 not in sizes:
        return cluster
    for outlier in state.orderBy(desc("distance"), "point").take(len(sizes)):
        if 0 in sizes and sizes[outlier.nearest] > 1:
            empty_cluster = sizes.index(0)
            sizes[empty_cluster], weights[empty_cluster] = 1, outlier.weight
            sizes[outlier.nearest] -= 1
            weights[outlier.nearest] -= outlier.weight
            cluster = when(col("point") == outlier.point, empty_cluster).otherwise(
                cluster
            )
    return cluster


def _compute_squared_distances(
    entries: DataFrame, centroids: DataFrame, k: int
) -> DataFrame:
    """Compute each point's squared ``distances`` to all centroids.

    ``entries`` must already be joined with the ``centre`` column of ``centroids``.
    """
    norms = centroids.selectExpr(
        *(f"sum(pow(centre[{n}], 2))" for n in range(k))
    ).first()
    squared_distances = (
        expr(f"sum(value * (value - 2 * centre[{cluster}]))") + norm
        for cluster, norm in enumerate(norms)
    )
    return entries.groupBy("point", "weight").agg(
        array(*squared_distances).alias("distances")
    )


def _with_nearest_cluster(points: DataFrame, weights: list[int]) -> DataFrame:
    distances = col("distances")
    current_distance = get("distances", "cluster")
    non_empty = [cluster for cluster, weight in enumerate(weights) if weight]
    candidates = (
        struct(distances[n].alias("distance"), lit(n).alias("cluster"))
        for n in non_empty
    )
    best = array_min(array(*candidates))
    nearest = when(
        best["distance"] < current_distance - _MARGIN, best["cluster"]
    ).otherwise(col("cluster"))
    return points.withColumns({"nearest": nearest, "distance": current_distance}).drop(
        "distances"
    )
