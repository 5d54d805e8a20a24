"""PageRank on the co-membership graph, where members that share a group are connected."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrays_zip,
    col,
    expr,
    lit,
    transform,
    zip_with,
)

from cineshard.operators.co_membership import build_weighted_groups
from cineshard.operators.group_sums import from_blocks, group_sums, to_blocks
from cineshard.sources.workspace import Snapshots, frees_scratch

# Safety limit: at damping 0.85, conjugate gradient needs at most four iterations per digit.
_MAX_PASSES = 500


@frees_scratch
def co_membership_pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return the ``degree`` and PageRank ``score`` of each ``member`` that has neighbours.

    ``memberships`` must contain distinct, non-null (``group``, ``member``) rows. The scores solve
    score(a) = 1 - damping + damping * sum(score(b) / degree(b)) over the neighbours b of a, each
    with a relative error of at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    network, members = build_weighted_groups(memberships)
    scores = _compute_scores(network, damping, tolerance)
    return scores.join(members, "member_id").select("member", "degree", "score")


def _compute_scores(network: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute scores by solving (D - damping * A) x = 1 - damping for x = score / degree.

    The inverse of this matrix is non-negative and maps (1 - damping) * degree to 1. Residuals
    within t * (1 - damping) * (1 + min(x) * degree) therefore bound the error in every x by
    t * (x + true x). Scaling the bound by degree avoids extra iterations for high-degree nodes.
    """
    initial_state = network.groupBy("member_id").agg(
        expr("sum(weight * (group_size - 1)) AS degree"),
        F.sum("weight").alias("own_weight"),
        lit(1.0 - damping).alias("residual"),
    )
    product = _map_members(
        lambda degree, own_weight, value, sums: degree * value
        - damping * (sums - own_weight * value),
        "degree",
        "own_weight",
        "direction",
        "sums",
    )
    with group_sums(network) as compute_sums:

        def matvec(state: DataFrame) -> DataFrame:
            sums = compute_sums(state.select("block", col("direction").alias("values")))
            return (
                state.join(sums.hint("merge"), "block")
                .withColumn("image", product)
                .drop("sums")
            )

        residual_tolerance = (1 - damping) * tolerance / (2 + tolerance)
        solution = _solve_conjugate_gradient(
            to_blocks(initial_state), matvec, residual_tolerance
        )
    return from_blocks(solution, "degree", "x").selectExpr(
        "member_id", "degree::bigint AS degree", "x * degree AS score"
    )


def _map_members(func: Callable[..., Column], *array_cols: str) -> Column:
    """Apply ``func`` element-wise across a block's ``array_cols``, giving one value per member."""
    return transform(
        arrays_zip(*array_cols), lambda x: func(*(x[name] for name in array_cols))
    )


def _solve_conjugate_gradient(
    initial_state: DataFrame, matvec: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Solve a symmetric system by conjugate gradient and add the solution as column ``x``.

    ``initial_state`` holds the matrix diagonal in ``degree`` and the right-hand side in
    ``residual``. ``matvec`` adds ``image``, the product of the matrix and ``direction``. All
    vectors are stored in blocks. The solver stops when every residual is within
    ``tolerance`` * (1 + min(x) * degree), which takes far fewer iterations than power iteration.

    Search directions dominate the shuffle, so they are cast to single precision. No accuracy is
    lost, since ``x`` and the residual are both updated with the rounded direction.
    """
    snapshots = Snapshots()
    initial_cols = {
        "x": array_repeat(lit(0.0), array_size("degree")),
        "direction": zip_with("residual", "degree", lambda a, b: (a / b).cast("float")),
    }
    state = snapshots.advance(initial_state.withColumns(initial_cols))
    prev_min_x = 0.0
    for _ in range(_MAX_PASSES):
        state = snapshots.advance(matvec(state))
        members = from_blocks(state, "degree", "x", "residual", "direction", "image")
        max_residual, min_x, norm, curvature, cross_term, product_norm = (
            members.selectExpr(
                f"coalesce(max(abs(residual) / (1 + {prev_min_x}D * degree)), 0)",
                "coalesce(min(x), 0)",
                "sum(residual * residual / degree)",
                "sum(direction * image)",
                "sum(residual * image / degree)",
                "sum(image * image / degree)",
            ).first()
        )
        if max_residual <= tolerance and max_residual * prev_min_x <= tolerance * min_x:
            return state
        prev_min_x = max(min_x, 0.0)
        alpha = norm / curvature
        # Derive the next residual norm from these sums to avoid an extra pass over the data.
        beta = max(
            1 - (2 * alpha * cross_term - alpha * alpha * product_norm) / norm, 0.0
        )
        state = _apply_step(state, alpha, beta)
    raise ArithmeticError(f"no convergence in {_MAX_PASSES} passes")


def _apply_step(state: DataFrame, alpha: float, beta: float) -> DataFrame:
    updates = {
        "x": zip_with("x", "direction", lambda x, direction: x + alpha * direction),
        "residual": zip_with(
            "residual", "image", lambda r, product: r - alpha * product
        ),
    }
    direction = _map_members(
        lambda residual, degree, prev_direction: residual / degree
        + beta * prev_direction,
        "residual",
        "degree",
        "direction",
    ).cast("array<float>")
    return state.withColumns(updates).withColumn("direction", direction).drop("image")
