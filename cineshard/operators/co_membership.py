"""Represent the co-membership graph without materializing its edge list.

A group of n members implies n * (n - 1) / 2 edges. It is cheaper to sum over a member's neighbours
by group, as each group's total minus the member's own value, but that counts a neighbour once per
shared group. To correct for this, the graph is rewritten as weighted groups, such that the weights
of the groups shared by any two neighbours sum to exactly 1.

A member's *primary* group (column ``home``) is its largest; it is a *secondary* member of all
others. Subtracting the clique of a group's secondary members from the full clique covers the edges
of its primary members, and no two primary groups cover the same edge. An edge is only listed
explicitly when neither endpoint belongs to the other's primary group. The cost of large, mostly
overlapping groups is therefore linear in their memberships, however many such groups there are.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cineshard.operators.skew import salted_join
from cineshard.operators.totals import deduplicate_with_counts, stack
from cineshard.sources.workspace import materialize

# A large group's pairs are bucketed into several origins, with about this many members per side.
_MAX_PAIRWISE_MEMBERS = 256


def build_weighted_groups(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the graph as weighted groups, and a mapping from ``member`` to ``member_id``.

    ``memberships`` must contain distinct, non-null (``group``, ``member``) rows. The graph has the
    columns ``group_id``, ``member_id``, ``group_size`` and ``weight``, and excludes isolated
    members. Weighted groups derived from the same part of an input group share an ``origin``.
    """
    assignments, members = assign_primary_groups(memberships)
    is_secondary = col("group") != col("home")
    primary_counts = deduplicate_with_counts(
        assignments.filter(~is_secondary).select("group"), "residents"
    )
    primary_groups = salted_join(assignments, materialize(primary_counts), "group")
    num_buckets = ceil(col("size") / _MAX_PAIRWISE_MEMBERS)
    bucket_a, bucket_b = (
        pmod(xxhash64(endpoint), num_buckets) for endpoint in ("a", "b")
    )
    pairs = (
        find_uncovered_pairs(assignments)
        .groupBy("a", "b")
        .agg(F.min(col("group") + bucket_a * num_buckets + bucket_b).alias("origin"))
        .withColumn("id", monotonically_increasing_id())
        .selectExpr("3 * id + 2", "explode(array(a, b))", "2L", "1D", "origin")
    )
    secondary = primary_groups.filter(is_secondary)
    parts = [
        primary_groups.selectExpr("3 * group", "member_id", "size", "1D", "group"),
        secondary.selectExpr(
            "3 * group + 1", "member_id", "size - residents", "-1D", "group"
        ),
        pairs,
    ]
    columns = ("group_id", "member_id", "group_size", "weight", "origin")
    network = stack(part.toDF(*columns) for part in parts)
    return materialize(network.filter("group_size > 1")), members


def assign_primary_groups(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (``group``, ``size``, ``member_id``, ``home``) rows and a ``member``-to-id mapping.

    Groups are numbered in descending order of size. Single-member groups are dropped.
    """
    memberships = materialize(memberships.select("group", "member"))
    row_id = monotonically_increasing_id()
    sizes = deduplicate_with_counts(memberships.select("group"), "size").filter(
        "size > 1"
    )
    group_keys = materialize(
        sizes.orderBy(desc("size"), "group").withColumn("key", row_id)
    )
    keyed = materialize(salted_join(memberships, group_keys, "group").drop("group"))
    primary_groups = keyed.groupBy("member").agg(F.min("key").alias("home"))
    members = materialize(primary_groups.withColumn("member_id", row_id))
    assignments = salted_join(keyed, members, "member").withColumnRenamed(
        "key", "group"
    )
    return materialize(assignments.drop("member")), members.drop("home")


def find_uncovered_pairs(assignments: DataFrame) -> DataFrame:
    """Return the edges (``a``, ``b``) not covered by a primary group, once per shared ``group``.

    If the primary group of ``a`` has the lower id, ``b`` cannot belong to it. Each secondary member
    is therefore only checked against the higher-numbered primary groups of the group's other
    secondary members, before any pairs are generated.
    """
    secondary = assignments.filter("group != home")
    right = secondary.selectExpr(
        "group", "home AS other_home", "member_id AS b", "size"
    )
    primary_groups = right.select("group", "other_home").distinct()
    memberships = assignments.selectExpr("group AS other_home", "member_id")
    non_members = (
        salted_join(secondary, primary_groups, "group", hot_in_right=primary_groups)
        .filter("home < other_home")
        .join(memberships, ["other_home", "member_id"], "anti")
        .selectExpr("group", "other_home", "member_id AS a")
    )
    pairs = salted_join(
        materialize(non_members), right, ["group", "other_home"], hot_in_right=right
    )
    return pairs.select("group", "size", "a", "b")
