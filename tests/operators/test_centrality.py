import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cineshard.operators import group_sums
from cineshard.operators.centrality import co_membership_pagerank
from cineshard.operators.co_membership import (
    find_uncovered_pairs,
    build_weighted_groups,
    assign_primary_groups,
)
from cineshard.plans.networks import actor_influence
from tests.support import total_io_megabytes, sql


def dense_reference_centrality(memberships, damping):
    """Compute each non-isolated member's degree and PageRank from a dense adjacency matrix."""
    members = sorted({member for _, member in memberships})
    groups = defaultdict(list)
    for group, member in memberships:
        groups[group].append(members.index(member))
    adjacency = np.zeros((len(members), len(members)))
    for group in groups.values():
        adjacency[np.ix_(group, group)] = 1
    np.fill_diagonal(adjacency, 0)
    degrees = adjacency.sum(axis=0)
    coefficients = np.eye(len(members)) - damping * adjacency / np.maximum(degrees, 1)
    scores = np.linalg.solve(coefficients, np.full(len(members), 1 - damping))
    return {
        member: (degree, pytest.approx(score, rel=0.001))
        for member, degree, score in zip(members, degrees, scores, strict=True)
        if degree
    }


def as_dict(df):
    return {member: (degree, score) for member, degree, score in df.collect()}


def edge_case_groups():
    """Return random groups, three large overlapping ones, two stars, duplicates and a singleton."""
    rng = random.Random(4)
    groups = [rng.sample(range(120), k=rng.randint(1, 7)) for _ in range(60)]
    groups += [range(80), range(60, 100), range(0, 100, 2)]
    groups += [[0, 1, 200 + i] for i in range(30)]
    return groups + [[300, 301, 302]] * 4 + [[400], [500, 501]]


def to_memberships(groups):
    return [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]


def test_group_weights_sum_to_one_per_edge(spark):
    groups = edge_case_groups()
    memberships_df = spark.createDataFrame(
        to_memberships(groups), "group long, member long"
    )
    weighted_groups_df, members_df = build_weighted_groups(memberships_df)
    members_by_group = defaultdict(list)
    edge_weights = Counter()
    for row in weighted_groups_df.join(members_df, "member_id").collect():
        members_by_group[row.group_id, row.group_size, row.weight].append(row.member)
    for (_, size, weight), group in members_by_group.items():
        assert size == len(group)
        edge_weights.update(dict.fromkeys(combinations(sorted(group), 2), weight))
    assert edge_weights == {
        pair: 1 for group in groups for pair in combinations(sorted(group), 2)
    }


def test_large_overlapping_groups_avoid_quadratic_expansion(spark):
    memberships_df = spark.range(60_000).selectExpr(
        "id % 2 AS `group`", "id div 2 + id % 2 * 9 AS member"
    )
    weighted_groups_df, _ = build_weighted_groups(memberships_df)
    assert weighted_groups_df.count() == 60_000 + 29_991


@pytest.mark.parametrize("groups, size", [(7, 10_000), (40, 990)])
def test_near_duplicate_groups_avoid_quadratic_expansion(spark, groups, size):
    memberships_df = spark.range(groups * size).selectExpr(
        f"id % {groups} AS `group`", f"id div {groups} + id % {groups} AS member"
    )
    assert find_uncovered_pairs(assign_primary_groups(memberships_df)[0]).isEmpty()
    weighted_groups_df, members_df = build_weighted_groups(memberships_df)
    assert weighted_groups_df.count() < 2 * groups * size
    joined_df = weighted_groups_df.join(members_df, "member_id")
    degrees_df = joined_df.selectExpr("member", "weight * (group_size - 1) AS n")
    assert dict(degrees_df.groupBy("member").sum("n").collect()) == {
        member: min(member, groups - 1) + size - max(member - size + 1, 0) - 1
        for member in range(size + groups - 1)
    }


def test_pagerank_with_salted_joins(large_spark):
    memberships = to_memberships(edge_case_groups())
    memberships_df = large_spark.createDataFrame(memberships, "group long, member long")
    assert as_dict(
        co_membership_pagerank(memberships_df, damping=0.5)
    ) == dense_reference_centrality(memberships, 0.5)


def test_edges_are_not_reshuffled_every_iteration(spark):
    rng = random.Random(5)
    groups = [
        rng.sample(range(start, start + 100), k=15) for start in range(0, 1500, 2)
    ]
    memberships = to_memberships(groups)
    memberships_df = spark.createDataFrame(memberships, "group long, member long")
    initial_io_mb = total_io_megabytes(spark)
    assert as_dict(
        co_membership_pagerank(memberships_df)
    ) == dense_reference_centrality(memberships, 0.85)
    assert total_io_megabytes(spark) - initial_io_mb < 7


def test_pagerank_with_groups_exceeding_cell_row_limit(spark, monkeypatch):
    monkeypatch.setattr(group_sums, "CELL_ROWS", 45)
    memberships = to_memberships(edge_case_groups())
    memberships_df = spark.createDataFrame(memberships, "group long, member long")
    assert as_dict(
        co_membership_pagerank(memberships_df, damping=0.5)
    ) == dense_reference_centrality(memberships, 0.5)


def test_pagerank_with_hub_spanning_multiple_blocks(spark):
    num_leaves = 70_000
    memberships_df = spark.range(num_leaves).selectExpr(
        "id AS `group`", "explode(array(id, -1)) AS member"
    )
    hub_score = (1 + 0.85 * num_leaves) / 1.85
    leaf_stats = (1, pytest.approx(0.15 + 0.85 * hub_score / num_leaves, rel=0.001))
    expected = dict.fromkeys(range(num_leaves), leaf_stats) | {
        -1: (num_leaves, pytest.approx(hub_score, rel=0.001))
    }
    assert as_dict(co_membership_pagerank(memberships_df)) == expected


def test_actor_influence_matches_reference_on_sample_data(spark, sample_dir):
    roles = sql(
        sample_dir,
        "SELECT movie_id, unnest(actors) FROM credit_items WHERE movie_id IS NOT NULL",
    )
    assert as_dict(actor_influence(spark, sample_dir)) == dense_reference_centrality(
        roles, 0.85
    )


def test_empty_credits_return_no_scores(spark, empty_dir):
    assert actor_influence(spark, empty_dir).collect() == []
