"""Chosen-path set similarity search (Christiani, Pagh and Sivertsen, ICDE 2018).

A run starts with all sets in one bucket. A bucket is split by sampling sketch tokens: sets that
share a sampled token go to the same child bucket. On average 1 / threshold tokens are sampled, so
the probability that a similar pair shares a path decays slowly with depth, while dissimilar pairs
separate quickly. Small buckets are compared by brute force, and runs are repeated until the target
recall is reached. Splitting would barely shrink a large bucket of highly similar sets, so all its
sets become candidates immediately.

Pairs are never enumerated. The search emits only enough edges to connect potentially similar sets.
"""

from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    count,
    explode,
    lit,
    max_by,
    min_by,
    when,
    xxhash64,
)

from cineshard.llm.arrays import mix64, owners, concat_ranges, run_bounds
from cineshard.llm.batches import Batches, to_byte_buffers, chunk_by_group
from cineshard.llm.shingles import SKETCH_TOKENS
from cineshard.operators.components import min_node_per_component
from cineshard.operators.skew import salted_join
from cineshard.sources.workspace import materialize

# Number of bucket splits between consecutive shuffles.
_SPLITS = 3

# Depth assumed when planning the first runs. If they go deeper, extra runs restore the recall.
_USUAL_DEPTH = 9

# A large bucket is dense if its mean similarity is at least this fraction of the threshold.
_DENSE_SHARE = 0.6
_SAMPLED_PAIRS = 8


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for finding pairs with a similarity of at least ``threshold``.

    Each such pair is found with a probability of about ``recall`` or higher. Buckets of up to
    ``bucket_limit`` sets are compared by brute force; larger ones are split, never truncated.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 250

    def __post_init__(self):
        if not (
            0.25 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.bucket_limit > 1
        ):
            raise ValueError(
                "need 0.25 <= threshold <= 1, 0 < recall < 1 and bucket_limit > 1"
            )

    def miss_chance(self, depth: int) -> float:
        """Return the probability that a run misses a pair at the threshold in ``depth`` splits."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        miss_prob = 0.0
        for _ in range(depth):
            survive_prob = self.threshold * (1 - miss_prob)
            miss_prob = (1 - survive_prob) ** min_branches * (
                1 - extra_branch_prob * survive_prob
            )
        return max(miss_prob, 1e-9)

    def matches_needed(self) -> int:
        """Return the minimum number of matching sketch tokens for a candidate pair.

        The cutoff is four standard deviations below the expected count at the threshold.
        """
        expected = SKETCH_TOKENS * self.threshold
        return floor(expected - 4 * (expected * (1 - self.threshold)) ** 0.5)


def find_candidate_edges(sets_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Return (``source``, ``target``) edges that connect each ``set`` to its candidates."""
    edge_dfs = []
    runs = range(0)
    miss_prob = 1.0
    depth = _USUAL_DEPTH
    while miss_prob > 1 - config.recall:
        num_runs = ceil(
            log((1 - config.recall) / miss_prob) / log(config.miss_chance(depth))
        )
        runs = range(runs.stop, runs.stop + num_runs)
        new_edge_dfs, depth_reached = _run_searches(sets_df, config, runs)
        edge_dfs += new_edge_dfs
        miss_prob *= config.miss_chance(depth_reached) ** num_runs
        depth = max(depth, depth_reached)
    return reduce(DataFrame.union, edge_dfs)


def _run_searches(
    sets_df: DataFrame, config: SearchConfig, runs: range
) -> tuple[list[DataFrame], int]:
    """Execute several search runs together and return their edges and the depth reached."""
    root_paths = array(*(lit(run).cast("bigint") for run in runs))
    pending_df = sets_df.select("set", "sketch", explode(root_paths).alias("path"))
    sketches_df = sets_df.select("set", "sketch")
    small_bucket_dfs, star_edge_dfs, depth = [], [], 0
    while True:
        depth += _SPLITS
        split = partial(_split_buckets, config.threshold)
        paths_df = materialize(
            pending_df.mapInArrow(split, "set bigint, path bigint, bits bigint")
        )
        # Skip the estimate in the first round, where nearly all buckets are singletons.
        similarity = _estimate_mean_similarity() if depth > _SPLITS else lit(0)
        is_dense = similarity >= _DENSE_SHARE * config.threshold
        bucket_type = when(count("*") <= config.bucket_limit, "small").when(
            is_dense, "dense"
        )
        buckets_df = paths_df.groupBy("path").agg(
            when(count("*") > 1, bucket_type.otherwise("large")).alias("fate"),
            F.min("set").alias("first"),
        )
        members_df = materialize(
            salted_join(paths_df.drop("bits"), buckets_df.dropna(), "path")
        )
        small_bucket_dfs.append(
            members_df.filter("fate = 'small'").select("path", "set")
        )
        star_edge_dfs.append(members_df.filter("fate = 'dense'").select("set", "first"))
        if members_df.filter("fate = 'large'").isEmpty():
            break
        pending_df = (
            members_df.filter("fate = 'large'")
            .join(sketches_df, "set")
            .select(pending_df.columns)
        )
    small_buckets_df = reduce(DataFrame.union, small_bucket_dfs).join(
        sketches_df, "set"
    )
    sorted_df = small_buckets_df.repartition("path").sortWithinPartitions("path")
    compare = partial(_compare_within_buckets, config.matches_needed())
    return [
        sorted_df.mapInArrow(compare, "source bigint, target bigint"),
        *star_edge_dfs,
    ], depth


def _estimate_mean_similarity() -> Column:
    """Estimate a bucket's mean similarity from randomly sampled pairs.

    Mismatched tokens differ in their low bit half the time, so the Hamming distance is doubled.
    """
    sort_keys = (xxhash64("set", "path", lit(pair)) for pair in range(_SAMPLED_PAIRS))
    bit_diffs = (
        min_by("bits", key).bitwiseXOR(max_by("bits", key)) for key in sort_keys
    )
    return 1 - 2 * sum(map(bit_count, bit_diffs)) / (64 * _SAMPLED_PAIRS)


def _unpack_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return (
        to_byte_buffers(batch["sketch"])[0].view(np.uint16).reshape(-1, SKETCH_TOKENS)
    )


def _split_buckets(threshold: float, batches: Batches) -> Batches:
    """Assign each set to its descendant buckets, with the low ``bits`` of its first 64 tokens.

    The path hash seeds the random choices at each split.
    """
    for batch in batches:
        sketches = _unpack_sketches(batch)
        rows = np.arange(len(batch))
        paths = mix64(batch["path"].to_numpy())
        for _ in range(_SPLITS):
            fanout = (1 / threshold + (paths >> 40) / (1 << 24)).astype(np.int64)
            branch_ids = concat_ranges(np.zeros_like(fanout), fanout).astype(np.uint64)
            rows = np.repeat(rows, fanout)
            paths = mix64(np.repeat(paths, fanout) + branch_ids)
            paths = mix64(paths + sketches[rows, paths % SKETCH_TOKENS])
        bits = np.packbits(sketches[:, :64] & 1).view(np.int64)
        yield pa.record_batch(
            {
                "set": batch["set"].take(rows),
                "path": paths.view(np.int64),
                "bits": bits[rows],
            }
        )


def _compare_within_buckets(matches_needed: int, batches: Batches) -> Batches:
    """Compare sketches pairwise within each bucket, skipping pairs that are already connected."""
    for chunk in chunk_by_group(batches, "path", "sketch"):
        sketches = _unpack_sketches(chunk)
        offsets = run_bounds(chunk["path"].to_numpy())
        set_ids, nodes = np.unique(chunk["set"].to_numpy(), return_inverse=True)
        roots = np.arange(len(set_ids))
        rows = np.arange(len(chunk))
        ends = offsets[owners(offsets) + 1]
        for gap in range(1, np.diff(offsets).max()):
            rows = rows[rows + gap < ends[rows]]
            unlinked = rows[roots[nodes[rows]] != roots[nodes[rows + gap]]]
            similar = unlinked[
                (sketches[unlinked] == sketches[unlinked + gap]).sum(axis=1)
                >= matches_needed
            ]
            if len(similar):
                edges = roots[nodes[similar]], roots[nodes[similar + gap]]
                roots = min_node_per_component(*edges, len(set_ids))[roots]
        non_root = roots != np.arange(len(set_ids))
        yield pa.record_batch(
            {"source": set_ids[non_root], "target": set_ids[roots[non_root]]}
        )
