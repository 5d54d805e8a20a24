"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node it is known to be connected to. Even with
only direct neighbours, this removes a constant fraction of the nodes, so a path of any length takes
a logarithmic number of iterations and the edge count never grows. Here each task first computes the
components of its own edges, like a map-side combiner, so two or three iterations are usually
enough. The final iteration runs once the remaining edges fit in a single task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    from_json,
    get,
    lit,
    min_by,
    to_json,
    xxhash64,
)

from cineshard.operators.skew import salted_join
from cineshard.session import register_pickle_by_value
from cineshard.sources.workspace import Snapshots, frees_scratch, materialize

_ENDPOINT_COLUMNS = ("source", "target")

# Config key for the number of edges a task processes at a time.
EDGES_PER_TASK_SETTING = "spark.cineshard.components.edgesPerTask"
_DEFAULT_EDGES_PER_TASK = 500_000

_NODES_PER_BATCH = 10_000

register_pickle_by_value(__name__)


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node in it) and component ``size``.

    ``edges`` is undirected, with non-null ``source`` and ``target`` columns of the same orderable
    type. A self-loop only declares that the node exists.
    """
    node_type = dict(edges.dtypes)["source"]

    def parse_node(name: str) -> Column:
        return get(from_json(name, f"array<{node_type}>"), 0).alias(name)

    json_edges = edges.select(
        *(to_json(array(col)).alias(col) for col in _ENDPOINT_COLUMNS)
    )
    roots = _find_roots(json_edges.distinct()).select(parse_node("node"), "into")
    components = roots.groupBy("into").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_join(roots, components, "into").drop("into")


def _find_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the root of its component, in column ``into``."""
    edges_per_task = int(
        edges.sparkSession.conf.get(
            EDGES_PER_TASK_SETTING, str(_DEFAULT_EDGES_PER_TASK)
        )
    )
    snapshots, merges = Snapshots(), []
    while True:
        edges = snapshots.advance(edges)
        num_tasks = ceil(edges.count() / edges_per_task) or 1
        merges.append(
            materialize(
                _choose_merge_targets(
                    edges.coalesce(num_tasks), edges_per_task, seed=len(merges)
                )
            )
        )
        if num_tasks == 1:
            break
        edges = _contract_edges(edges, merges[-1])
    roots = merges.pop()
    while merges:
        joined = salted_join(merges.pop(), roots.toDF("into", "root"), "into", "left")
        roots = materialize(
            joined.select("node", coalesce("root", "into").alias("into"))
        )
    return roots


def _choose_merge_targets(edges: DataFrame, share: int, seed: int) -> DataFrame:
    hashed = edges.withColumns(
        {f"{col}_hash": xxhash64(lit(seed), col) for col in _ENDPOINT_COLUMNS}
    )
    find_components = partial(_find_local_components, share)
    candidates = hashed.mapInArrow(
        find_components, "node string, into string, hash bigint"
    )
    return candidates.groupBy("node").agg(min_by("into", "hash").alias("into"))


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    """Replace endpoints with their merge targets, dropping self-loops and duplicate edges."""
    remapped = edges
    for col in _ENDPOINT_COLUMNS:
        remapped = salted_join(
            remapped, merge_targets.toDF(col, f"new_{col}"), col, hot_in=edges
        )
    return (
        remapped.filter("new_source != new_target")
        .selectExpr(
            "least(new_source, new_target) AS source",
            "greatest(new_source, new_target) AS target",
        )
        .distinct()
    )


def _find_local_components(
    share: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to its component's lowest-hash node, per chunk of about ``share`` edges."""
    batches = filter(len, batches)
    for first_batch in batches:
        yield from _emit_component_roots(
            *_index_nodes(chain([first_batch], batches), share)
        )


def _index_nodes(
    batches: Iterator[pa.RecordBatch], share: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Read about ``share`` edges and return their nodes, node hashes and endpoint indices.

    Endpoints are dictionary-encoded incrementally to avoid storing a node's string once per edge.
    """
    nodes, hashes, endpoints, num_edges = (
        pa.array([], pa.string()),
        np.empty(0, np.int64),
        [],
        0,
    )
    while buffered := _take_batches(
        batches, min(share - num_edges, len(nodes) // 4 + 1)
    ):
        node_arrays = [
            batch[col].cast(nodes.type)
            for col in _ENDPOINT_COLUMNS
            for batch in buffered
        ]
        encoded = pa.chunked_array([nodes, *node_arrays]).dictionary_encode().chunks
        codes = np.concatenate(
            [chunk.indices for chunk in encoded[-len(node_arrays) :]]
        )
        nodes = encoded[0].dictionary
        hashes = np.pad(hashes, (0, len(nodes) - len(hashes)))
        hashes[codes] = np.concatenate(
            [batch[f"{col}_hash"] for col in _ENDPOINT_COLUMNS for batch in buffered]
        )
        endpoints.append(codes.reshape(2, -1))
        num_edges += len(codes) // 2
        pa.default_memory_pool().release_unused()
    return nodes, hashes, np.hstack(endpoints)


def _take_batches(
    batches: Iterator[pa.RecordBatch], edges: int
) -> list[pa.RecordBatch]:
    """Consume batches until they total at least ``edges`` rows or the iterator is exhausted."""
    buffered = []
    while edges > 0 and (batch := next(batches, None)) is not None:
        buffered.append(batch)
        edges -= len(batch)
    return buffered


def _emit_component_roots(
    nodes: pa.Array, hashes: np.ndarray, endpoints: np.ndarray
) -> Iterator[pa.RecordBatch]:
    hash_order = np.argsort(hashes)
    sources, targets = np.argsort(hash_order).astype(endpoints.dtype)[endpoints]
    roots = hash_order[min_node_per_component(sources, targets, len(hashes))]
    for start in range(0, len(nodes), _NODES_PER_BATCH):
        node_ids, root_ids = (
            ids[start : start + _NODES_PER_BATCH] for ids in (hash_order, roots)
        )
        yield pa.record_batch(
            {
                "node": nodes.take(node_ids),
                "into": nodes.take(root_ids),
                "hash": hashes[root_ids],
            }
        )


def min_node_per_component(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its component."""
    labels = np.arange(num_nodes)
    while (labels[sources] != labels[targets]).any():
        left, right = labels[sources], labels[targets]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
