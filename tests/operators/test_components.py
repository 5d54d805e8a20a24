import random

import pyarrow as pa

from cineshard.operators import components
from cineshard.operators.components import EDGES_PER_TASK_SETTING, connected_components
from tests.support import bag, configured


def brute_force_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    return bag(
        (node, min(nodes), len(nodes)) for node, nodes in component_by_node.items()
    )


def test_chains_hubs_and_isolated_nodes_across_multiple_tasks(large_spark):
    rng = random.Random(3)
    path = rng.sample(range(400), k=400)
    chain_edges = list(zip(path, path[1:]))
    hub_edges = [(1000, leaf) for leaf in range(700, 1000)]
    sparse_edges = [
        (rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(200)
    ]
    edges = chain_edges + hub_edges + sparse_edges + hub_edges[:5] + [(-1, -1)]
    edges_df = large_spark.createDataFrame(edges, "source long, target long")
    with configured(large_spark, EDGES_PER_TASK_SETTING, 150):
        assert bag(connected_components(edges_df)) == brute_force_components(edges)


def test_task_retains_nodes_without_buffering_edge_strings():
    names = [f"{i:0200}" for i in range(1001)]
    allocated_bytes = []

    def generate_batches():
        for _ in range(100):
            allocated_bytes.append(pa.total_allocated_bytes())
            hashes = {"source_hash": range(1000), "target_hash": range(1, 1001)}
            yield pa.record_batch({"source": names[:-1], "target": names[1:], **hashes})

    local_components = pa.Table.from_batches(
        components._find_local_components(50_000, generate_batches())
    )
    assert local_components["node"].to_pylist() == 2 * names
    assert set(local_components["into"].to_pylist()) == {names[0]}
    assert max(allocated_bytes) - allocated_bytes[0] < 3_000_000


def test_string_node_ids_preserve_special_characters(spark):
    edges = [("", " "), ('"', "\\"), ("\\", "a\nb"), ("🎬", "ﬁ"), ("null", "null")]
    edges_df = spark.createDataFrame(edges, "source string, target string")
    assert bag(connected_components(edges_df)) == brute_force_components(edges)
