"""Connected components of a graph with bigint nodes, using randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.operators.skew import salted_join
from leaksieve.session import ship_with_tasks, materialize_as_parquet

ship_with_tasks(__name__)

# Maximum number of edges to process in a single task (16 MB).
EDGES_PER_TASK = 1_000_000

_COMPONENT_SCHEMA = "node bigint, component bigint"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for every node in the edge list ``a, b``, ignoring self-loops.

    Each component is identified by one of its nodes. Every iteration maps each node to the lowest-hash
    node among itself and its neighbours. This removes a constant fraction of the nodes, even in long
    chains, so the number of iterations is logarithmic in the graph size. Once at most
    ``edges_per_task`` edges remain, a single task computes the remaining components.
    """
    edges = _normalise_edges(edges)
    leader_mappings = []
    while edges.count() > edges_per_task:
        leaders = materialize_as_parquet(
            _choose_leaders(edges, seed=len(leader_mappings))
        )
        edges = _normalise_edges(
            _relabel_endpoint(
                materialize_as_parquet(_relabel_endpoint(edges, leaders)), leaders
            )
        )
        leader_mappings.append(leaders)
    labels = edges.coalesce(1).mapInArrow(_compute_local_components, _COMPONENT_SCHEMA)
    for leaders in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined = salted_join(leaders, leader_labels, ["leader"], ["node"], "left")
        labels = materialize_as_parquet(
            joined.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node ID reachable via edges a-b from each node 0 to ``num_nodes - 1``."""
    parents = np.arange(num_nodes)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        a, b = parents[a], parents[b]
    return parents


def _normalise_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_as_parquet(canonical_edges.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    lower_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{lower_hash_endpoint} AS leader"
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"))
    )


def _relabel_endpoint(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace endpoint ``a`` with its leader and swap endpoints, so a second call relabels the other."""
    joined = salted_join(edges, leaders.withColumnRenamed("node", "a"), ["a"], ["b"])
    return joined.selectExpr("b AS a", "leader AS b")


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = find_component_roots(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
