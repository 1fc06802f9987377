"""Connected components by iterative graph contraction.

In each pass, every task computes components over its local edges, each node takes the root with the lowest hash that
any task found for it, and the edges are rewritten to connect those roots. Because the hashes are pseudo-random,
the graph is expected to shrink by a constant factor per pass even if it is one long chain (Łącki, Mirrokni and
Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). Each pass costs several shuffles regardless
of graph size, so a single task finishes the computation once the edge count drops to a fixed threshold.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.operators.combine import join_lookup
from lodgewatch.scratch import materialize

# Maximum Arrow batches of edges that a task holds in memory; a batch has 10,000 rows by default.
MAX_BATCHES_PER_CHUNK = 100
# About 3 MB of edges.
FINAL_PASS_MAX_EDGES = 100_000


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to `num_nodes` - 1."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _find_local_roots(
    batches: Iterable[pa.RecordBatch], batches_at_once: int | None
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while chunk := list(islice(batches, batches_at_once)):
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        hashes = np.concatenate([hash_a, hash_b])[first_indices]
        hash_order = np.argsort(hashes, kind="stable")
        ranks = np.argsort(hash_order)
        roots = hash_order[
            find_component_roots(len(nodes), *np.split(ranks[endpoints], 2))[ranks]
        ]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[roots], "draw": hashes[roots]}
        )


def _find_partition_roots(
    edges: DataFrame, seed: int, batches_at_once: int | None
) -> DataFrame:
    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)"
    )
    find_roots = partial(_find_local_roots, batches_at_once=batches_at_once)
    return hashed_edges.mapInArrow(
        find_roots, "node bigint, leader bigint, draw bigint"
    )


def connected_components(
    edges: DataFrame,
    batches_at_once: int = MAX_BATCHES_PER_CHUNK,
    last_pass_links: int = FINAL_PASS_MAX_EDGES,
) -> DataFrame:
    """Return the `component` of each `node` connected to another, given edges between bigint nodes `a` and `b`.

    The component ID is the ID of an arbitrary node in that component.
    """
    edges = materialize(_normalize_edges(edges), "links")
    roots_by_pass = []
    for seed in count():
        if not (edge_count := edges.count()):
            break
        if edge_count <= last_pass_links:
            local_roots = _find_partition_roots(
                edges.coalesce(1), seed, batches_at_once=None
            )
            roots_by_pass.append(
                materialize(
                    local_roots.selectExpr("node", "leader AS component"), "leaders"
                )
            )
            break
        distinct_edges = edges if roots_by_pass else edges.distinct()
        local_roots = _find_partition_roots(
            distinct_edges.repartitionByRange("a", "b"), seed, batches_at_once
        )
        roots = materialize(
            local_roots.groupBy("node").agg(
                F.min_by("leader", "draw").alias("component")
            ),
            "leaders",
        )
        roots_by_pass.append(roots)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(roots.toDF(endpoint, "leader"), endpoint)
                .withColumn(endpoint, F.col("leader"))
                .drop("leader")
            )
        edges = materialize(_normalize_edges(edges).distinct(), "links")

    components = (
        roots_by_pass.pop() if roots_by_pass else edges.toDF("node", "component")
    )
    for roots in reversed(roots_by_pass):
        resolved = join_lookup(
            roots, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def with_component(rows: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of each row's node. An isolated node forms its own component."""
    joined = rows.join(
        connected_components(edges).withColumnRenamed("node", node_col),
        node_col,
        "left",
    )
    return joined.withColumn("component", F.coalesce("component", node_col))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
