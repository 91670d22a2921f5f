"""Cluster duplicates using connected components, without enumerating all pairs in a cluster."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from martforge.llm.support.arrays import to_numpy
from martforge.operators.skew import salted_join
from martforge.workspace import Stage

LINK_SUMMARY_SCHEMA = "node long, parent long, n_links long"
_EDGE_SCHEMA = "node long, parent long"
_MAX_EDGES_IN_MEMORY = 500_000


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each node in ``0 .. num_nodes - 1``, return the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def summarise_links(
    probes: pa.Table, members: pa.Table, adjacency: np.ndarray
) -> pa.Table:
    """Reduce a tile's probes-by-members adjacency matrix to one row per linked node, with its parent and link count.

    Both tables have ``node`` and ``count``, the number of exact duplicates that the node represents.
    """
    nodes, node_indices = np.unique(
        np.r_[to_numpy(probes["node"]), to_numpy(members["node"])], return_inverse=True
    )
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(
        n_links,
        node_indices,
        np.r_[
            adjacency @ to_numpy(members["count"]),
            to_numpy(probes["count"]) @ adjacency,
        ],
    )
    probe_idx, member_idx = np.nonzero(adjacency)
    parents = nodes[
        _find_component_roots(
            len(nodes), node_indices[probe_idx], node_indices[len(probes) + member_idx]
        )
    ]
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "parent": parents[has_links],
            "n_links": n_links[has_links],
        }
    )


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.r_[to_numpy(edges["node"]), to_numpy(edges["parent"])], return_inverse=True
    )
    parents = nodes[
        _find_component_roots(
            len(nodes), endpoints[: len(edges)], endpoints[len(edges) :]
        )
    ]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges in chunks, pointing each node at the smallest node of its local component."""
    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        if sum(map(len, buffered_batches)) >= _MAX_EDGES_IN_MEMORY:
            yield _to_star_edges(buffered_batches)
            buffered_batches = []
    if buffered_batches:
        yield _to_star_edges(buffered_batches)


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's smallest parent, its degree, and whether it is already a root or a leaf of a star."""
    endpoints = edges.unionByName(
        edges.select(col("parent").alias("node")), allowMissingColumns=True
    )
    is_leaf = (F.min("parent") == F.max("parent")) & (count("parent") == count("*"))
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("smallest"),
        count("*").alias("count"),
        ((count("parent") == 0) | is_leaf).alias("settled"),
    )


def _shortcut_edges(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Redirect each node's smallest-parent edge to the grandparent, and reassign its other edges to that parent."""
    with_min_parent = salted_join(
        edges, node_stats.select("node", "smallest"), "node", node_stats, ["parent"]
    )
    grandparents = node_stats.select(
        col("node").alias("parent"),
        coalesce("smallest", "node").alias("grandparent"),
        "count",
    )
    joined = salted_join(
        with_min_parent, grandparents.drop("count"), "parent", grandparents, ["node"]
    )
    source_node = when(col("parent") == col("smallest"), col("node")).otherwise(
        col("smallest")
    )
    return joined.select(source_node.alias("node"), col("grandparent").alias("parent"))


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each non-isolated ``node`` in the ``node, parent`` edges to ``root``, the smallest node in its component.

    Each iteration halves path lengths, so the number of iterations is logarithmic in the component size.
    """
    while True:
        edges = stage(
            edges.select("node", "parent").mapInArrow(
                _contract_local_edges, _EDGE_SCHEMA
            )
        )
        node_stats = stage(_summarise_neighbourhoods(edges))
        if node_stats.where(~col("settled")).isEmpty():
            return node_stats.select("node", coalesce("smallest", "node").alias("root"))
        edges = _shortcut_edges(edges, node_stats)


def assign_duplicate_clusters(
    items: DataFrame, links: DataFrame, stage: Stage
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``is_first`` to the output of ``collapse_exact_duplicates``.

    ``links`` holds link summaries. Exact duplicates count as linked to each other. ``component_id`` is the smallest
    id in the component, and ``is_first`` flags the item with that id.
    """
    links = stage(links)
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    sort_key = struct(
        col("first_id").isNull().alias("is_nameless"), "first_id", "key", "node"
    )
    node_sort_keys = items.select("node", sort_key.alias("seniority"))
    linked_nodes = stage(
        node_sort_keys.join(degrees, "node").join(
            connected_components(links, stage), "node"
        )
    )
    representatives = stage(
        linked_nodes.groupBy("root").agg(
            F.min("seniority").alias("first"), count("*").alias("count")
        )
    )
    assignments = salted_join(
        linked_nodes, representatives.drop("count"), "root", representatives, ["node"]
    ).select("node", "n_links", "first")
    output_columns = {
        "n_links": coalesce("n_links", lit(0)) + col("count") - 1,
        "component_id": coalesce("first.first_id", "first_id"),
        "is_first": coalesce("first.node", "node") == col("node"),
    }
    return (
        items.join(assignments, "node", "left")
        .withColumns(output_columns)
        .drop("first")
    )
