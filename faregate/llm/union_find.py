"""Find connected components by running union-find per partition, then merging trees across partitions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    size,
    xxhash64,
)

from faregate.llm.tasks import Columns, map_partitions, materialise
from faregate.operators.skew import salted_join


def find_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids of the edges (``src``, ``dst``) and the smallest id in each node's component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(ids))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return ids, ids[parent]


def find_connected_components(
    edges: DataFrame, *, block_links: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its ``root``, the smallest id in its component.

    Each task runs union-find on a partition of about ``block_links`` edges. Trees from different
    partitions that share a node are then connected, and that smaller graph is solved recursively.
    """
    return _find_components_recursive(materialise(edges, "links"), block_links, level=0)


def _find_components_recursive(
    edges: DataFrame, block_links: int, level: int
) -> DataFrame:
    forest = map_partitions(
        _partition_edges(edges, block_links, level),
        _union_partition,
        "node long, root long",
    )
    # A node has at most one root per partition.
    root_aggs = F.min("root").alias("root"), collect_set("root").alias("roots")
    node_roots = materialise(forest.groupBy("node").agg(*root_aggs), "trees")
    boundary_nodes = node_roots.where(size("roots") > 1)
    if boundary_nodes.isEmpty():
        return node_roots.select("node", "root")
    root_edges = boundary_nodes.select(
        col("root").alias("a"), explode(array_remove("roots", col("root"))).alias("b")
    )
    root_mapping = _find_components_recursive(
        materialise(root_edges.distinct(), "links"), block_links, level + 1
    ).toDF("root", "top")
    joined_df = salted_join(node_roots, root_mapping, ["root"], ["node"], "left")
    return materialise(
        joined_df.select("node", coalesce("top", "root").alias("root")), "roots"
    )


def _partition_edges(edges: DataFrame, block_links: int, level: int) -> DataFrame:
    """Range-partition edges evenly, co-locating them by one endpoint, chosen by a per-level hash.

    This shrinks even a path graph by a constant fraction per level, while the edges of a
    high-degree node are spread across partitions.
    """
    endpoint_hashes = [xxhash64(lit(level), endpoint) for endpoint in ("a", "b")]
    hashed_edges = edges.select(
        "a",
        "b",
        least(*endpoint_hashes).alias("owner"),
        greatest(*endpoint_hashes).alias("partner"),
    )
    num_partitions = max(1, math.ceil(edges.count() / block_links))
    return hashed_edges.repartitionByRange(num_partitions, "owner", "partner").select(
        "a", "b"
    )


def _union_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        nodes, roots = find_roots(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield {"node": nodes, "root": roots}
