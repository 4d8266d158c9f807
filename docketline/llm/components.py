"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketline.llm.kernels.chunks import group_aligned_chunks
from docketline.llm.summaries import materialize_summary
from docketline.llm.workers import Batches, Columns, map_batches
from docketline.operators.joins import lookup

_EDGES_PER_CHUNK = 500_000


def connected_components(links: DataFrame, is_thinned: bool = False) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with two non-null integer columns. Each iteration applies pointer jumping
    and then contracts edges within each partition, so even long chains converge quickly. No iteration
    adds edges or groups by root, so a very large component stays distributed across all tasks.

    Each partition is contracted with ``as_stars`` before the first shuffle, unless ``is_thinned`` indicates
    that the caller has already done so. This leaves each node with few edges regardless of its original degree.
    """
    endpoints = [F.col(name).cast("bigint") for name in links.columns]
    forest = links.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    if not is_thinned:
        forest = _contract_edges(forest)
    while True:
        forest = materialize_summary(
            _contract_edges(forest.repartition("node").sortWithinPartitions("node"))
        )
        if _is_star_forest(forest):
            return forest
        grandparents = forest.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        forest = lookup(forest, grandparents, ["root"]).select(
            "node", F.coalesce("above", "root").alias("root")
        )


def as_stars(links: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to a star forest, linking each non-root node to its component's smallest node."""
    nodes, endpoint_indices = np.unique(links, return_inverse=True)
    roots = nodes[
        find_component_roots(len(nodes), *endpoint_indices.reshape(links.shape))
    ]
    return np.array([nodes, roots])[:, nodes != roots]


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component. Nodes are numbered from 0 to ``n_nodes - 1``."""
    parents = np.arange(n_nodes)
    while (unmerged_mask := src != dst).any():
        src, dst = src[unmerged_mask], dst[unmerged_mask]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
    return parents


def _is_star_forest(forest: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and children."""
    endpoints = forest.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "member")
    )
    node_stats = endpoints.groupBy("member").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return node_stats.filter("is_child = 1 AND links > 1").count() == 0


def _contract_edges(links: DataFrame) -> DataFrame:
    return map_batches(links, _contract_partition, "node BIGINT, root BIGINT")


def _contract_partition(batches: Batches) -> Iterator[Columns]:
    for chunk in group_aligned_chunks(batches, ["node"], _EDGES_PER_CHUNK):
        nodes, roots = as_stars(
            np.array([chunk["node"].to_numpy(), chunk["root"].to_numpy()])
        )
        yield {"node": nodes, "root": roots}
